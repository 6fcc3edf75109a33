"""Parse players' lists of recent match ids to discover new matches to fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, col, explode

from matchlytics.ingest.responses import (
    RESPONSE_ORDER,
    accepted,
    validate_responses,
    filter_valid_responses,
)
from matchlytics.operators.joins import SizedFrame, anti_join_history
from matchlytics.rules import IDS_PER_POLL
from matchlytics.schemas import MATCH_LIST_BODY_SCHEMA
from matchlytics.scratch import Scratch


def judge_match_lists(responses: DataFrame) -> DataFrame:
    return validate_responses(responses, MATCH_LIST_BODY_SCHEMA)


def polls(responses: DataFrame, start: int = 0, count: int = IDS_PER_POLL) -> DataFrame:
    """Return one row per parseable delivery, with the distinct ``ids`` among ``count`` elements from ``start``."""
    ids = array_distinct(array_compact(F.slice("doc", start + 1, count)))
    valid_df = filter_valid_responses(judge_match_lists(accepted(responses)))
    return valid_df.select(
        col("request_key").alias("puuid"), *RESPONSE_ORDER, ids.alias("ids")
    )


def mentions(responses: DataFrame) -> DataFrame:
    """Return one row per match id in each poll, with the polled player's ``puuid``."""
    return polls(responses).select(explode("ids").alias("matchId"), "puuid")


def find_new_matches(
    mentions_df: DataFrame, known_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the distinct matches missing from ``known_df``, each with one player whose poll listed it."""
    candidates = mentions_df.groupBy("matchId").agg(F.min("puuid").alias("puuid"))
    return anti_join_history(
        SizedFrame.saved(candidates, scratch), known_df, ["matchId"]
    )
