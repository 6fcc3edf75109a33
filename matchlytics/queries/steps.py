"""Intermediate job steps, for tracing the lineage of published values. None of them modifies a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode
from pyspark.sql.types import StructType

from matchlytics import schemas
from matchlytics.analytics import ranking
from matchlytics.analytics.cohort import Cohort
from matchlytics.ingest import match_lists, matches, roster
from matchlytics.ingest.match_batch import MatchBatch
from matchlytics.ingest.responses import (
    accepted,
    filter_by_request_keys,
    deduplicate_responses,
    stage_responses,
)
from matchlytics.operators.selection import last_per_key
from matchlytics.queries.inputs import Inputs
from matchlytics.scratch import Scratch, materialize
from matchlytics.sources.landing import (
    LADDER_FEED,
    MATCH_FEED,
    MATCH_LIST_FEED,
    PROFILE_FEED,
)
from matchlytics.sources.relational import CatalogTable
from matchlytics.sources.store import LADDER

SNAPSHOT_SIZES_SQL = """
    SELECT regDate, count(*) AS players, min(leaguePoints) AS lowest_points, max(leaguePoints) AS highest_points
    FROM IDENTIFIER(:table)
    GROUP BY regDate
"""


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ladder table in the catalog and query each snapshot's size with Spark SQL."""
    path = Inputs(spark, data_dir).store.ladder.folder.path
    with CatalogTable.declared(spark, LADDER, schemas.LADDER_SCHEMA, path) as table:
        return materialize(table.query(SNAPSHOT_SIZES_SQL))


def newest_ladder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows that determine which profiles are requested, including duplicate players."""
    return Cohort.of_ladder(Inputs(spark, data_dir).ladder).rows


def latest_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of the players whose matches are collected and analysed."""
    return Inputs(spark, data_dir).cohort.rows


def latest_ladder_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot row for every player who has ever been on a ladder."""
    return last_per_key(Inputs(spark, data_dir).ladder, ["summonerId"], ["regDate"])


def read_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed ladder entries, before duplicate entries and already stored snapshots are removed."""
    responses = deduplicate_responses(
        accepted(Inputs(spark, data_dir).landing.read(LADDER_FEED))
    )
    return roster.ladder_entries(roster.judge_ladders(responses))


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed profiles of the latest ladder players, before deduplicating to the latest per player."""
    data = Inputs(spark, data_dir)
    responses = Cohort.of_ladder(data.ladder).restrict(
        accepted(data.landing.read(PROFILE_FEED)), "request_key"
    )
    profiles = roster.profile_rows(roster.judge_profiles(responses))
    return profiles.select(*schemas.PROFILES_SCHEMA.names, "response_id").distinct()


def read_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five match ids from each poll of a cohort player, including those already stored."""
    data = Inputs(spark, data_dir)
    polls = match_lists.polls(
        data.cohort.restrict(data.landing.read(MATCH_LIST_FEED), "request_key")
    )
    return polls.distinct().select(
        "puuid", "response_id", "fetched_at", explode("ids").alias("matchId")
    )


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each response to the requests that the match job would make."""
    data = Inputs(spark, data_dir)
    listed_matches = match_lists.mentions(
        data.cohort.restrict(data.landing.read(MATCH_LIST_FEED), "request_key")
    )
    requested_ids = match_lists.find_new_matches(
        listed_matches, data.headers, Scratch(spark)
    ).select("matchId")
    return matches.summarize_documents(
        filter_by_request_keys(data.landing.read(MATCH_FEED), requested_ids)
    )


def flatten_match_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened header of each valid landed match, including those already stored."""
    return matches.flatten_match_header(
        _read_landed_matches(spark, data_dir, matches.pruned_match_schema())
    )


def explode_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each landed ranked match into one row per participant slot."""
    documents = _read_landed_matches(spark, data_dir, matches.pruned_match_schema())
    return matches.explode_participants(documents).select("matchId", "slot", "puuid")


def merge_challenges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge participant fields with challenge fields for each participant in the landed ranked matches."""
    participants = matches.participant_rows(
        _read_landed_matches(spark, data_dir, schemas.PLAYER_FIELDS)
    )
    return participants.drop(*schemas.TEAM_COLUMNS.names)


def attach_team_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ban and team objectives for each participant slot in the landed ranked matches."""
    participants = matches.explode_participants(
        _read_landed_matches(spark, data_dir, matches.pruned_match_schema())
    )
    return participants.select("matchId", "slot", "puuid", *matches.team_fields())


def champion_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cohort's games into the counts and sums that all champion results are derived from."""
    return ranking.aggregate_champion_counts(Inputs(spark, data_dir).cohort_games)


def pick_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's game count and pick rate per position within the cohort."""
    rates = ranking.pick_rates(champion_tallies(spark, data_dir))
    return rates.select("teamPosition", "championId", "count", "pick_rate")


def champion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four ranking metrics per champion and position within the cohort, with no minimum game count."""
    return ranking.champion_rates(
        Scratch(spark).save(champion_tallies(spark, data_dir))
    )


def champion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaled metrics and scores for champions that meet the minimum game count, before top-N selection."""
    return ranking.champion_scores(
        Scratch(spark).save(champion_tallies(spark, data_dir))
    )


def _read_landed_matches(
    spark: SparkSession, data_dir: str, player_fields: StructType
) -> DataFrame:
    responses = accepted(Inputs(spark, data_dir).landing.read(MATCH_FEED))
    scratch = Scratch(spark)
    return MatchBatch.of_all(
        stage_responses(matches.judge_matches(responses, player_fields), scratch),
        scratch,
    ).documents
