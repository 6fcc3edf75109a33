"""Enrich and split participant rows by match attributes: start time, patch and size.

Headers are pruned to the required columns before each join, and adaptive query execution handles any
skew on the match ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchlytics.functions.game import extract_patch
from matchlytics.functions.times import DAYS_PER_WEEK, MILLIS_PER_DAY
from matchlytics.operators.joins import SizedFrame, broadcast_if_small
from matchlytics.rules import MATCH_SIZE


def with_start_timestamp(
    df: DataFrame, headers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``gameStartTimestamp``. The default inner join drops rows with no header or a null start time."""
    start_times = headers.select("matchId", "gameStartTimestamp").filter(
        col("gameStartTimestamp").isNotNull()
    )
    return df.join(broadcast_if_small(start_times), "matchId", how)


def with_patch(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``patch``, dropping rows with no header or an unparseable game version."""
    patches = headers.select(
        "matchId", extract_patch("gameVersion").alias("patch")
    ).filter(col("patch").isNotNull())
    return df.join(broadcast_if_small(patches), "matchId")


def is_recent_match(headers: DataFrame, days: int = DAYS_PER_WEEK) -> Column:
    """Return a predicate for matches that started less than ``days`` days before the latest match in ``headers``.

    These matches are held out from model training.
    """
    max_start_millis = headers.agg(F.max("gameStartTimestamp")).first()[0] or 0
    return col("gameStartTimestamp") > max_start_millis - days * MILLIS_PER_DAY


def split_by_recency(df: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (older, recent) matches. Matches with an unknown start time count as older."""
    recent_ids = broadcast_if_small(
        headers.filter(is_recent_match(headers)).select("matchId")
    )
    return df.join(recent_ids, "matchId", "left_anti"), df.join(
        recent_ids, "matchId", "left_semi"
    )


def split_by_match_size(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (regular, oversized) matches. The second element is ``None`` if no match is oversized.

    The table's key does not limit the number of rows per match ID. A regular match has at most ten, so it
    can safely be collected into one row or window partition; an oversized match cannot.
    """
    oversized = SizedFrame.saved(
        df.groupBy("matchId")
        .count()
        .filter(col("count") > MATCH_SIZE)
        .select("matchId")
    )
    if oversized.count == 0:
        return df, None
    return df.join(oversized.join_side, "matchId", "left_anti"), df.join(
        oversized.join_side, "matchId", "left_semi"
    )
