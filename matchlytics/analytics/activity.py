"""Activity metrics from match headers across all queues: match counts, active players and play sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    posexplode_outer,
    timestamp_millis,
    try_divide,
    when,
    zeroifnull,
)

from matchlytics.functions.game import parse_human_players
from matchlytics.functions.times import (
    DAYS_PER_WEEK,
    MILLIS_PER_MINUTE,
    utc_date_from_millis,
)

# 2^15 registers give a standard error of about 0.6% in a sketch of 32 KiB.
SKETCH_PRECISION = 15
SESSION_TIMEOUT_MILLIS = 60 * MILLIS_PER_MINUTE


def queue_activity(headers: DataFrame) -> DataFrame:
    """Roll up match counts and durations by platform, queue and day. ``level`` is the number of grouping columns.

    Subtotals are computed from the finest-grained aggregate, so each match is aggregated once instead of four times.
    """
    group_cols = ["platformId", "queueId", "day"]
    daily_stats = (
        headers.withColumn("day", utc_date_from_millis("gameStartTimestamp"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("matches"),
            F.sum(col("gameDuration").cast("double")).alias("seconds"),
            count("gameDuration").alias("timed"),
            F.max("gameDuration").alias("longest"),
        )
    )
    agg_exprs = [
        zeroifnull(F.sum("matches")).alias("matches"),
        try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration"),
        F.max("longest").alias("max_duration"),
    ]
    level = (len(group_cols) - bit_count(grouping_id())).alias("level")
    subtotals = daily_stats.groupingSets(
        [group_cols[:3], group_cols[:2], group_cols[:1]], *group_cols
    ).agg(level, *agg_exprs)
    # A rollup over empty input returns no grand total row, so compute it separately.
    grand_total = daily_stats.agg(lit(0).alias("level"), *agg_exprs)
    rollup = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return rollup.select(
        "level", *group_cols, "matches", "mean_duration", "max_duration"
    )


def daily_player_sketches(headers: DataFrame) -> DataFrame:
    """Compute the exact match count and a mergeable HyperLogLog sketch of players per queue and day."""
    match_players = headers.filter(col("gameStartTimestamp").isNotNull()).select(
        "queueId",
        utc_date_from_millis("gameStartTimestamp").alias("day"),
        posexplode_outer(parse_human_players("participants")).alias("place", "puuid"),
    )
    return match_players.groupBy("queueId", "day").agg(
        count_if(zeroifnull("place") == 0).alias("matches"),
        hll_sketch_agg("puuid", SKETCH_PRECISION).alias("sketch"),
    )


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct players per queue, for each day with at least one match.

    ``sketches`` may contain multiple rows per day, e.g. when late-arriving matches are aggregated separately.
    """
    is_same_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(lit(list(range(DAYS_PER_WEEK)))))
        .groupBy("queueId", date_add("day", col("days_later")).alias("day"))
        .agg(
            F.sum(when(is_same_day, col("matches"))).alias("matches"),
            hll_sketch_estimate(hll_union_agg(when(is_same_day, col("sketch")))).alias(
                "players"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("players_7d"),
        )
        .filter(col("matches").isNotNull())
    )


def play_slots(headers: DataFrame) -> DataFrame:
    """Aggregate each player's matches into time slots one session timeout long. ``headers`` may be a stream.

    Matches in the same slot always belong to the same session, so :func:`play_sessions` only needs these aggregates.
    """
    start_millis = col("gameStartTimestamp")
    return (
        headers.filter(start_millis.isNotNull())
        .select(
            explode(parse_human_players("participants")).alias("puuid"), start_millis
        )
        .groupBy("puuid", floor(start_millis / SESSION_TIMEOUT_MILLIS).alias("slot"))
        .agg(
            F.min(start_millis).alias("first"),
            F.max(start_millis).alias("last"),
            count("*").alias("matches"),
        )
    )


def play_sessions(slots: DataFrame) -> DataFrame:
    """Sessionize :func:`play_slots` output, splitting where the gap between match starts exceeds the timeout.

    A player has at most 24 slots per day, so window partition size is bounded by the date range, not the match count.
    """
    player_window = Window.partitionBy("puuid").orderBy("slot")
    is_new_session = (
        col("first") - lag("last").over(player_window) > SESSION_TIMEOUT_MILLIS
    )
    return (
        slots.withColumn("after_break", is_new_session)
        .withColumn("session", count_if("after_break").over(player_window))
        .groupBy("puuid", "session")
        .agg(
            timestamp_millis(F.min("first")).alias("first_start"),
            timestamp_millis(F.max("last")).alias("last_start"),
            F.sum("matches").alias("matches"),
        )
        .drop("session")
    )
