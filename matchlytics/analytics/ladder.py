"""Ladder history: standings, tenure, churn and name changes.

Snapshots are first reduced to one row per player and day, so per-player window partitions are bounded by
the date range, regardless of how many rows a player has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lag,
    lead,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from matchlytics.functions.times import to_utc_date
from matchlytics.operators.selection import last_per_key
from matchlytics.operators.timeline import Timeline
from matchlytics.scratch import materialize


def daily_standings(ladder: DataFrame) -> DataFrame:
    """Compute each player's daily rank by points, and the change since their previous day on the ladder.

    Ranks are derived from a daily histogram of points to avoid sorting all of a day's players in one task.
    """
    snapshots = ladder.filter(col("leaguePoints").isNotNull()).select(
        to_utc_date("regDate").alias("day"),
        "summonerId",
        "summonerName",
        "leaguePoints",
        "regDate",
    )
    daily_points = materialize(
        last_per_key(snapshots, ["day", "summonerId"], ["regDate"]).drop("regDate")
    )
    higher_points_window = (
        Window.partitionBy("day")
        .orderBy(desc("leaguePoints"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        daily_points.groupBy("day", "leaguePoints")
        .count()
        .select(
            "day",
            "leaguePoints",
            (zeroifnull(F.sum("count").over(higher_points_window)) + 1).alias("rank"),
        )
    )
    player_window = Window.partitionBy("summonerId").orderBy("day")
    return daily_points.join(ranks, ["day", "leaguePoints"]).select(
        *daily_points.columns,
        "rank",
        lag("day").over(player_window).alias("previous_day"),
        (col("leaguePoints") - lag("leaguePoints").over(player_window)).alias(
            "points_change"
        ),
        (lag("rank").over(player_window) - col("rank")).alias("rank_change"),
    )


def tenure_periods(ladder: DataFrame) -> DataFrame:
    """Return each player's continuous periods on the ladder. Days with no snapshot at all do not end a period."""
    days_listed = row_number().over(Window.partitionBy("summonerId").orderBy("day"))
    return (
        _daily_ladder_entries(ladder)
        .withColumn("days_missed", col("day_number") - days_listed)
        .groupBy("summonerId", "days_missed")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("days"),
            F.max("peak_points").alias("peak_points"),
            bool_or(col("next_day").isNull()).alias("ongoing"),
        )
        .drop("days_missed")
    )


def daily_churn(ladder: DataFrame) -> DataFrame:
    """Count the players who stayed on, entered, returned to and left the ladders on each snapshot day."""
    player_window = Window.partitionBy("summonerId").orderBy("day")
    days_since_seen = col("day_number") - lag("day_number").over(player_window)
    arrival = (
        when(days_since_seen == 1, "stayed")
        .when(days_since_seen.isNull(), "entered")
        .otherwise("returned")
    )
    departure = when(
        ~lead("day").over(player_window).eqNullSafe(col("next_day")), "departed"
    )
    transitions = array(
        struct("day", arrival.alias("move")),
        struct(col("next_day").alias("day"), departure.alias("move")),
    )
    transition = col("move")
    return (
        _daily_ladder_entries(ladder)
        .select(transitions.alias("moves"))
        .select(inline("moves"))
        .filter(transition.isNotNull())
        .groupBy("day")
        .agg(
            count_if(transition != "departed").alias("players"),
            *(
                count_if(transition == name).alias(name)
                for name in ("stayed", "entered", "returned", "departed")
            ),
        )
    )


def name_history(ladder: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of player names, with versions numbered from 1 and their validity periods."""
    name_snapshots = ladder.select("summonerId", "regDate", "summonerName").dropna()
    name_changed = ~col("summonerName").eqNullSafe(get("previous_name", 0))
    versioned_snapshots = (
        Timeline.of(name_snapshots, "summonerId", ["regDate"], drawn_from=ladder)
        .with_previous("previous_name", col("summonerName"))
        .with_sums_before(names_before=name_changed.cast("int"))
        .rows.withColumn("own_version", col("names_before") + name_changed.cast("int"))
    )
    # The first snapshot with a new name is also added to the previous version's group to set its valid_to.
    is_own_version = col("version") == col("own_version")
    return (
        versioned_snapshots.withColumn(
            "version",
            explode(sequence("names_before", "own_version").cast("array<int>")),
        )
        .filter(col("version") > 0)
        .groupBy("summonerId", "version")
        .agg(
            F.max(when(is_own_version, col("summonerName"))).alias("summonerName"),
            F.min("regDate").alias("valid_from"),
            F.max(when(~is_own_version, col("regDate"))).alias("valid_to"),
            count_if(is_own_version).alias("snapshots"),
        )
    )


def _daily_ladder_entries(ladder: DataFrame) -> DataFrame:
    """Return one row per player and day, with the day's index among snapshot days and the next snapshot day."""
    snapshots = ladder.withColumn("day", to_utc_date("regDate"))
    calendar = (
        snapshots.agg(sort_array(collect_set("day")).alias("days"))
        .select("days", posexplode("days").alias("day_number", "day"))
        .select(
            "day", "day_number", get("days", col("day_number") + 1).alias("next_day")
        )
    )
    daily_entries = snapshots.groupBy("summonerId", "day").agg(
        F.max("leaguePoints").alias("peak_points")
    )
    # Safe to broadcast: the calendar grows by at most 366 rows a year, regardless of player count.
    return daily_entries.join(broadcast(calendar), "day")
