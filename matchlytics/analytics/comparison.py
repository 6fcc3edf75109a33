"""Per-position performance comparisons between top players."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    desc_nulls_last,
    first,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
)

from matchlytics.analytics.cohort import Cohort
from matchlytics.functions.game import has_valid_position
from matchlytics.operators.selection import first_per_key

# Maps each compared measure to its column label in the comparison export.
MEASURE_LABELS = {
    "gameLength": "Game Length",
    "win": "Win",
    "kda": "KDA",
    "totalDamageDealtToChampions": "Damage",
    "totalDamageTaken": "Damage Taken",
    "goldPerMinute": "Gold",
}
MEASURES = tuple(MEASURE_LABELS)


def player_comparison_rows(games: DataFrame) -> DataFrame:
    """Select the compared measures for each game and rename them to their export labels."""
    return games.select("puuid", "teamPosition", *MEASURES).toDF(
        "puuid", "Position", *MEASURE_LABELS.values()
    )


def position_averages(participants: DataFrame, cohort: Cohort) -> DataFrame:
    """Compute each cohort player's mean per measure and position, along with the mean over all cohort games there.

    Games are pre-aggregated, so each window partition has one row per cohort player regardless of game count.
    """
    position_window = Window.partitionBy("teamPosition")
    sum_exprs = [
        F.sum(col(name).cast("double")).alias(f"{name}_sum") for name in MEASURES
    ]
    count_exprs = [count(name).alias(f"{name}_count") for name in MEASURES]

    def build_means_struct(measure: str) -> Column:
        sum_col = f"{measure}_sum"
        count_col = f"{measure}_count"
        return struct(
            lit(measure).alias("measure"),
            try_divide(sum_col, count_col).alias("player_mean"),
            try_divide(
                F.sum(sum_col).over(position_window),
                F.sum(count_col).over(position_window),
            ).alias("position_mean"),
        )

    return (
        cohort.restrict(participants.filter(has_valid_position()))
        .groupBy("puuid", "teamPosition")
        .agg(count("*").alias("games"), *sum_exprs, *count_exprs)
        .withColumn("means", array(*map(build_means_struct, MEASURES)))
        .select("puuid", "teamPosition", "games", inline("means"))
        .select(
            "puuid", "teamPosition", "measure", "games", "player_mean", "position_mean"
        )
    )


def compare_to_top_player(
    participants: DataFrame, ladder: DataFrame, cohort: Cohort
) -> DataFrame:
    """Compare each cohort player's means in their main position with that position's top player by ladder points."""
    means = array(*(avg(col(name).cast("double")) for name in MEASURES))
    position_stats = (
        cohort.restrict(participants.filter(has_valid_position()))
        .groupBy("puuid", "teamPosition")
        .agg(count("*").alias("games"), means.alias("player_mean"))
    )
    main_positions = first_per_key(
        position_stats, ["puuid"], [-col("games"), "teamPosition"]
    )
    points_window = Window.partitionBy("teamPosition").orderBy(
        desc_nulls_last("points"), "puuid"
    )
    return (
        main_positions.join(_latest_points(ladder, cohort), "puuid", "left")
        .withColumns(
            {
                "measure": lit(list(MEASURES)),
                "top_puuid": first("puuid").over(points_window),
                "top_mean": first("player_mean").over(points_window),
            }
        )
        .select(
            "puuid",
            "teamPosition",
            "top_puuid",
            inline(arrays_zip("measure", "player_mean", "top_mean")),
        )
        .select(
            "puuid", "measure", "teamPosition", "top_puuid", "player_mean", "top_mean"
        )
    )


def _latest_points(ladder: DataFrame, cohort: Cohort) -> DataFrame:
    cohort_snapshots = Cohort(cohort.rows, "summonerId", cohort.size).restrict(
        ladder, "summonerId"
    )
    latest_points = cohort_snapshots.groupBy("summonerId").agg(
        max_by("leaguePoints", "regDate").alias("points")
    )
    return cohort.rows.join(latest_points, "summonerId").select("puuid", "points")
