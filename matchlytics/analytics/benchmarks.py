"""Performance percentiles and grades, computed from mergeable quantile summaries to avoid sorting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from matchlytics.functions.game import has_valid_position
from matchlytics.operators.joins import SizedFrame

BENCHMARK_MEASURES = (
    "gameLength",
    "kda",
    "totalDamageDealtToChampions",
    "totalDamageTaken",
    "goldPerMinute",
)
PERCENTILES = (10, 25, 50, 75, 90, 99)
GRADED_MEASURES = {
    "damage_grade": "damagePerMinute",
    "gold_grade": "goldPerMinute",
    "kda_grade": "kda",
}

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

# Grades come from a seven-step binary search over 2^7 - 1 quantiles, giving a step size below 0.008.
GRADE_SEARCH_DEPTH = 7
NUM_GRADE_QUANTILES = 2**GRADE_SEARCH_DEPTH - 1


def stat_percentiles(participants: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the benchmark measures per position, with rank error at most 0.001."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n"),
            percentile_approx(
                col(measure).cast("double"), probabilities, PERCENTILE_ACCURACY
            ).alias("values"),
        )
        for measure in BENCHMARK_MEASURES
    ]
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "values")
    return (
        participants.filter(has_valid_position())
        .groupBy("teamPosition")
        .agg(array(*summaries).alias("summaries"))
        .select("teamPosition", inline("summaries"))
        .select("*", explode(percentile_map).alias("percentile", "value"))
        .select("teamPosition", "measure", "percentile", "n", "value")
    )


def performance_grades(participants: DataFrame) -> DataFrame:
    """Grade each game's damage, gold and KDA by approximate percentile rank among games on the same champion.

    A grade is the fraction of games with an equal or lower value, accurate to within 0.01. Per-champion
    quantile arrays are broadcast, so the games themselves are neither sorted nor shuffled.
    """
    games = participants.filter(col("championId").isNotNull())
    probabilities = expr(
        f"array({', '.join(f'{i / NUM_GRADE_QUANTILES}D' for i in range(1, NUM_GRADE_QUANTILES + 1))})"
    )
    champion_quantiles = games.groupBy("championId").agg(
        *(
            percentile_approx(measure, probabilities, PERCENTILE_ACCURACY).alias(
                f"{measure}_ladder"
            )
            for measure in GRADED_MEASURES.values()
        )
    )
    graded = games.join(SizedFrame.saved(champion_quantiles).join_side, "championId")
    graded = graded.withColumns({grade: lit(0) for grade in GRADED_MEASURES})
    for stride in (2**power for power in reversed(range(GRADE_SEARCH_DEPTH))):
        graded = graded.withColumns(
            {
                grade: expr(
                    f"{grade} + if({measure}_ladder[{grade} + {stride - 1}] <= {measure}, {stride}, 0)"
                )
                for grade, measure in GRADED_MEASURES.items()
            }
        )
    grade_cols = [
        when(col(measure).isNotNull(), col(grade) / NUM_GRADE_QUANTILES).alias(grade)
        for grade, measure in GRADED_MEASURES.items()
    ]
    return graded.select("matchId", "puuid", "championId", *grade_cols)
