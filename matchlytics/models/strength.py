"""Champion strength estimated from head-to-head results, adjusted for opponent strength."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchlytics.analytics.teams import pair_lane_opponents
from matchlytics.models import bradley_terry
from matchlytics.schemas import REAL, TEXT, WHOLE, build_struct

STRENGTH_SCHEMA = build_struct(
    teamPosition=TEXT, championId=WHOLE, duels=WHOLE, wins=WHOLE, strength=REAL
)

# Pickle the solver by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(bradley_terry)


def compute_champion_strength(participants: DataFrame) -> DataFrame:
    """Compute the Bradley-Terry strength of each champion in each position.

    The model only needs pairwise win counts. Spark aggregates the matches into that table, whose size is
    bounded by the number of champion pairs, and each position is then fitted independently.
    """
    opponent_losses = col("other.rows") - col("other.wins")
    pairwise_wins = (
        pair_lane_opponents(participants)
        .select(
            "teamPosition",
            col("own.championId").alias("winner"),
            col("other.championId").alias("loser"),
            (col("own.wins") * opponent_losses).alias("wins"),
        )
        .groupBy("teamPosition", "winner", "loser")
        .agg(F.sum("wins").alias("wins"))
        .where((col("winner") != col("loser")) & (col("wins") > 0))
    )
    return pairwise_wins.groupBy("teamPosition").applyInPandas(
        bradley_terry.fit_position, STRENGTH_SCHEMA
    )
