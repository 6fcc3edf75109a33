"""Naive Bayes classifier that predicts a player's position from their champion and game metrics.

Training takes one aggregation and scoring takes one join. Null features and unseen champions are
ignored in the score, so every row gets a prediction.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, expr, grouping, lit

from matchlytics.functions.game import has_valid_position
from matchlytics.operators.joins import broadcast_if_small
from matchlytics.rules import POSITIONS
from matchlytics.scratch import materialize

# Numeric features used alongside the champion. asinh compresses long tails like a log but accepts any real value.
FEATURES = {
    "vision": "asinh(visionScorePerMinute)",
    "gold": "asinh(goldPerMinute)",
    "damage_dealt": "asinh(damagePerMinute)",
    "damage_taken": "asinh(60 * try_divide(totalDamageTaken, gameLength))",
    "kda": "asinh(kda)",
    "turrets": "asinh(turretKills)",
    "solo_kills": "asinh(soloKills)",
}

# Additive smoothing for each champion and position, so that no position has zero probability.
PSEUDO_GAMES = 0.5
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class PositionModel:
    """Game counts per champion, pivoted by position, and each feature's mean and variance per position."""

    champion_games: DataFrame
    moments: dict[str, Row]

    def predict(self, games: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the most likely position."""
        scores = [
            f"named_struct('score', {self._score(position)}, 'name', '{position}')"
            for position in self.moments
        ]
        prediction = (
            expr(f"array_max(array({', '.join(scores)})).name")
            if scores
            else lit(POSITIONS[0])
        )
        joined_df = games.join(
            broadcast_if_small(self.champion_games), "championId", "left"
        )
        return joined_df.select(*games.columns, prediction.alias("predicted"))

    def _score(self, position: str) -> str:
        """Build the SQL expression for the log-likelihood of ``position``, up to a constant shared by all positions."""
        moments = self.moments[position]
        terms = [f"ln(coalesce({position}, {moments.games}L) + {PSEUDO_GAMES}D)"]
        for name, feature in FEATURES.items():
            if all(row[name].mean is not None for row in self.moments.values()):
                mean = moments[name].mean
                variance = max(moments[name].variance, MIN_VARIANCE)
                neg_log_likelihood = f"pow({feature} - ({mean}D), 2) / {2 * variance}D + ({math.log(variance) / 2}D)"
                terms.append(f"coalesce({neg_log_likelihood}, 0D)")
        return " - ".join(terms)


def train(games: DataFrame) -> PositionModel:
    """Fit the model on the games that have a valid position."""
    moment_exprs = [
        expr(
            f"named_struct('mean', avg({feature}), 'variance', var_pop({feature})) AS {name}"
        )
        for name, feature in FEATURES.items()
    ]
    stats_df = materialize(
        games.filter(has_valid_position())
        .groupingSets(
            [["teamPosition", "championId"], ["teamPosition"]],
            "teamPosition",
            "championId",
        )
        .agg(
            (grouping("championId") == 1).alias("all_champions"),
            count("*").alias("games"),
            *moment_exprs,
        )
    )
    champion_games = (
        stats_df.filter(col("championId").isNotNull())
        .groupBy("championId")
        .pivot("teamPosition", list(POSITIONS))
        .sum("games")
        .fillna(0)
    )
    return PositionModel(
        champion_games,
        {row.teamPosition: row for row in stats_df.filter("all_champions").collect()},
    )
