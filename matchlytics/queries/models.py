"""Rating and prediction queries. Predictive models exclude the last seven days from training as a holdout set."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchlytics.analytics.games import split_by_recency
from matchlytics.functions.game import has_valid_position
from matchlytics.models import (
    draft,
    positions,
    ratings,
    recommendations,
    strength,
    styles,
    takeovers,
)
from matchlytics.queries.inputs import Inputs
from matchlytics.scratch import Scratch


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an Elo-style rating for every player by replaying the match history week by week."""
    data = Inputs(spark, data_dir)
    return ratings.compute_player_ratings(data.participants, data.headers)


def champion_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's opponent-adjusted strength per position."""
    return strength.compute_champion_strength(Inputs(spark, data_dir).participants)


def draft_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts the winner from the draft, then reload it to score recent matches."""
    data = Inputs(spark, data_dir)
    scratch = Scratch(spark)
    drafts = scratch.save(draft.build_drafts(data.participants, data.headers))
    model_path = (scratch / "model").path
    draft.train(drafts.filter(~col("recent"))).save(model_path)
    return draft.predict(PipelineModel.load(model_path), drafts.filter("recent"))


def infer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the position for games without a valid one, and for the holdout games for evaluation."""
    data = Inputs(spark, data_dir)
    training, holdout = split_by_recency(data.participants, data.headers)
    to_predict = holdout.unionByName(
        training.filter(~has_valid_position().eqNullSafe(True))
    )
    return (
        positions.train(training)
        .predict(to_predict)
        .select("matchId", "puuid", "teamPosition", "predicted")
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular players into five play styles by their average metrics."""
    return styles.cluster_play_styles(Inputs(spark, data_dir).participants)


def recommend_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five champions per player using collaborative filtering."""
    data = Inputs(spark, data_dir)
    training, _ = split_by_recency(data.participants, data.headers)
    return recommendations.recommend(training)


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular player's most anomalous week, flagged if several signals suggest an account takeover."""
    data = Inputs(spark, data_dir)
    return takeovers.detect_suspicious_accounts(
        data.participants, data.headers, data.profiles, data.ladder
    )
