"""Predict the match winner using only the two teams' champion picks."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from matchlytics.analytics.games import (
    split_by_match_size,
    is_recent_match,
    with_start_timestamp,
)
from matchlytics.rules import TEAM_IDS, TEAM_SIZE

# Total L2 penalty rather than per match, so regularisation weakens as the training set grows. Equivalent
# to a prior standard deviation of about 0.2 on each champion's effect on the log-odds.
L2_PENALTY = 25.0
MAX_PROBABILITY = 0.999
# CountVectorizer would otherwise keep only the most frequent tokens.
MAX_VOCAB_SIZE = 2**31 - 1


def build_drafts(participants: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per timestamped 5v5 match with both line-ups, ``won`` (for the first team) and ``recent``."""
    is_first_team, is_second_team = (col("teamId") == team_id for team_id in TEAM_IDS)
    regular_df, _ = split_by_match_size(participants)
    lineups = regular_df.groupBy("matchId").agg(
        collect_list(when(is_first_team, col("championId"))).alias("first_team"),
        collect_list(when(is_second_team, col("championId"))).alias("second_team"),
        (count_if(is_first_team & col("win")) > 0).alias("won"),
    )
    complete_lineups = lineups.filter(
        (array_size("first_team") == TEAM_SIZE)
        & (array_size("second_team") == TEAM_SIZE)
    )
    return (
        with_start_timestamp(complete_lineups, headers)
        .withColumn("recent", is_recent_match(headers))
        .drop("gameStartTimestamp")
    )


def train(matches: DataFrame) -> PipelineModel:
    """Fit a logistic regression on :func:`build_drafts` output, with one effect per champion and one for the side.

    Each match yields one example per side, so a champion's effects on the two teams are equal and opposite.
    A synthetic win and loss without champions keep the model defined when the training set is empty.
    """
    label = col("won").cast("double")
    mirrored_examples = array(
        struct(_draft_tokens("first").alias("tokens"), label.alias("label")),
        struct(_draft_tokens("second").alias("tokens"), (1 - label).alias("label")),
    )
    synthetic_df = matches.sparkSession.range(0, 2, 1, 1).select(
        array(lit("first")), col("id").cast("double")
    )
    training_df = matches.select(inline(mirrored_examples)).union(synthetic_df)
    reg_param = L2_PENALTY / (2 * matches.count() + 2)
    regression = LogisticRegression(
        regParam=reg_param, fitIntercept=False, standardization=False, tol=1e-5
    )
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=MAX_VOCAB_SIZE
    )
    return Pipeline(stages=[vectorizer, regression]).fit(training_df)


def predict(model: PipelineModel, matches: DataFrame) -> DataFrame:
    """Return the first team's win probability and the actual outcome for each row of :func:`build_drafts`."""
    scored_df = model.transform(matches.withColumn("tokens", _draft_tokens("first")))
    probability = least(
        greatest(vector_to_array(col("probability"))[1], lit(1 - MAX_PROBABILITY)),
        lit(MAX_PROBABILITY),
    )
    return scored_df.select("matchId", "won", probability.alias("win_probability"))


def _draft_tokens(side: str) -> Column:
    """Tokenise a draft from one side's perspective: the side name, allied champions and enemy champions."""
    opposing_side = "second" if side == "first" else "first"
    return concat(
        array(lit(side)),
        transform(
            f"{side}_team",
            lambda champion: concat(lit("with "), champion.cast("string")),
        ),
        transform(
            f"{opposing_side}_team",
            lambda champion: concat(lit("against "), champion.cast("string")),
        ),
    )
