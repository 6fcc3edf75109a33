"""Detect possible account takeovers from abrupt changes in player behaviour.

Each player-week is compared with the player's prior weeks on five z-score signals. A single anomalous signal
is common, since players try new champions and have lucky weeks, so flagging requires several at once.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    log,
    max_by,
    min_by,
    percentile_approx,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from matchlytics.analytics.games import with_start_timestamp
from matchlytics.functions.game import has_valid_position
from matchlytics.functions.times import (
    DAYS_PER_WEEK,
    to_utc_date,
    utc_date_from_millis,
    week_start_date,
)
from matchlytics.operators.selection import last_per_key
from matchlytics.scratch import materialize

# Relative signals are standardised across players in the same week, the other two against the player's own history.
RELATIVE_SIGNALS = ("champion_shift", "position_shift", "ladder_climb")
SIGNALS = (*RELATIVE_SIGNALS, "win_rise", "kda_rise")

# Minimum number of games, both in a week and before it, for the week to be scored.
MIN_GAMES = 8

# A signal is anomalous at or above this z-score. An account is flagged when enough are anomalous in one week.
Z_SCORE_THRESHOLD = 3.0
MIN_ANOMALOUS_SIGNALS = 2

# A champion or position is unusual for a player if it accounts for less than this share of their prior games.
USUAL_SHARE = 0.1
MIN_VARIANCE = 1e-9
# Quantiles of a normal distribution at -1, 0 and +1 standard deviations from the mean.
ONE_SIGMA_QUANTILES = (0.159, 0.5, 0.841)

PLAYER_WEEK_KEYS = ["puuid", "week"]
TOTAL_COLUMNS = ("games", "decided", "wins", "kda_games", "kda_sum", "kda_squares")


def detect_suspicious_accounts(
    participants: DataFrame, headers: DataFrame, profiles: DataFrame, ladder: DataFrame
) -> DataFrame:
    """Return each player's most anomalous eligible week, if any, with its signals, ``score`` and ``flagged``.

    Games are pre-aggregated to weekly counts, so window sizes are bounded by the number of weeks and champions.
    """
    changes = _compute_weekly_changes(_aggregate_weekly_counts(participants, headers))
    signals_df = _standardize_within_week(
        materialize(
            changes.join(
                _compute_ladder_climbs(profiles, ladder), PLAYER_WEEK_KEYS, "left"
            )
        )
    )
    anomaly_count = reduce(
        add,
        ((zeroifnull(signal) >= Z_SCORE_THRESHOLD).cast("int") for signal in SIGNALS),
    )
    score = reduce(add, (greatest(signal, lit(0.0)) for signal in SIGNALS))
    scored_df = signals_df.select(
        *PLAYER_WEEK_KEYS,
        "games",
        "games_before",
        *SIGNALS,
        score.alias("score"),
        (anomaly_count >= MIN_ANOMALOUS_SIGNALS).alias("flagged"),
    )
    return last_per_key(scored_df, ["puuid"], ["flagged", "score", "week"])


def _aggregate_weekly_counts(participants: DataFrame, headers: DataFrame) -> DataFrame:
    log_kda = asinh("kda")
    return (
        with_start_timestamp(participants, headers)
        .groupBy(
            "puuid",
            week_start_date(utc_date_from_millis("gameStartTimestamp")).alias("week"),
            "championId",
            when(has_valid_position(), col("teamPosition")).alias("position"),
        )
        .agg(
            count("*").alias("games"),
            count("win").alias("decided"),
            count_if("win").alias("wins"),
            count(log_kda).alias("kda_games"),
            F.sum(log_kda).alias("kda_sum"),
            F.sum(log_kda * log_kda).alias("kda_squares"),
        )
    )


def _compute_weekly_changes(counts: DataFrame) -> DataFrame:
    """Compute unusual champion and position log-odds, and win rate and KDA z-scores, per eligible player-week."""

    def count_unusual_games(category_col: str) -> Column:
        prior_games = zeroifnull(F.sum("games").over(_prior_weeks_window(category_col)))
        is_unusual = col(category_col).isNotNull() & (
            prior_games < USUAL_SHARE * F.sum("games").over(_prior_weeks_window())
        )
        return when(is_unusual, col("games")).otherwise(0)

    def log_odds(count_col: str) -> Column:
        return log((col(count_col) + 0.5) / (col("games") - col(count_col) + 0.5))

    unusual_counts = {
        "on_new_champions": count_unusual_games("championId"),
        "in_new_positions": count_unusual_games("position"),
    }
    return (
        counts.repartition("puuid")
        .withColumns(unusual_counts)
        .groupBy(*PLAYER_WEEK_KEYS)
        .agg(*(F.sum(name).alias(name) for name in (*TOTAL_COLUMNS, *unusual_counts)))
        .withColumns(
            {
                f"{name}_before": F.sum(name).over(_prior_weeks_window())
                for name in TOTAL_COLUMNS
            }
        )
        .filter((col("games") >= MIN_GAMES) & (col("games_before") >= MIN_GAMES))
        .select(
            *PLAYER_WEEK_KEYS,
            "games",
            "games_before",
            log_odds("on_new_champions").alias("champion_shift"),
            log_odds("in_new_positions").alias("position_shift"),
            _two_sample_z_score("decided", "wins", "wins").alias("win_rise"),
            _two_sample_z_score("kda_games", "kda_sum", "kda_squares").alias(
                "kda_rise"
            ),
        )
    )


def _two_sample_z_score(count_col: str, sum_col: str, sum_sq_col: str) -> Column:
    """Return the z-score of this week's mean against the prior mean, using the variance of the combined sample."""

    def combined(name: str) -> Column:
        return col(name) + col(f"{name}_before")

    mean_diff = try_divide(sum_col, count_col) - try_divide(
        f"{sum_col}_before", f"{count_col}_before"
    )
    variance = (
        try_divide(combined(sum_sq_col), combined(count_col))
        - try_divide(combined(sum_col), combined(count_col)) ** 2
    )
    diff_variance = variance * (
        try_divide(lit(1), count_col) + try_divide(lit(1), f"{count_col}_before")
    )
    return when(variance > MIN_VARIANCE, mean_diff / sqrt(diff_variance))


def _compute_ladder_climbs(profiles: DataFrame, ladder: DataFrame) -> DataFrame:
    """Compute weekly league point gains from the previous week's last snapshot, falling back to this week's first."""
    player_window = Window.partitionBy("summonerId").orderBy("week")
    has_previous_week = (
        datediff("week", lag("week").over(player_window)) == DAYS_PER_WEEK
    )
    baseline_points = when(
        has_previous_week, lag("last").over(player_window)
    ).otherwise(col("first"))
    return (
        ladder.filter(col("leaguePoints").isNotNull())
        .groupBy("summonerId", week_start_date(to_utc_date("regDate")).alias("week"))
        .agg(
            min_by("leaguePoints", "regDate").alias("first"),
            max_by("leaguePoints", "regDate").alias("last"),
        )
        .withColumn("ladder_climb", col("last") - baseline_points)
        .join(profiles, "summonerId")
        .select(*PLAYER_WEEK_KEYS, "ladder_climb")
    )


def _standardize_within_week(player_weeks: DataFrame) -> DataFrame:
    """Convert the relative signals to per-week z-scores, so a new patch or season does not cause false positives.

    Location and scale are estimated from quantiles. The mean and standard deviation would be inflated by the
    outliers being detected, which would mask a large number of simultaneous takeovers.
    """

    def z_score(name: str) -> Column:
        lower, median, upper = (col(f"{name}_norm")[i] for i in range(3))
        return try_divide(col(name) - median, (upper - lower) / 2)

    quantiles = (
        percentile_approx(name, ONE_SIGMA_QUANTILES).alias(f"{name}_norm")
        for name in RELATIVE_SIGNALS
    )
    weekly_quantiles = player_weeks.groupBy("week").agg(*quantiles)
    z_scores = {name: z_score(name) for name in RELATIVE_SIGNALS}
    # Safe to broadcast: one row per calendar week, regardless of the number of players.
    return player_weeks.join(broadcast(weekly_quantiles), "week").withColumns(z_scores)


def _prior_weeks_window(*partition_cols: str) -> WindowSpec:
    window = Window.partitionBy("puuid", *partition_cols).orderBy(unix_date("week"))
    return window.rangeBetween(Window.unboundedPreceding, -1)
