"""Player queries: comparisons, performance, teammates and activity."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.analytics import activity, benchmarks, comparison, players, social
from matchlytics.queries.inputs import Inputs

PLAYER_SKETCHES = "daily_player_sketches"


def player_position_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort player's per-position averages with the cohort's averages for that position."""
    data = Inputs(spark, data_dir)
    return comparison.position_averages(data.participants, data.cohort)


def compare_to_top_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort player's averages with those of the top-ranked player in their main position."""
    data = Inputs(spark, data_dir)
    return comparison.compare_to_top_player(data.participants, data.ladder, data.cohort)


def player_champion_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's three most played champions, with their win-loss record on each."""
    return players.champion_pool(Inputs(spark, data_dir).participants)


def player_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest winning and losing streaks, and their current streak."""
    data = Inputs(spark, data_dir)
    return players.win_loss_streaks(data.participants, data.headers)


def player_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's win-loss record and recent form before each of their matches."""
    data = Inputs(spark, data_dir)
    return players.recent_form(data.participants, data.headers)


def points_at_match_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's ladder points as of the start of each of their matches."""
    data = Inputs(spark, data_dir)
    return players.points_at_match_time(
        data.participants, data.headers, data.profiles, data.ladder
    )


def frequent_duos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of frequent teammates, with their record together and against each other."""
    return social.frequent_duos(Inputs(spark, data_dir).participants)


def premade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find premade groups as connected components of the frequent-teammate graph."""
    return social.premade_groups(Inputs(spark, data_dir).participants)


def unprofiled_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players in stored matches who have no profile, as candidates for expanding data collection."""
    data = Inputs(spark, data_dir)
    return social.find_players_without_profile(data.headers, data.profiles, data.cohort)


def crawl_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from the cohort to each player through shared matches."""
    data = Inputs(spark, data_dir)
    return social.crawl_distance(data.headers, data.cohort)


def queue_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match counts and durations by platform, queue and day, with subtotals."""
    return activity.queue_activity(Inputs(spark, data_dir).headers)


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write player sketches per queue and day, and use them to estimate daily and weekly active players."""
    data = Inputs(spark, data_dir)
    sketches = (
        data.trial_store()
        .result(PLAYER_SKETCHES)
        .write(activity.daily_player_sketches(data.headers))
    )
    return activity.estimate_active_players(sketches)


def approx_stat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentile benchmarks of the main metrics per position."""
    return benchmarks.stat_percentiles(Inputs(spark, data_dir).participants)


def approx_performance_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each game's damage, gold and KDA relative to all games on the same champion."""
    return benchmarks.performance_grades(Inputs(spark, data_dir).participants)
