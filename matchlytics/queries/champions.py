"""Champion and team queries: rankings, trends, matchups and win rate breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.analytics import champions, ranking, teams
from matchlytics.analytics.events import event_leaders
from matchlytics.analytics.players import points_at_match_time
from matchlytics.plans import publishing
from matchlytics.queries.inputs import Inputs
from matchlytics.scratch import Scratch

POINTS_PER_BAND = 250
SECONDS_PER_BAND = 300


def best_champions(
    spark: SparkSession, data_dir: str, position_code: int | None = None
) -> DataFrame:
    """Publish the cohort's top five champions per position, filtering the result by ``position_code`` if given."""
    data = Inputs(spark, data_dir)
    store = data.trial_store()
    with Scratch(spark) as scratch:
        best = publishing.publish_best_champions(
            store, scratch.save(ranking.aggregate_champion_counts(data.cohort_games))
        )
    return (
        best
        if position_code is None
        else publishing.read_best_champions(store, position_code)
    )


def champion_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the champion, position, outcome and ban for each cohort game."""
    data = Inputs(spark, data_dir)
    return publishing.publish_champion_rows(data.trial_store(), data.cohort_games)


def ban_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each champion's ban rate in the cohort's games."""
    data = Inputs(spark, data_dir)
    with Scratch(spark) as scratch:
        return publishing.publish_ban_rates(
            data.trial_store(),
            scratch.save(ranking.aggregate_champion_counts(data.cohort_games)),
        )


def champion_tier_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every champion per position across all stored players."""
    return ranking.tier_list(Inputs(spark, data_dir).participants)


def best_champions_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each patch's top champions across all players, partitioned by patch."""
    data = Inputs(spark, data_dir)
    return publishing.publish_patch_rankings(
        data.trial_store(), data.participants, data.headers
    )


def top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five players and top five champions for each special event in the cohort's games."""
    return event_leaders(Inputs(spark, data_dir).cohort_games)


def champion_patch_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patch-over-patch changes in each champion's pick share and win rate."""
    data = Inputs(spark, data_dir)
    return champions.patch_trends(data.participants, data.headers)


def champion_rolling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's daily game count and rolling seven-day win rate."""
    data = Inputs(spark, data_dir)
    return champions.rolling_rates(data.participants, data.headers)


def champion_rates_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute champion pick and win rates, bucketed by the player's ladder points at match time."""
    data = Inputs(spark, data_dir)
    games = points_at_match_time(
        data.participants, data.headers, data.profiles, data.ladder, "championId", "win"
    )
    return champions.rates_by_bucket(games, "leaguePoints", POINTS_PER_BAND)


def champion_rates_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute champion win rates by game length, in five-minute buckets."""
    return champions.rates_by_bucket(
        Inputs(spark, data_dir).participants, "gameLength", SECONDS_PER_BAND
    )


def champion_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all matches in which each champion is picked or banned."""
    return champions.presence(Inputs(spark, data_dir).participants)


def perk_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's win rate by main perk."""
    return champions.perk_win_rates(Inputs(spark, data_dir).participants)


def position_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the three position labels, and how often games are played out of position."""
    return champions.position_agreement(Inputs(spark, data_dir).participants)


def lane_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's performance against each opponent in the same position."""
    return teams.lane_matchups(Inputs(spark, data_dir).participants)


def frequent_team_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of champions frequently picked on the same team, with their win rates."""
    return teams.frequent_champion_sets(Inputs(spark, data_dir).participants)


def objective_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of the team that takes each objective first."""
    return teams.objective_win_rates(Inputs(spark, data_dir).participants)
