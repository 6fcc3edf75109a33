"""Elo-style player ratings, computed by replaying the match history in weekly rating periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from matchlytics.analytics.games import split_by_match_size, with_start_timestamp
from matchlytics.functions.times import utc_date_from_millis, week_start_date
from matchlytics.rules import TEAM_SIZE
from matchlytics.schemas import REAL, TEXT, WHOLE, build_struct
from matchlytics.scratch import Scratch, materialize
from matchlytics.sources.tables import create_empty_df

INITIAL_RATING = 1500.0
RATING_SCALE = 400
K_FACTOR = 32

# Above this many games in a rating period, each game is down-weighted proportionally.
FULL_WEIGHT_GAMES = 20

RATINGS_SCHEMA = build_struct(puuid=TEXT, games=WHOLE, rating=REAL)


def compute_player_ratings(participants: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute the final rating of every player with at least one rated match.

    Weeks are processed sequentially, but matches within a week are independent. Each iteration reads
    only that week's partition of the rated matches.
    """
    spark = participants.sparkSession
    with Scratch(spark) as scratch:
        matches = scratch.save(
            get_rated_matches(participants, headers).hint("rebalance", "week"),
            partition_by=["week"],
        )
        weeks = sorted(row.week for row in matches.select("week").distinct().collect())
        ratings = create_empty_df(spark, RATINGS_SCHEMA)
        for week in weeks:
            save = materialize if week == weeks[-1] else scratch.save
            ratings = save(update_ratings(ratings, matches.filter(col("week") == week)))
        return ratings


def get_rated_matches(participants: DataFrame, headers: DataFrame) -> DataFrame:
    """Return timestamped matches that have exactly five ``winners`` and five ``losers``, with their UTC ``week``."""
    regular_df, _ = split_by_match_size(participants)
    teams = regular_df.groupBy("matchId").agg(
        collect_list(when(col("win"), col("puuid"))).alias("winners"),
        collect_list(when(~col("win"), col("puuid"))).alias("losers"),
    )
    complete_teams = teams.filter(
        (array_size("winners") == TEAM_SIZE) & (array_size("losers") == TEAM_SIZE)
    )
    week = week_start_date(utc_date_from_millis("gameStartTimestamp"))
    return with_start_timestamp(complete_teams, headers).select(
        "matchId", "winners", "losers", week.alias("week")
    )


def update_ratings(ratings: DataFrame, matches: DataFrame) -> DataFrame:
    """Apply one rating period to ``ratings``, scoring every match against the ratings at the start of the period."""
    match_players = matches.select(
        "matchId", posexplode(concat("winners", "losers")).alias("seat", "puuid")
    )
    sign = when(col("seat") < TEAM_SIZE, 1).otherwise(-1)
    rating = coalesce("rating", lit(INITIAL_RATING))
    rating_diff = F.sum(sign * rating).over(Window.partitionBy("matchId")) / TEAM_SIZE
    # Actual minus expected score: the losers' expected score for winners, and its negative for losers.
    residual = sign / (1 + F.pow(lit(10.0), rating_diff / RATING_SCALE))
    residuals_df = match_players.join(ratings, "puuid", "left").select(
        "puuid", residual.alias("surprise")
    )

    new_games = count("surprise")
    weight = FULL_WEIGHT_GAMES / greatest(new_games, lit(FULL_WEIGHT_GAMES))
    rating_delta = K_FACTOR * weight * zeroifnull(F.sum("surprise"))
    return (
        residuals_df.unionByName(ratings, allowMissingColumns=True)
        .groupBy("puuid")
        .agg(
            (zeroifnull(F.max("games")) + new_games).alias("games"),
            (coalesce(F.max("rating"), lit(INITIAL_RATING)) + rating_delta).alias(
                "rating"
            ),
        )
    )
