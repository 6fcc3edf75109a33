"""Per-player statistics: champion pool, streaks, recent form and ladder points at the time of each game."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    max_by,
    struct,
    timestamp_millis,
    try_divide,
    when,
    zeroifnull,
)

from matchlytics.analytics.games import with_start_timestamp
from matchlytics.functions.numbers import share_of_group
from matchlytics.operators.joins import broadcast_if_small
from matchlytics.operators.selection import top_k_per_group
from matchlytics.operators.timeline import Timeline
from matchlytics.scratch import materialize

CHAMPION_POOL_SIZE = 3
RECENT_FORM_GAMES = 5


def champion_pool(
    participants: DataFrame, top_n: int = CHAMPION_POOL_SIZE
) -> DataFrame:
    """Return each player's ``top_n`` most played champions. Windows run over one row per champion, not per game."""
    player_window = Window.partitionBy("puuid")
    champion_stats = (
        participants.filter(col("championId").isNotNull())
        .groupBy("puuid", "championId")
        .agg(
            count("*").alias("games"),
            count_if("win").alias("wins"),
            avg("kda").alias("kda"),
        )
        .withColumns(
            {
                "share": share_of_group("games", player_window),
                "pool_size": count("*").over(player_window),
            }
        )
    )
    top_champions = top_k_per_group(
        champion_stats, ["puuid"], [desc("games"), "championId"], top_n
    )
    return top_champions.select(
        "puuid", "rank", "championId", "games", "wins", "kda", "share", "pool_size"
    )


def win_loss_streaks(participants: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute each player's longest win and loss streaks, and their current streak (negative if losing).

    Uses gaps-and-islands grouping: games belong to the same streak exactly when they have the same outcome
    and the same number of prior games with the opposite outcome.
    """
    is_win = col("win")
    streak_length = col("length")
    streak_id = when(is_win, col("games_before") - col("wins_before")).otherwise(
        col("wins_before")
    )
    streaks = (
        _with_prior_record(_build_player_timelines(participants, headers))
        .rows.groupBy("puuid", "win", streak_id.alias("run"))
        .agg(count("*").alias("length"), F.max("games_before").alias("ends_at"))
    )
    return streaks.groupBy("puuid").agg(
        F.sum(streak_length).alias("games"),
        F.max(when(is_win, streak_length).otherwise(0)).alias("longest_win_streak"),
        F.max(when(~is_win, streak_length).otherwise(0)).alias("longest_loss_streak"),
        max_by(when(is_win, streak_length).otherwise(-streak_length), "ends_at").alias(
            "current_streak"
        ),
    )


def recent_form(
    participants: DataFrame, headers: DataFrame, num_games: int = RECENT_FORM_GAMES
) -> DataFrame:
    """For each game, return the player's prior record and their win rate and KDA over the previous ``num_games``."""

    def rolling_mean(field: str) -> Column:
        values = [
            get("previous", offset)[field].cast("double") for offset in range(num_games)
        ]
        non_null_count = reduce(
            add, (value.isNotNull().cast("int") for value in values)
        )
        return try_divide(reduce(add, map(zeroifnull, values)), non_null_count)

    timeline = _build_player_timelines(participants, headers, "kda").with_previous(
        "previous", struct("win", "kda"), num_games
    )
    return _with_prior_record(timeline).rows.select(
        "matchId",
        "puuid",
        "games_before",
        "wins_before",
        rolling_mean("win").alias("recent_win_rate"),
        rolling_mean("kda").alias("recent_kda"),
    )


def points_at_match_time(
    participants: DataFrame,
    headers: DataFrame,
    profiles: DataFrame,
    ladder: DataFrame,
    *extra_cols: str
) -> DataFrame:
    """Join each participant row to the player's latest ladder snapshot at or before the match start.

    This as-of join unions games and snapshots into one timeline and forward-fills the latest snapshot, avoiding
    a games-by-snapshots fan-out per player. ``extra_cols`` are additional participant columns to keep.
    """
    output_cols = ["matchId", "puuid", *extra_cols, "summonerId"]
    summoner_lookup = broadcast_if_small(profiles.select("puuid", "summonerId"))
    games = materialize(
        with_start_timestamp(
            participants.select("matchId", "puuid", *extra_cols), headers, "left"
        )
        .join(summoner_lookup, "puuid", "left")
        .select(*output_cols, timestamp_millis("gameStartTimestamp").alias("at"))
    )
    has_join_keys = col("summonerId").isNotNull() & col("at").isNotNull()
    snapshot_struct = struct(col("regDate").alias("snapshot_at"), "leaguePoints")
    snapshots = ladder.select(
        "summonerId", col("regDate").alias("at"), snapshot_struct.alias("snapshot")
    )
    # Snapshots have a null matchId, so they sort before games with the same timestamp.
    events = games.filter(has_join_keys).unionByName(
        snapshots, allowMissingColumns=True
    )
    timeline = Timeline.of(
        events, "summonerId", ["at", "matchId", "puuid"]
    ).with_latest("held", col("snapshot"))
    enriched_games = timeline.rows.filter(col("matchId").isNotNull()).select(
        *output_cols, "held.*"
    )
    return enriched_games.unionByName(
        games.filter(~has_join_keys).drop("at"), allowMissingColumns=True
    )


def _build_player_timelines(
    participants: DataFrame, headers: DataFrame, *measures: str
) -> Timeline:
    games_with_outcome = participants.filter(col("win").isNotNull()).select(
        "matchId", "puuid", "win", *measures
    )
    timestamped_games = with_start_timestamp(games_with_outcome, headers)
    return Timeline.of(
        timestamped_games,
        "puuid",
        ["gameStartTimestamp", "matchId"],
        drawn_from=participants,
    )


def _with_prior_record(timeline: Timeline) -> Timeline:
    return timeline.with_sums_before(
        games_before=lit(1), wins_before=col("win").cast("int")
    )
