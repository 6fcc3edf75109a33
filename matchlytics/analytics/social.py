"""Player graph analytics: frequent duos, premade groups and players outside the collected cohort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from matchlytics.analytics.cohort import Cohort
from matchlytics.analytics.games import split_by_match_size
from matchlytics.functions.game import parse_human_players
from matchlytics.operators.graph import connected_components, hop_distances
from matchlytics.operators.joins import SizedFrame, lookup_join
from matchlytics.operators.selection import top_k_per_group
from matchlytics.rules import MATCH_SIZE
from matchlytics.scratch import Scratch, materialize

MIN_GAMES_TOGETHER = 3
MAX_TEAMS_FOR_PAIR_KEYS = 32
PAIR_KEY = ["puuid_a", "puuid_b"]
TEAM_KEY = ["matchId", "teamId"]


def frequent_duos(
    participants: DataFrame, min_games: int = MIN_GAMES_TOGETHER
) -> DataFrame:
    """Find pairs who were teammates in at least ``min_games``, with their teammate and opponent stats."""
    with Scratch(participants.sparkSession) as scratch:
        regular, oversized = _frequent_player_rows(participants, min_games, scratch)
        duos = SizedFrame.saved(
            _frequent_teammate_pairs(regular, oversized, min_games, scratch), scratch
        )
        # Opponent pairs far outnumber teammate pairs, so only count them for the duos.
        duo_players = SizedFrame.saved(
            duos.rows.select(explode(array(*PAIR_KEY)).alias("puuid")).distinct(),
            scratch,
        )
        pair_matches = _pair_participants(
            regular.join(duo_players.join_side, "puuid", "left_semi"), ["matchId"]
        )
        if oversized is not None:
            pair_matches = pair_matches.unionByName(
                _lookup_pair_matches(
                    duos.rows.select(*PAIR_KEY), oversized, ["matchId"], scratch
                )
            )
        opponent_counts = (
            pair_matches.filter(col("games_together") == 0)
            .join(duos.join_side, PAIR_KEY, "left_semi")
            .groupBy(*PAIR_KEY)
            .count()
        )
        games_against = zeroifnull("count").alias("games_against")
        return materialize(
            duos.rows.join(opponent_counts, PAIR_KEY, "left").select(
                *duos.rows.columns, games_against
            )
        )


def premade_groups(
    participants: DataFrame, min_games: int = MIN_GAMES_TOGETHER
) -> DataFrame:
    """Group frequent teammates into connected components, each identified by its smallest player ID."""
    with Scratch(participants.sparkSession) as scratch:
        player_row_splits = _frequent_player_rows(participants, min_games, scratch)
        edges = materialize(
            _frequent_teammate_pairs(*player_row_splits, min_games, scratch).select(
                *PAIR_KEY
            )
        )
    members = connected_components(edges).withColumnRenamed("node", "puuid")
    groups = members.groupBy("component").agg(
        F.min("puuid").alias("group_id"), count("*").alias("group_size")
    )
    degrees = (
        edges.select(explode(array(*PAIR_KEY)).alias("puuid")).groupBy("puuid").count()
    )
    return (
        members.join(SizedFrame.saved(groups).join_side, "component")
        .join(degrees, "puuid")
        .select("puuid", "group_id", "group_size", col("count").alias("links"))
    )


def find_players_without_profile(
    headers: DataFrame, profiles: DataFrame, cohort: Cohort
) -> DataFrame:
    """Find match participants without a profile, and count their matches that included a cohort player."""
    cohort_matches = (
        cohort.restrict(_explode_match_players(headers))
        .select("matchId", lit(True).alias("met"))
        .distinct()
    )
    flagged_headers = headers.join(
        SizedFrame.saved(cohort_matches).join_side, "matchId", "left"
    )
    return (
        _explode_match_players(flagged_headers, "met", "gameStartTimestamp")
        .groupBy("puuid")
        .agg(
            count("*").alias("matches"),
            count("met").alias("cohort_matches"),
            F.max("gameStartTimestamp").alias("last_start"),
        )
        .join(profiles, "puuid", "left_anti")
    )


def crawl_distance(headers: DataFrame, cohort: Cohort) -> DataFrame:
    """Compute each player's hop distance from the cohort via shared matches, or null if unreachable."""
    match_players = _explode_match_players(headers)
    distances = hop_distances(
        match_players, cohort.rows.select("puuid")
    ).withColumnRenamed("node", "puuid")
    all_players = distances.unionByName(
        match_players.select("puuid"), allowMissingColumns=True
    )
    return all_players.groupBy("puuid").agg(F.min("hops").alias("hops"))


def _explode_match_players(headers: DataFrame, *columns: str) -> DataFrame:
    return headers.select(
        "matchId", explode(parse_human_players("participants")).alias("puuid"), *columns
    )


def _frequent_player_rows(
    participants: DataFrame, min_games: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of players with at least ``min_games``, split into regular and oversized matches."""
    player_rows = participants.filter(col("teamId").isNotNull()).select(
        *TEAM_KEY, "puuid", "win"
    )
    frequent_players = (
        player_rows.groupBy("puuid")
        .count()
        .filter(col("count") >= min_games)
        .select("puuid")
    )
    return split_by_match_size(
        scratch.save(
            lookup_join(
                player_rows,
                SizedFrame.saved(frequent_players, scratch),
                "puuid",
                "inner",
            )
        )
    )


def _frequent_teammate_pairs(
    regular: DataFrame, oversized: DataFrame | None, min_games: int, scratch: Scratch
) -> DataFrame:
    """Return pairs who shared at least ``min_games`` teams, with their games and wins together.

    For regular matches, all pairs within each team are enumerated. For oversized matches, only candidate
    pairs that can still reach ``min_games`` are looked up.
    """
    pair_stats = _sum_pair_stats(_pair_participants(regular, TEAM_KEY))
    if oversized is not None:
        oversized = scratch.save(oversized)
        pair_stats = scratch.save(pair_stats)
        candidates = (
            pair_stats.select(*PAIR_KEY)
            .unionByName(oversized_team_candidate_pairs(oversized, min_games, scratch))
            .distinct()
        )
        pair_stats = _sum_pair_stats(
            pair_stats.unionByName(
                _lookup_pair_matches(candidates, oversized, TEAM_KEY, scratch)
            )
        )
    return pair_stats.filter(col("games_together") >= min_games)


def _pair_participants(player_rows: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return one row per participant pair in each group. Callers must ensure no group exceeds ``MATCH_SIZE``."""
    return (
        player_rows.groupBy(*group_keys)
        .agg(sort_array(collect_list(_participant_struct())).alias("seats"))
        .select("seats", posexplode("seats").alias("place", "a"))
        .select("a", explode(F.slice("seats", col("place") + 2, MATCH_SIZE)).alias("b"))
        .select(*_pair_stat_columns())
    )


def oversized_team_candidate_pairs(
    oversized: DataFrame, min_games: int, scratch: Scratch
) -> DataFrame:
    """Generate all pairs that could share ``min_games`` teams in oversized matches. May contain duplicates.

    Uses the prefix filter of Chaudhuri, Ganti and Kaushik (2006): the two smallest teams that a qualifying
    pair shares cannot be among either player's ``min_games - 2`` largest. Players are therefore self-joined
    on every combination of two of their remaining teams, which is a highly selective join key. Players with
    very many teams would generate too many combinations, so they are joined on single teams instead,
    excluding their ``min_games - 1`` largest.
    """
    team_sizes = SizedFrame.saved(oversized.groupBy(*TEAM_KEY).count(), scratch)
    largest_teams = top_k_per_group(
        oversized.join(team_sizes.join_side, TEAM_KEY),
        ["puuid"],
        [desc("count"), *TEAM_KEY],
        min_games - 1,
    )
    use_single_team_key = (count("*") > MAX_TEAMS_FOR_PAIR_KEYS) | lit(min_games < 2)
    player_flags = SizedFrame.saved(
        oversized.groupBy("puuid").agg(use_single_team_key.alias("busy")), scratch
    )
    ranked = oversized.join(
        largest_teams.select(*TEAM_KEY, "puuid", "rank"), [*TEAM_KEY, "puuid"], "left"
    )
    player_teams = scratch.save(
        lookup_join(
            ranked.select("puuid", struct(*TEAM_KEY).alias("team"), "rank"),
            player_flags,
            "puuid",
        )
    )

    two_team_keys = (
        player_teams.filter(
            ~col("busy") & (col("rank").isNull() | (col("rank") == min_games - 1))
        )
        .groupBy("puuid")
        .agg(sort_array(collect_list("team")).alias("teams"))
        .select("puuid", "teams", posexplode("teams").alias("place", "team"))
        .select(
            "puuid",
            "team",
            explode(F.slice("teams", col("place") + 2, MAX_TEAMS_FOR_PAIR_KEYS)).alias(
                "second"
            ),
        )
    )
    two_team_candidates = two_team_keys.join(
        two_team_keys.withColumnRenamed("puuid", "mate"), ["team", "second"]
    ).filter("puuid < mate")
    single_team_keys = player_teams.filter(col("rank").isNull())
    single_team_candidates = single_team_keys.filter("busy").join(
        single_team_keys.select("team", col("puuid").alias("mate")), "team"
    )
    pairs = two_team_candidates.select("puuid", "mate").union(
        single_team_candidates.filter("puuid <> mate").select("puuid", "mate")
    )
    return pairs.select(least("puuid", "mate"), greatest("puuid", "mate")).toDF(
        *PAIR_KEY
    )


def _lookup_pair_matches(
    pairs: DataFrame, player_rows: DataFrame, group_keys: list[str], scratch: Scratch
) -> DataFrame:
    """Find the matches each pair shared, probing from the player with fewer rows."""
    game_counts = SizedFrame.saved(
        player_rows.groupBy("puuid").count(), scratch
    ).join_side
    a_has_fewer = col("games_a") <= col("games_b")
    probes = (
        pairs.join(game_counts.toDF("puuid_a", "games_a"), "puuid_a")
        .join(game_counts.toDF("puuid_b", "games_b"), "puuid_b")
        .select(
            when(a_has_fewer, col("puuid_a")).otherwise(col("puuid_b")).alias("player"),
            when(a_has_fewer, col("puuid_b"))
            .otherwise(col("puuid_a"))
            .alias("partner"),
        )
    )
    player_side = player_rows.select(
        *group_keys, col("puuid").alias("player"), _participant_struct().alias("a")
    )
    partner_side = player_rows.select(
        *group_keys, col("puuid").alias("partner"), _participant_struct().alias("b")
    )
    return (
        probes.join(player_side, "player")
        .join(partner_side, [*group_keys, "partner"])
        .select(*_pair_stat_columns())
    )


def _participant_struct() -> Column:
    return struct("puuid", "teamId", coalesce("win", lit(False)).alias("won"))


def _pair_stat_columns() -> list[Column]:
    same_team = col("a.teamId") == col("b.teamId")
    return [
        least("a.puuid", "b.puuid").alias("puuid_a"),
        greatest("a.puuid", "b.puuid").alias("puuid_b"),
        same_team.cast("long").alias("games_together"),
        (same_team & col("a.won") & col("b.won")).cast("long").alias("wins_together"),
    ]


def _sum_pair_stats(pair_stats: DataFrame) -> DataFrame:
    stat_cols = [name for name in pair_stats.columns if name not in PAIR_KEY]
    return pair_stats.groupBy(*PAIR_KEY).agg(
        *(F.sum(name).alias(name) for name in stat_cols)
    )
