"""Skew tests: counts stay exact for a match ID with thousands of rows, without materializing all its pairs."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from matchlytics import schemas
from matchlytics.analytics import social, teams
from matchlytics.scratch import Scratch
from tests.builders import make_dataframe, match_rows, collect_sorted_rows

MANY_PLAYER_IDS = [f"fan{i:05d}" for i in range(40_000)]


def test_frequent_duos_includes_oversized_matches(spark):
    rows = match_rows("huge", ["a", "b", "c", "d", "e", "f", *MANY_PLAYER_IDS])
    rows += match_rows("again", ["c", "d", *MANY_PLAYER_IDS, "e", "f"])
    rows += match_rows("large", ["c", "d", "a", *(f"guest{n}" for n in range(20)), "b"])
    rows += match_rows("m1", ["a", "b", "e", "f"], first_team_wins=False) + match_rows(
        "m2", ["a", "b", "e", "x"]
    )
    duos_df = social.frequent_duos(
        make_dataframe(spark, schemas.PARTICIPANTS_SCHEMA, rows)
    )
    assert collect_sorted_rows(duos_df) == [
        ("a", "b", 3, 2, 1),
        ("c", "d", 3, 3, 0),
        ("e", "f", 3, 2, 0),
    ]


def test_candidate_pairs_are_pruned_for_grid_of_oversized_teams(spark):
    rows = [
        {"matchId": f"{axis}-{coordinate}", "teamId": 100, "puuid": str(point)}
        for point in product(range(20), repeat=3)
        for axis, coordinate in enumerate(point)
    ]
    participants_df = make_dataframe(spark, schemas.PARTICIPANTS_SCHEMA, rows)
    assert social.oversized_team_candidate_pairs(
        participants_df, 3, Scratch(spark)
    ).count() == 400 * (20 * 19 // 2)


@pytest.mark.parametrize("min_games", [1, 2, 3])
def test_frequent_duos_in_oversized_teams_match_brute_force(spark, min_games):
    rng = random.Random(min_games)
    players = [f"p{n}" for n in range(150)]
    rosters = [
        ["ever", "present", *rng.sample(players, rng.randrange(2, 16))]
        for _ in range(90)
    ]
    rows = [
        {"matchId": f"m{n}", "teamId": 100, "puuid": puuid}
        for n, team in enumerate(rosters)
        for puuid in team
    ]
    pair_counts = Counter(
        pair for team in rosters for pair in combinations(sorted(team), 2)
    )
    duos_df = social.frequent_duos(
        make_dataframe(spark, schemas.PARTICIPANTS_SCHEMA, rows), min_games
    )
    expected = sorted(
        (*pair, games) for pair, games in pair_counts.items() if games >= min_games
    )
    assert (
        collect_sorted_rows(duos_df, "puuid_a", "puuid_b", "games_together") == expected
    )


def test_lane_matchups_count_all_opponent_pairs_in_oversized_match(spark):
    rows = match_rows("huge", MANY_PLAYER_IDS, champions=[1] * 20_000 + [2] * 20_000)
    matchups_df = teams.lane_matchups(
        make_dataframe(spark, schemas.PARTICIPANTS_SCHEMA, rows)
    ).filter("teamPosition = 'TOP'")
    num_pairs = 4_000 * 4_000
    assert collect_sorted_rows(
        matchups_df, "championId", "opponentId", "games", "wins"
    ) == [(1, 2, num_pairs, num_pairs), (2, 1, num_pairs, 0)]


def test_lane_matchups_avoid_row_explosion_when_team_ids_are_unique(spark):
    rows = match_rows("huge", MANY_PLAYER_IDS, champions=[1] * 20_000 + [2] * 20_000)
    solo_teams_df = make_dataframe(
        spark,
        schemas.PARTICIPANTS_SCHEMA,
        [row | {"teamId": team_id} for team_id, row in enumerate(rows)],
    )
    assert teams.pair_lane_opponents(solo_teams_df).count() < 2 * len(rows)
    matchups_df = teams.lane_matchups(solo_teams_df).filter(
        "teamPosition = 'TOP' AND championId = 1"
    )
    assert collect_sorted_rows(matchups_df, "opponentId", "games") == [
        (1, 4_000 * 3_999),
        (2, 4_000 * 4_000),
    ]
