import pytest

from matchlytics import schemas
from matchlytics.analytics import ranking
from matchlytics.analytics.cohort import current_ladder
from matchlytics.analytics.events import aggregate_event_totals
from tests.builders import at, make_dataframe, collect_sorted_rows
from tests.compare import assert_same_rows


def picks(position, champion_id, games, wins=0, kda=None, name=None):
    row = {
        "teamPosition": position,
        "championId": champion_id,
        "championName": name or f"C{champion_id}",
        "kda": kda,
    }
    return [{**row, "win": game < wins} for game in range(games)]


def compute_tallies(spark, rows, bans=()):
    rows = [
        {**row, "bansChampionId": ban}
        for row, ban in zip(rows, [*bans, *[-1] * len(rows)])
    ]
    return ranking.aggregate_champion_counts(
        make_dataframe(spark, schemas.PARTICIPANTS_SCHEMA, rows)
    )


def test_ranking_matches_hand_computed_values(spark):
    rows = (
        picks("TOP", 1, 40, 24, 3.0)
        + picks("TOP", 2, 50, 25, 2.0)
        + picks("TOP", 3, 30, 12, 4.0)
    )
    rows += picks("TOP", 4, 29, 29, 9.0) + picks("JUNGLE", 5, 51, 17, 2.25)
    top_champions_df = ranking.top_champions(
        ranking.champion_scores(compute_tallies(spark, rows, [1] * 20 + [2] * 10))
    )
    assert_same_rows(
        collect_sorted_rows(
            top_champions_df,
            "teamPosition",
            "rank",
            "championId",
            "win",
            "ban_rate",
            "pick_rate",
            "kda",
            "result",
        ),
        [
            ("TOP", 1, 1, 60.0, 20.0, 26.8, 3.0, 7.5),
            ("TOP", 2, 2, 50.0, 10.0, 33.6, 2.0, 6.5),
            ("TOP", 3, 3, 40.0, 0.0, 20.1, 4.0, 1.0),
            ("JUNGLE", 1, 5, 33.3, 0.0, 100.0, 2.2, None),
        ],
    )


def test_ban_rates_divide_by_half_the_total_row_count_and_exclude_null_bans(spark):
    rows = picks("TOP", 1, 2) + picks("", 1, 1) + picks(None, 1, 1)
    assert collect_sorted_rows(
        ranking.ban_rates(compute_tallies(spark, rows, [7, 7, -1, None]))
    ) == [(-1, 0.5), (7, 1.0)]


def test_champion_name_variants_reduce_game_count(spark):
    counts_df = compute_tallies(
        spark, picks("TOP", 1, 30, name="Ahn") + picks("TOP", 1, 10, name="AHN")
    )
    assert collect_sorted_rows(ranking.pick_rates(counts_df), "count", "pick_rate") == [
        (25.0, 0.625)
    ]
    assert ranking.champion_scores(counts_df).isEmpty()
    assert ranking.champion_scores(counts_df, min_games=25).count() == 1


def test_constant_metric_yields_null_scores_unless_on_constant_is_set(spark):
    no_bans_df = compute_tallies(
        spark, picks("TOP", 2, 40, 30, 3.0) + picks("TOP", 1, 30, 10, 1.0)
    )
    unscored_df = ranking.top_champions(ranking.champion_scores(no_bans_df))
    assert collect_sorted_rows(unscored_df, "rank", "championId", "result") == [
        (1, 1, None),
        (2, 2, None),
    ]
    scored_df = ranking.top_champions(
        ranking.champion_scores(no_bans_df, on_constant=0.0)
    )
    assert collect_sorted_rows(scored_df, "rank", "championId", "result") == [
        (1, 2, 9.0),
        (2, 1, 0.0),
    ]


def test_current_ladder_applies_limit_before_deduplicating_players(spark):
    snapshots = [("A", 40, 4), ("A", 30, 3), ("B", 20, 2), ("C", 99, 1)]
    rows = [
        {"summonerId": s, "leaguePoints": points, "regDate": at(hours=h, minutes=59)}
        for s, points, h in snapshots
    ]
    assert collect_sorted_rows(
        current_ladder(make_dataframe(spark, schemas.LADDER_SCHEMA, rows), size=3)
    ) == [
        ("A", None, 40, "2024-03-04 04:00:00"),
        ("B", None, 20, "2024-03-04 02:00:00"),
    ]


@pytest.mark.parametrize("target", ["puuid", "championId"])
def test_sum_of_nulls_is_null_and_count_of_null_flags_is_zero(spark, target):
    totals_df = aggregate_event_totals(
        make_dataframe(spark, schemas.PARTICIPANTS_SCHEMA, [{"puuid": "a"}] * 2), target
    )
    assert collect_sorted_rows(
        totals_df, "count", "soloBaronKills", "firstBloodKill"
    ) == [(2, None, 0)]
