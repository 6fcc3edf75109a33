"""Check that approximate results stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from matchlytics.analytics import activity, benchmarks
from matchlytics.queries import players
from matchlytics.rules import POSITIONS
from matchlytics.sources.store import Store
from tests.builders import collect_sorted_rows


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_players(spark, data_dir):
    match_counts = Counter()
    daily_players = defaultdict(set)
    for header in pq.read_table(f"{data_dir}/match_result.parquet").to_pylist():
        if header["gameStartTimestamp"] is not None:
            key = (
                header["queueId"],
                datetime.fromtimestamp(
                    header["gameStartTimestamp"] // 1000, UTC
                ).date(),
            )
            match_counts[key] += 1
            daily_players[key] |= set((header["participants"] or "").split(",")) - {
                "",
                "BOT",
            }

    rows = players.approx_active_players(spark, data_dir).collect()
    assert Counter(
        {(row.queueId, row.day): row.matches for row in rows}
    ) == match_counts and len(rows) == len(match_counts)
    for row in rows:
        weekly_players = set().union(
            *(
                daily_players[row.queueId, row.day - timedelta(days=lag)]
                for lag in range(7)
            )
        )
        assert row.players == pytest.approx(
            len(daily_players[row.queueId, row.day]), rel=0.03, abs=1
        )
        assert row.players_7d == pytest.approx(len(weekly_players), rel=0.03, abs=1)


def test_merged_batch_sketches_match_single_pass_estimates(spark, odd_dir):
    headers_df = Store(spark, odd_dir).headers.read()
    first_batch_df = activity.daily_player_sketches(headers_df.where("matchId < 'm2'"))
    second_batch_df = activity.daily_player_sketches(
        headers_df.where("matchId >= 'm2'")
    )
    expected_df = activity.estimate_active_players(
        activity.daily_player_sketches(headers_df)
    )
    assert collect_sorted_rows(
        activity.estimate_active_players(first_batch_df.union(second_batch_df))
    ) == collect_sorted_rows(expected_df)


def test_stat_percentiles(spark, data_dir):
    games = pd.read_parquet(f"{data_dir}/match_by_summoners.parquet")
    estimates = (
        players.approx_stat_percentiles(spark, data_dir)
        .toPandas()
        .sort_values("percentile")
    )
    assert set(estimates.teamPosition) == set(POSITIONS)
    for position in POSITIONS:
        for measure in benchmarks.BENCHMARK_MEASURES:
            values = games.loc[games.teamPosition == position, measure].dropna()
            actual = estimates[
                (estimates.teamPosition == position) & (estimates.measure == measure)
            ]
            assert list(actual.percentile) == (
                [10, 25, 50, 75, 90, 99] if len(values) else []
            )
            assert (
                actual.value.is_monotonic_increasing and (actual.n == len(values)).all()
            )
            for quantile, value in zip(actual.percentile / 100, actual.value):
                assert (values < value).sum() <= (quantile + 0.002) * len(values) + 1
                assert (values <= value).sum() >= (quantile - 0.002) * len(values) - 1


def test_performance_grades(spark, data_dir):
    games = pd.read_parquet(f"{data_dir}/match_by_summoners.parquet").dropna(
        subset="championId"
    )
    grades = players.approx_performance_grades(spark, data_dir).toPandas()
    graded = games.merge(
        grades, on=["matchId", "puuid", "championId"], validate="one_to_one"
    )
    assert len(graded) == len(games) == len(grades)
    for grade, measure in benchmarks.GRADED_MEASURES.items():
        exact_ranks = graded.groupby("championId")[measure].rank(method="max", pct=True)
        np.testing.assert_allclose(graded[grade], exact_ranks, atol=0.01)
        non_null = graded.dropna(subset=measure).sort_values(measure)
        assert non_null.groupby("championId")[grade].is_monotonic_increasing.all()
        assert (non_null.groupby(["championId", measure])[grade].nunique() == 1).all()
