"""The operators assign row numbers, repartition and write files from tasks, all of which must be safe to retry."""

import pytest

from matchlytics.llm.__main__ import QUERIES
from tests.builders import collect_sorted_rows
from tests.compare import assert_same_rows
from tests.losses import losing_shuffle_output


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    expected = collect_sorted_rows(query(spark, data_dir))
    with losing_shuffle_output(spark) as affected_job_ids:
        actual = collect_sorted_rows(query(spark, data_dir))
    assert affected_job_ids
    assert_same_rows(actual, expected)
