import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, shiftright

from matchlytics.llm.exact_duplicates import KEY_BITS, exact_duplicate_groups
from tests.builders import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, documents, generate_text

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (3, "a\tb"), (2, " ab"), (None, "ab\n"), (4, "a b"), (5, "Ab")]
    assert collect_sorted_rows(
        exact_duplicate_groups(documents(spark, rows)), *RESULT_COLUMNS
    ) == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]


@pytest.mark.parametrize("key_bits", [1, 6])
def test_resolves_hash_collisions_by_comparing_bytes(spark, either_join, key_bits):
    docs_df = documents(spark, [(n, generate_text(n % 50, 5)) for n in range(150)])
    groups_df = exact_duplicate_groups(docs_df, key_bits=key_bits, bucket_bytes=8000)
    assert collect_sorted_rows(groups_df, *RESULT_COLUMNS) == [
        (n, n % 50, 3, n < 50) for n in range(150)
    ]


def test_splits_overflowing_buckets_and_stores_one_entry_per_group(spark, tmp_path):
    rows = [(n, generate_text(n, 12)) for n in range(800)] + [
        (n, "the same " * 20) for n in range(800, 1400)
    ]
    capacity = 4000
    groups_df = exact_duplicate_groups(
        documents(spark, rows), str(tmp_path / "index"), bucket_bytes=capacity
    )
    assert collect_sorted_rows(groups_df.groupBy("group_size").count()) == [
        (1, 800),
        (600, 600),
    ]

    directory_df, entries_df = (
        spark.read.parquet(str(tmp_path / "index" / name))
        for name in ("directory", "buckets")
    )
    depths = [
        depth
        for (depth,) in collect_sorted_rows(directory_df.select("depth").distinct())
    ]
    assert len(depths) > 1 and collect_sorted_rows(directory_df, "slot") == [
        (slot,) for slot in range(2 ** depths[-1])
    ]
    entries_with_slot_df = entries_df.withColumn(
        "slot", shiftright("key", KEY_BITS - depths[-1])
    )
    assert (
        entries_with_slot_df.join(directory_df, ["slot", "bucket"]).count()
        == entries_df.count()
        == 801
    )
    assert (
        entries_df.groupBy("bucket")
        .agg(F.sum(length("content")).alias("load"))
        .filter(f"load > {capacity}")
        .isEmpty()
    )


def test_deduplicates_new_batch_against_existing_index(spark, tmp_path):
    index_path = str(tmp_path / "first")
    exact_duplicate_groups(
        documents(spark, [(1, "old"), (2, "old"), (3, "outdone")]), index_path
    )
    groups_df = exact_duplicate_groups(
        documents(spark, [(4, "old"), (5, "out done"), (6, "new")]),
        earlier_index=index_path,
    )
    assert collect_sorted_rows(groups_df, *RESULT_COLUMNS) == [
        (4, 1, 3, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
    ]


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    groups_df = exact_duplicate_groups(
        odd_docs.union(documents(spark, [(6, LONG_TEXT[:-1] + "?"), (7, LONG_TEXT)]))
    )
    assert collect_sorted_rows(groups_df, *RESULT_COLUMNS) == [
        (None, None, 1, True),
        (-(2**63), -(2**63), 1, True),
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 2, True),
        (5, 5, 2, True),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 4, 2, False),
    ]
    assert exact_duplicate_groups(no_docs).isEmpty()
