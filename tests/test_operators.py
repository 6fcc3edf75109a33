import random
from collections import Counter, defaultdict
from itertools import combinations

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from matchlytics.operators.graph import connected_components, hop_distances
from matchlytics.operators.itemsets import frequent_itemsets
from matchlytics.operators.joins import (
    BROADCAST_LIMIT_KEY,
    SizedFrame,
    anti_join_history,
    skew_join,
)
from matchlytics.operators.merge import (
    UnknownColumnsError,
    align_by_name,
    upsert_columns,
)
from matchlytics.operators.selection import (
    first_per_key,
    last_per_key,
    latest_n,
    top_k_per_group,
)
from matchlytics.operators.timeline import BLOCK_COLUMN, Timeline
from matchlytics.schemas import TEXT, WHOLE, build_struct
from tests.builders import make_dataframe, collect_sorted_rows


def table(spark, rows, **columns):
    return make_dataframe(
        spark, build_struct(**columns), [dict(zip(columns, row)) for row in rows]
    )


def test_first_and_last_per_key_preserve_nulls_in_selected_row(spark):
    df = table(
        spark,
        [("a", 1, None), ("a", 2, "x"), ("a", 3, None), (None, 1, "y")],
        key=TEXT,
        at=WHOLE,
        value=TEXT,
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["at"])) == [
        (None, 1, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["at"])) == [
        (None, 1, "y"),
        ("a", 3, None),
    ]


def test_latest_n_orders_nulls_first_and_breaks_ties_by_smallest_key(spark):
    df = table(
        spark, [("z", None), ("b", 5), ("B", 5), ("a", 5), ("A", 1)], key=TEXT, at=WHOLE
    )
    assert collect_sorted_rows(latest_n(df, "at", "key", 3), "key") == [
        ("B",),
        ("a",),
        ("z",),
    ]


def test_top_k_per_group(spark):
    df = table(spark, [("a", 1), ("a", 3), ("a", 2), ("b", 9)], group=TEXT, score=WHOLE)
    assert collect_sorted_rows(top_k_per_group(df, ["group"], [desc("score")], 2)) == [
        ("a", 2, 2),
        ("a", 3, 1),
        ("b", 9, 1),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_regular_join_and_keeps_hot_key_distributed(
    spark, settings, how
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "string(id) AS name")
    joined_df = skew_join(skewed_df, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 7")
        .select("task")
        .distinct()
        .count()
        == 6
    )


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_anti_join_history_returns_same_rows_with_and_without_broadcast(
    spark, settings, limit
):
    settings({BROADCAST_LIMIT_KEY: limit})
    batch_df = table(
        spark,
        [("x", "a", 1), ("y", "a", 2), ("z", "b", 1)],
        value=TEXT,
        key=TEXT,
        at=WHOLE,
    )
    history_df = table(spark, [("a", 1), ("a", 1), ("c", 1)], key=TEXT, at=WHOLE)
    assert collect_sorted_rows(
        anti_join_history(SizedFrame.of(batch_df), history_df, ["key", "at"])
    ) == [("y", "a", 2), ("z", "b", 1)]


def test_fits_broadcast_uses_byte_size_not_row_count(spark, settings):
    settings({BROADCAST_LIMIT_KEY: "1000"})
    assert SizedFrame.of(
        table(spark, [("short",), (None,)] * 10, key=TEXT)
    ).fits_broadcast
    assert not SizedFrame.of(table(spark, [("long" * 250,)], key=TEXT)).fits_broadcast


@pytest.mark.parametrize("kept", ["true", "false", "key > 'z'"])
def test_size_measured_during_save_matches_size_measured_afterwards(spark, kept):
    df = table(spark, [("a",), ("bb",), ("bb",), (None,)], key=TEXT)
    for result_df in (
        df.filter(kept),
        df.join(SizedFrame.saved(df).rows.filter(kept).distinct(), "key"),
    ):
        saved = SizedFrame.saved(result_df)
        assert saved == SizedFrame.of(saved.rows)
        assert saved.count == result_df.count()


def test_align_by_name_conforms_to_schema_and_rejects_unknown_columns_by_default(spark):
    schema = build_struct(key=TEXT, count=WHOLE, note=TEXT)
    batch_df = spark.range(1).selectExpr(
        "7 AS count", "'a' AS key", "true AS `new.one`"
    )
    with pytest.raises(UnknownColumnsError, match="new.one"):
        align_by_name(batch_df, schema)
    widened_df = align_by_name(batch_df, schema, widen=True)
    assert widened_df.dtypes == [
        ("key", "string"),
        ("count", "bigint"),
        ("note", "string"),
        ("new.one", "boolean"),
    ]
    assert collect_sorted_rows(widened_df) == [("a", 7, None, True)]


CHANGES = st.lists(
    st.tuples(st.sampled_from("abc"), st.sampled_from(["x", "y", None])), max_size=8
)


@hypothesis.settings(max_examples=10, deadline=None, database=None, derandomize=True)
@hypothesis.given(CHANGES, st.randoms())
def test_upsert_is_order_independent_and_idempotent(spark, changes, rng):
    updates = [(key, f"origin{at}", name, at) for at, (key, name) in enumerate(changes)]
    expected = {"a": (None, "stored"), "untouched": ("kept", "kept")}
    merged_df = table(
        spark,
        [(key, *values) for key, values in expected.items()],
        key=TEXT,
        origin=TEXT,
        name=TEXT,
    )
    for key, origin, name, _ in updates:
        expected[key] = (expected.get(key, (origin,))[0], name)
    shuffled_updates = rng.sample(updates * 2, len(updates) * 2)
    for batch in (shuffled_updates[:3], shuffled_updates[3:]):
        batch_df = table(spark, batch, key=TEXT, origin=TEXT, name=TEXT, at=WHOLE)
        merged_df = upsert_columns(
            merged_df, batch_df, ["key"], ["name"], col("at"), in_any_order=True
        )
    assert collect_sorted_rows(merged_df, "key", "origin", "name") == [
        (key, *values) for key, values in sorted(expected.items())
    ]


@pytest.mark.parametrize(("size", "partitions"), [(600, 12), (40, 32)])
def test_timeline_splits_hot_key_and_matches_sequential_scan(
    spark, settings, size, partitions
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    rng = random.Random(size)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "m", "z"]
    rows = [
        (rng.choice(keys), 0, step, rng.choice([None] * 9 + [step]))
        for step in range(size)
    ]
    expected, history_by_key = [], defaultdict(list)
    for key, at, step, value in rows:
        history = history_by_key[key]
        latest = next((v for v in [value, *reversed(history)] if v is not None), None)
        previous = [*reversed(history), None, None, None][:3]
        expected.append(
            (step, len(history), sum(filter(None, history)), latest, previous)
        )
        history.append(value)

    unordered_df = table(
        spark, rng.sample(rows, size), key=TEXT, at=WHOLE, step=WHOLE, value=WHOLE
    )
    timeline = Timeline.of(unordered_df, "key", ["at", "step"])
    max_block_size = (
        timeline.blocks.groupBy("key", BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_size <= 2 * size / partitions + 1
    value = col("value")
    result = timeline.with_sums_before(n=lit(1), total=value).with_latest(
        "latest", value
    )
    result = result.with_previous("last3", value, 3)
    assert (
        collect_sorted_rows(result.rows, "step", "n", "total", "latest", "last3")
        == expected
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(2000, 2000)]
    )
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    for node, component in connected_components(
        table(spark, edges, a=WHOLE, b=WHOLE)
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_hop_distances_match_breadth_first_search(spark):
    groups = [{n, n + 1} for n in range(11)] + [{2, 5, 50, 51}, {51, 52}, {90, 91}]
    expected, frontier = {}, {0, 99}
    while frontier:
        expected.update(dict.fromkeys(frontier, max(expected.values(), default=-1) + 1))
        frontier = set().union(*(group for group in groups if group & frontier)) - set(
            expected
        )

    memberships_df = table(
        spark,
        [(n, node) for n, group in enumerate(groups) for node in group],
        group=WHOLE,
        node=WHOLE,
    )
    sources_df = table(spark, [(0,), (0,), (99,)], node=WHOLE)
    assert collect_sorted_rows(hop_distances(memberships_df, sources_df)) == sorted(
        expected.items()
    )


def test_frequent_itemsets_match_brute_force_without_expanding_large_basket(spark):
    rng = random.Random(4)
    item_lists = [sorted(rng.sample(range(9), rng.randrange(7))) for _ in range(80)]
    baskets = [(items, rng.randint(1, 2), rng.randint(0, 1)) for items in item_lists]
    baskets.append((list(range(3000)), 1, 1))
    weights, wins = Counter(), Counter()
    for size in range(1, 5):
        for subset in combinations(range(9), size):
            for items, weight, won in baskets:
                if set(subset) <= set(items):
                    weights[subset] += weight
                    wins[subset] += won

    baskets_df = spark.createDataFrame(
        baskets, "items array<bigint>, weight bigint, wins bigint"
    )
    itemsets_df = frequent_itemsets(
        baskets_df, "items", "weight", min_weight=5, max_size=4, totals=["wins"]
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (list(subset), n, wins[subset]) for subset, n in weights.items() if n >= 5
    )
