import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    md5,
    octet_length,
    repeat,
    sha2,
    spark_partition_id,
    when,
)

from matchlytics import schemas
from matchlytics.folders import Folder
from matchlytics.plans import running_totals
from matchlytics.plans.compaction import (
    compact_store,
    get_file_sizes,
    list_superseded_paths,
)
from matchlytics.queries import matches
from matchlytics.sources.store import APPEND_ONLY_TABLES, PRIMARY_KEYS
from matchlytics.sources.tables import UnfinishedCompactionError
from tests.builders import make_dataframe, match_rows, collect_sorted_rows
from tests.compare import run_sql, table_to_tuples


def append(store, match_id, **extra_columns):
    df = make_dataframe(
        store.spark, schemas.PARTICIPANTS_SCHEMA, match_rows(match_id, ["b", "a"])
    )
    store.participants.append(
        df.withColumns({name: lit(value) for name, value in extra_columns.items()}),
        widen=True,
    )


def append_small_files(store, num_rows, perks):
    """Write ``num_rows`` rows across 24 files, with half of the rows sharing one hot ``puuid``."""
    puuid = when(col("id") % 2 == 0, "hot").otherwise(
        format_string("p%d", col("id") % 101)
    )
    columns = (
        md5(col("id").cast("string")).alias("matchId"),
        puuid.alias("puuid"),
        perks.alias("perks"),
    )
    store.participants.start_with(
        store.spark.range(num_rows, numPartitions=24).select(
            *columns, expr("id AS pings")
        )
    )


def read_keys_by_file(table):
    files = (
        pq.read_table((table.folder / name).path, columns=["puuid", "matchId"])
        for name in get_file_sizes(table)
    )
    return sorted(list(zip(*file.to_pydict().values())) for file in files)


@pytest.fixture
def appended(store):
    append(store, "m1")
    running_totals.initialize_totals(store)
    append(store, "m2", pings=2.5)
    append(store, "m3")
    return collect_sorted_rows(store.participants.read_wide())


def test_compacts_small_files_into_one_sorted_file_preserving_rows_and_columns(
    store, appended
):
    for _ in range(2):
        compact_store(store)
        assert (
            len(get_file_sizes(store.participants))
            == len(list_superseded_paths(store))
            == 1
        )
        assert collect_sorted_rows(store.participants.read_wide()) == appended
    assert [row.puuid for row in store.participants.read().collect()] == [*"aaabbb"]

    append(store, "m4")
    running_totals.sync_totals(store)
    assert collect_sorted_rows(running_totals.read_totals(store), "puuid", "count") == [
        ("a", 4),
        ("b", 4),
    ]


@pytest.mark.parametrize("moves", [0, 2, 4])
def test_compaction_interrupted_between_moves_is_completed_by_next_run(
    store, appended, moves
):
    original_move = Folder.move_to
    remaining_moves = list(range(moves))
    running_totals.sync_totals(store)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Folder,
            "move_to",
            lambda *args: (remaining_moves.pop(), original_move(*args)),
        )
        compact_store(store)
    if moves:
        assert list_superseded_paths(store) == []
        with pytest.raises(UnfinishedCompactionError):
            append(store, "m4")
    compact_store(store)
    assert len(get_file_sizes(store.participants)) == 1
    assert collect_sorted_rows(store.participants.read_wide()) == appended


def test_large_enough_files_are_not_rewritten(store, appended):
    sizes_before = get_file_sizes(store.participants)
    compact_store(store, file_bytes=1000)
    assert get_file_sizes(store.participants) == sizes_before


def test_sort_of_highly_compressed_file_is_split_across_tasks(
    spark, store, monkeypatch
):
    append_small_files(store, 30_000, repeat(lit("x"), 10_000))
    keys = [
        key for file_keys in read_keys_by_file(store.participants) for key in file_keys
    ]
    dataframe_cls = type(spark.range(0))
    bytes_per_task = []
    original_sort = dataframe_cls.sortWithinPartitions

    def sort_spy(df, *sort_columns):
        partition_sizes_df = df.groupBy(spark_partition_id()).agg(
            F.sum(octet_length("perks")).alias("bytes")
        )
        bytes_per_task.extend(row.bytes for row in partition_sizes_df.collect())
        return original_sort(df, *sort_columns)

    monkeypatch.setattr(dataframe_cls, "sortWithinPartitions", sort_spy)
    compact_store(store)
    assert sum(bytes_per_task) == 300_000_000 and max(bytes_per_task) < 150_000_000
    assert read_keys_by_file(store.participants) == [sorted(keys)]


def test_sorted_runs_are_merged_into_files_with_disjoint_key_ranges(store):
    append_small_files(store, 6000, sha2(col("id").cast("string"), 512))
    rows = collect_sorted_rows(store.participants.read_wide())
    stored_bytes = sum(get_file_sizes(store.participants).values())
    compact_store(store, file_bytes=stored_bytes // 3, sort_bytes=200_000)
    keys_by_file = read_keys_by_file(store.participants)
    keys = [key for file_keys in keys_by_file for key in file_keys]
    assert len(keys_by_file) == 3 and keys == sorted(keys)
    assert collect_sorted_rows(store.participants.read_wide()) == rows
    assert not [
        name
        for name in store.participants.folder.names()
        if (store.participants.folder / name).is_folder()
    ]


def test_rows_that_compress_better_after_sorting_are_compacted_only_once(store):
    append_small_files(
        store,
        240,
        expr("array_join(transform(sequence(1, 200), n -> sha2(string(n), 512)), '')"),
    )
    compact_store(
        store, file_bytes=sum(get_file_sizes(store.participants).values()) // 3
    )
    assert (
        len(get_file_sizes(store.participants))
        == len(list_superseded_paths(store))
        == 1
    )
    assert store.participants.read().count() == 240


def test_compaction_interrupted_while_merging_runs_leaves_table_unchanged(
    store, appended
):
    sizes_before = get_file_sizes(store.participants)
    running_totals.sync_totals(store)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda *args: 1 / 0)
        compact_store(store, sort_bytes=500)
    assert get_file_sizes(store.participants) == sizes_before
    compact_store(store, sort_bytes=500)
    assert len(get_file_sizes(store.participants)) == 1
    assert collect_sorted_rows(store.participants.read_wide()) == appended


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_compacted_table_stats_match_source_tables(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    report = {
        row.table_name: row for row in matches.compact_store(spark, data_dir).collect()
    }
    for name in APPEND_ONLY_TABLES:
        counts_sql = f"SELECT count(*), count(DISTINCT {PRIMARY_KEYS[name][0]}), count(COLUMNS(*)) FROM {name}"
        [(row_count, key_count, *non_null_counts)] = table_to_tuples(
            run_sql(data_dir, counts_sql)
        )
        assert report[name][1:4] == (row_count, key_count, sum(non_null_counts))
        assert (
            report[name].files_before >= min(24, row_count)
            and report[name].files_after == 1
        )
