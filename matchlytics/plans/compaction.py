"""Compaction of the small files that frequent appends create in a table.

Small files are rewritten in order of the table's sort key and then swapped for the compacted files. The originals
are moved to ``superseded/`` in the store, outside any table. They are the only copy of the files as appended,
so deleting them is left to the store's retention policy.
"""

import logging
import math
import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchlytics.concurrency import run_concurrently
from matchlytics.folders import Folder
from matchlytics.operators.joins import SizedFrame
from matchlytics.plans.running_totals import sync_totals
from matchlytics.scratch import Scratch
from matchlytics.sources.store import APPEND_ONLY_TABLES, Store
from matchlytics.sources.tables import METADATA_FILE, AppendTable, list_data_files

SUPERSEDED_DIR = "superseded"
TARGET_FILE_BYTES = 256 << 20
SORT_BYTES = 128 << 20
SMALL_FILE_RATIO = 1 / 4

log = logging.getLogger(__name__)


def compact_store(
    store: Store,
    table_names: Sequence[str] = APPEND_ONLY_TABLES,
    file_bytes: int = TARGET_FILE_BYTES,
    sort_bytes: int = SORT_BYTES,
) -> None:
    """Compact the small files of the given tables into files of about ``file_bytes``. Larger files are left unchanged.

    Rows take many times more space in memory than on disk, so they are sorted in runs of about
    ``sort_bytes`` uncompressed, one per task. Adjacent runs are then streamed into each output file.

    Requires exclusive access to the tables. If the job fails during the file swap, the table rejects reads and
    writes, to avoid exposing duplicate or missing rows, until another compaction completes the swap.
    """
    for name in APPEND_ONLY_TABLES:
        _finish_swap(store, store.tables[name])
    # Sync first: the running totals identify each batch's rows by its files, which are about to be compacted.
    sync_totals(store)
    run_concurrently(
        store.spark,
        *(
            partial(_compact_table, store, store.tables[name], file_bytes, sort_bytes)
            for name in table_names
        ),
    )


def get_file_sizes(table: AppendTable) -> dict[str, int]:
    sizes = table.folder.sizes()
    return {name: sizes[name] for name in list_data_files(table.folder)}


def list_superseded_paths(store: Store) -> list[str]:
    """Return the directories left by completed compactions. No table depends on them."""
    pending_swap_ids = {
        store.tables[name].folder.read_note(METADATA_FILE).get("swap", {}).get("id")
        for name in APPEND_ONLY_TABLES
    }
    return [
        (store.root / SUPERSEDED_DIR / name).path
        for name in (store.root / SUPERSEDED_DIR).names()
        if name not in pending_swap_ids
    ]


def _compact_table(
    store: Store, table: AppendTable, file_bytes: int, sort_bytes: int
) -> None:
    while (
        len(
            small_files := {
                n: size
                for n, size in get_file_sizes(table).items()
                if size < SMALL_FILE_RATIO * file_bytes
            }
        )
        > 1
    ):
        schema = table.wide_schema()
        df = store.spark.read.schema(schema).parquet(
            *((table.folder / name).path for name in small_files)
        )
        # Append the full key to the sort key so that a hot player's rows can be split across range partitions.
        sort_cols = list(dict.fromkeys([table.sort_key, *table.keys]))
        num_files = max(1, sum(small_files.values()) // file_bytes)
        num_runs = max(num_files, math.ceil(SizedFrame.of(df).size / sort_bytes))
        swap = {
            "id": f"{table.folder.name}-{uuid.uuid4().hex}",
            "outgoing": list(small_files),
        }
        with Scratch(store.spark, inside=table.folder) as staging:
            df.repartitionByRange(num_runs, *sort_cols).sortWithinPartitions(
                *sort_cols
            ).write.parquet((staging / "runs").path)
            # Sorted rows can compress so much better that the output files would be small and get compacted again.
            if (
                compressed_bytes := sum((staging / "runs").sizes().values())
            ) < num_files * SMALL_FILE_RATIO * file_bytes:
                num_files = max(1, compressed_bytes // file_bytes)
            _concatenate_runs(staging / "runs", staging / "merged", schema, num_files)
            _swap_folder(store, swap).create()
            (staging / "merged").move_to(_swap_folder(store, swap) / "_incoming")
        table.folder.write_note(
            METADATA_FILE, table.note() | {"schema": schema.jsonValue(), "swap": swap}
        )
        _finish_swap(store, table)
        log.info("merged %d files of %s", len(small_files), table.folder.path)


def _concatenate_runs(
    runs_dir: Folder, output_dir: Folder, schema: StructType, max_files: int
) -> None:
    """Concatenate the sorted runs into at most ``max_files`` files in ``output_dir``, without holding them in memory."""
    spark = runs_dir.spark

    def concatenate_groups(groups: Sequence[Sequence[str]]) -> None:
        for file_names in groups:
            if len(file_names) == 1:
                (runs_dir / file_names[0]).move_to(output_dir / file_names[0])
                continue
            # A single scan over all runs would read them in file size order instead of key order.
            run_dfs = (
                spark.read.schema(schema).parquet((runs_dir / name).path)
                for name in file_names
            )
            temp_dir = runs_dir / uuid.uuid4().hex
            reduce(DataFrame.union, run_dfs).coalesce(1).write.parquet(temp_dir.path)
            for name in list_data_files(temp_dir):
                (temp_dir / name).move_to(output_dir / name)

    output_dir.create()
    groups = _group_adjacent_runs(runs_dir, max_files)
    num_workers = min(len(groups), spark.sparkContext.defaultParallelism)
    run_concurrently(
        spark,
        *(
            partial(concatenate_groups, groups[worker::num_workers])
            for worker in range(num_workers)
        ),
    )


def _group_adjacent_runs(runs_dir: Folder, max_files: int) -> list[list[str]]:
    """Split the run file names, in key order, into at most ``max_files`` groups of roughly equal size in bytes."""
    sizes = runs_dir.sizes()
    file_names = sorted(
        list_data_files(runs_dir), key=lambda name: int(name.split("-")[1])
    )
    total_bytes = sum(sizes[name] for name in file_names)
    cumulative_bytes = 0
    groups = [[] for _ in range(max_files)]
    for name in file_names:
        groups[(cumulative_bytes + sizes[name] // 2) * max_files // total_bytes].append(
            name
        )
        cumulative_bytes += sizes[name]
    return [group for group in groups if group]


def _swap_folder(store: Store, swap: dict) -> Folder:
    return store.root / SUPERSEDED_DIR / swap["id"]


def _finish_swap(store: Store, table: AppendTable) -> None:
    """Complete the remaining file moves of any pending swap recorded in the table metadata."""
    metadata = table.folder.read_note(METADATA_FILE)
    if swap := metadata.pop("swap", None):
        swap_dir = _swap_folder(store, swap)
        for name in set(swap["outgoing"]).intersection(list_data_files(table.folder)):
            (table.folder / name).move_to(swap_dir / name)
        for name in list_data_files(swap_dir / "_incoming"):
            (swap_dir / "_incoming" / name).move_to(table.folder / name)
        table.folder.write_note(METADATA_FILE, metadata)
