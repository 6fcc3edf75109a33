"""Parquet tables that tolerate job interruptions and restarts. Each assumes a single writer.

Every write is staged in a hidden directory, and the files are moved into place once Spark has written them all.
The schema is stored in a hidden metadata file next to the data, so reads need not infer it from Parquet footers.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlytics.concurrency import run_concurrently
from matchlytics.folders import Folder
from matchlytics.operators.joins import SizedFrame, anti_join_history
from matchlytics.operators.merge import align_by_name
from matchlytics.scratch import Scratch

METADATA_FILE = "_table.json"
FILE_EXTENSIONS = {"parquet": ".parquet", "text": ".jsonl"}
DESTINATION_COLUMN = "destination"
VERSION_SLOTS = ("even", "odd")

log = logging.getLogger(__name__)


class UnfinishedCompactionError(RuntimeError):
    """A compaction was interrupted while swapping a table's files. Rerun the compaction to complete it."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return align_by_name(spark.range(0).drop("id"), schema)


def list_data_files(folder: Folder) -> list[str]:
    """List the names in a folder, excluding the hidden entries that Spark and other Parquet readers skip."""
    return [name for name in folder.names() if not name.startswith(("_", "."))]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Each read is a snapshot of the files that exist at that time.

    ``rising_key`` names one of the ``keys`` that mostly increases across batches. Key lookups can then use
    Parquet statistics to skip all history outside the batch's range. Appended files are sorted by
    ``sort_key``, so filters on that column can skip most of each file.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    rising_key: str | None = None
    sort_key: str | None = None

    def note(self) -> dict:
        metadata = self.folder.read_note(METADATA_FILE)
        if "swap" in metadata:
            raise UnfinishedCompactionError(
                f"{self.folder.path} is being compacted; run compact to finish that"
            )
        return metadata

    def exists(self) -> bool:
        return bool(self.note() or list_data_files(self.folder))

    def last_batch(self) -> int:
        """Return the batch ID of the latest write. IDs start at 1."""
        return self.note().get("batch", 0)

    def read(self) -> DataFrame:
        """Read the declared columns."""
        self.note()
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)

    def wide_schema(self) -> StructType:
        """Return the full schema, including columns added by schema evolution.

        Parquet footers are read only for externally written files, and only until the first append.
        """
        if metadata := self.note():
            return StructType.fromJson(metadata["schema"])
        if list_data_files(self.folder):
            return self.folder.spark.read.parquet(
                self.folder.path, mergeSchema=True
            ).schema
        return self.schema

    def read_wide(self) -> DataFrame:
        """Read all columns. Those added by schema evolution are null in older rows."""
        return self.folder.spark.read.schema(self.wide_schema()).parquet(
            self.folder.path
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the declared columns of the rows added by one write, provided they have not been compacted."""
        file_names = [
            name
            for name in list_data_files(self.folder)
            if name.startswith(_batch_prefix(batch_id))
        ]
        return _read_files(self.folder, file_names, self.schema)

    def write(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as is and read the new files back. Empty input adds no files to an existing table."""
        with Scratch(self.folder.spark, inside=self.folder) as staging_dir:
            output_dir = staging_dir / "rows"
            if SizedFrame.written(rows, output_dir).count == 0 and self.exists():
                return create_empty_df(self.folder.spark, rows.schema)
            metadata = self.note()
            batch_id = metadata.get("batch", 0) + 1
            self.folder.write_note(
                METADATA_FILE,
                metadata | {"schema": rows.schema.jsonValue(), "batch": batch_id},
            )
            target_names = {
                staged_name: _batch_prefix(batch_id) + staged_name
                for staged_name in list_data_files(output_dir)
            }
            for staged_name, target_name in target_names.items():
                (output_dir / staged_name).move_to(self.folder / target_name)
        log.info("appended to %s", self.folder.path)
        return _read_files(self.folder, list(target_names.values()), rows.schema)

    def start_with(self, rows: DataFrame) -> None:
        """Seed the table with ``rows``. Retrying after an interruption inserts only the missing rows."""
        if self.exists():
            self.insert_ignore(rows, widen=True)
        else:
            self.write(align_by_name(rows, self.schema, widen=True))

    def append(self, batch_df: DataFrame, *, widen: bool = False) -> DataFrame:
        """Append rows by column name and read them back. Missing columns become null; unknown ones are rejected.

        ``widen`` enables schema evolution: unknown columns are added without rewriting existing files.
        Adaptive query execution sizes the files, so a small batch produces one file regardless of task count.
        """
        aligned_df = align_by_name(batch_df, self.wide_schema(), widen=widen).hint(
            "rebalance"
        )
        return self.write(
            aligned_df.sortWithinPartitions(self.sort_key)
            if self.sort_key
            else aligned_df
        )

    def lacks(self, batch_df: DataFrame, scratch: Scratch) -> DataFrame | None:
        """Anti-join ``batch_df`` against the stored keys. Return None if the table exists and the batch is empty."""
        if not self.exists():
            return batch_df
        incoming = SizedFrame.saved(batch_df, scratch, range_of=self.rising_key)
        existing_df = self.read()
        return (
            anti_join_history(incoming, incoming.within_range(existing_df), self.keys)
            if incoming.count
            else None
        )

    def insert_ignore(self, batch_df: DataFrame, *, widen: bool = False) -> None:
        """:meth:`append` the rows of ``batch_df`` whose key is not already in the table.

        ``batch_df`` must have unique keys. The call is idempotent, and retrying after an interruption inserts
        only the missing rows.
        """
        with Scratch(self.folder.spark) as scratch:
            if (new_rows_df := self.lacks(batch_df, scratch)) is not None:
                self.append(new_rows_df, widen=widen)


@dataclass(frozen=True)
class OverwriteTable:
    """A table that is fully overwritten at a fixed path, so any reader of its file format can load it.

    A failed write leaves the previous contents in place. A successful one renames the new files over the existing
    ones, which is atomic for single-file output. If fewer files are needed than before, the surplus ones are
    replaced with zero-row files. As a result, no path is ever deleted and old copies do not accumulate.
    """

    folder: Folder
    file_format: str = "parquet"

    def note(self) -> dict:
        return self.folder.read_note(METADATA_FILE)

    def exists(self) -> bool:
        return bool(self.note())

    def read(self) -> DataFrame:
        if not (metadata := self.note()):
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self.folder.spark.read.load(
            self.folder.path, self.file_format, StructType.fromJson(metadata["schema"])
        )

    def write(self, rows: DataFrame, **metadata) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from its current contents, and read it back.

        ``metadata`` is saved in the table's metadata file (see :meth:`note`), which is written last.
        """
        with Scratch(self.folder.spark, inside=self.folder) as staging_dir:
            output_dir = staging_dir.new_place()
            rows.write.save(output_dir.path, self.file_format)
            return self.take_over(output_dir, rows.schema, **metadata)

    def take_over(
        self, output_dir: Folder, schema: StructType, **metadata
    ) -> DataFrame:
        """Commit the files, if any, that the caller staged in ``output_dir``. This is the last step of :meth:`write`."""
        spark = self.folder.spark
        extension = FILE_EXTENSIONS[self.file_format]
        staged_files = [output_dir / name for name in list_data_files(output_dir)]
        target_names = [
            name
            for name in list_data_files(self.folder)
            if name.startswith("part-") and name.endswith(extension)
        ]
        target_names += [
            f"part-{index:05d}{extension}"
            for index in range(len(target_names), max(len(staged_files), 1))
        ]
        if surplus_names := target_names[len(staged_files) :]:
            empty_output_dir = output_dir / "_blank"
            create_empty_df(spark, schema).write.save(
                empty_output_dir.path, self.file_format
            )
            for name in surplus_names:
                (empty_output_dir / list_data_files(empty_output_dir)[0]).copy_to(
                    output_dir / name
                )
                staged_files.append(output_dir / name)
        self.folder.create()
        for staged_file, name in zip(staged_files, target_names):
            staged_file.publish_as(self.folder / name)
        self.folder.write_note(
            METADATA_FILE, {"schema": schema.jsonValue(), **metadata}
        )
        log.info("wrote %s", self.folder.path)
        return spark.read.load(self.folder.path, self.file_format, schema)


def overwrite_tables(
    tables: Mapping[str, OverwriteTable], rows: DataFrame, **metadata
) -> list[DataFrame]:
    """Overwrite sibling ``tables`` in one job, routing ``rows`` to each by ``DESTINATION_COLUMN``."""
    first_table = next(iter(tables.values()))
    schema = rows.drop(DESTINATION_COLUMN).schema
    with Scratch(rows.sparkSession, inside=first_table.folder) as staging_dir:
        output_dir = staging_dir.new_place()
        rows.write.partitionBy(DESTINATION_COLUMN).save(
            output_dir.path, first_table.file_format
        )
        commits = (
            partial(
                table.take_over, output_dir / f"{DESTINATION_COLUMN}={name}", schema
            )
            for name, table in tables.items()
        )
        return run_concurrently(
            rows.sparkSession, *(partial(commit, **metadata) for commit in commits)
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table that is replaced atomically regardless of file count, for data that cannot be rebuilt from others.

    Writes alternate between two subdirectories. Each write goes to the inactive one and records its version last,
    and readers use the higher version. Only the current and previous versions are retained.
    """

    folder: Folder
    schema: StructType | None = None

    def version(self) -> int | None:
        """Return the current version, or None if no version has been written."""
        return self._slots()[-1].note().get("version")

    def exists(self) -> bool:
        return self.version() is not None or self._holds_foreign_files()

    def read(self) -> DataFrame:
        """Read the declared columns, or all columns if no schema was declared."""
        if self.schema is None:
            return self.read_wide()
        return self.folder.spark.read.schema(self.schema).parquet(
            self._current_folder().path
        )

    def read_wide(self) -> DataFrame:
        folder = self._current_folder()
        return (
            self.folder.spark.read.parquet(folder.path)
            if folder is self.folder
            else OverwriteTable(folder).read()
        )

    def write(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it. ``version`` defaults to the next one."""
        inactive_slot, active_slot = self._slots()
        return inactive_slot.write(
            rows,
            version=(
                active_slot.note().get("version", -1) + 1
                if version is None
                else version
            ),
        )

    def start_with(self, rows: DataFrame) -> None:
        """Seed the table with ``rows`` unless it already exists."""
        if not self.exists():
            self.write(align_by_name(rows, self.schema or rows.schema, widen=True))

    def _slots(self) -> list[OverwriteTable]:
        """Return both slots sorted by version, with the active one last."""
        slots = (OverwriteTable(self.folder / name) for name in VERSION_SLOTS)
        return sorted(slots, key=lambda slot: slot.note().get("version", -1))

    def _current_folder(self) -> Folder:
        """Return the active slot's folder. Before the first write, fall back to external Parquet at the table root."""
        if (active_slot := self._slots()[-1]).exists():
            return active_slot.folder
        if self._holds_foreign_files():
            return self.folder
        raise FileNotFoundError(f"nothing has been written to {self.folder.path}")

    def _holds_foreign_files(self) -> bool:
        return any(name not in VERSION_SLOTS for name in list_data_files(self.folder))


def create_if_missing(table: AppendTable | VersionedTable) -> None:
    """Create an empty table unless it already exists."""
    if not table.exists():
        table.write(create_empty_df(table.folder.spark, table.schema))


def overwrite_partitions(rows: DataFrame, folder: Folder, partition_col: str) -> None:
    """Dynamically overwrite the ``partition_col`` partitions present in ``rows``, leaving the others unchanged.

    The rebalance hint gives each small partition a single file and splits skewed ones across many tasks.
    """
    writer = rows.hint("rebalance", partition_col).write.partitionBy(partition_col)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        folder.path
    )
    log.info("replaced partitions of %s", folder.path)


def _batch_prefix(batch_id: int) -> str:
    return f"batch-{batch_id:08d}-"


def _read_files(
    folder: Folder, file_names: Sequence[str], schema: StructType
) -> DataFrame:
    return folder.spark.read.schema(schema).parquet(
        *((folder / name).path for name in file_names)
    )
