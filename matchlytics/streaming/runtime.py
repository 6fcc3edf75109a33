"""Shared streaming utilities: query startup, deduplication and an update-mode sink."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, max_by, rand
from pyspark.sql.streaming import StreamingQuery

from matchlytics.folders import Folder
from matchlytics.session import apply_defaults, get_local_settings
from matchlytics.sources.store import Store

# State never expires, so use RocksDB to keep it on disk and off the heap. Explicit session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

HOT_KEY_SALT_BUCKETS = 64
BATCH_ID_COLUMN = "_batch"

_START_LOCK = Lock()


def start(
    rows: DataFrame,
    store: Store,
    name: str,
    on_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint saved in ``store`` under ``name``.

    With an ``interval`` such as ``"1 hour"``, the query keeps running on a processing-time trigger.
    Without one, it processes all available data and stops.
    """
    spark = rows.sparkSession
    writer = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", (store.root / "checkpoints" / name).path)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup, so these settings can be unset right afterwards.
    with _START_LOCK:
        applied_settings = apply_defaults(
            spark, {**STATE_STORE_SETTINGS, **get_local_settings(spark)}
        )
        try:
            return writer.start()
        finally:
            for setting in applied_settings:
                spark.conf.unset(setting)


def deduplicate_stream(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key over the lifetime of a stream.

    Streaming deduplication has no partial aggregation, so every duplicate of a hot key would be shuffled to
    one task. Deduplicating on a salted key first leaves at most ``HOT_KEY_SALT_BUCKETS`` rows per key. The
    salt is seeded per batch and partition, so a retried task over the same files assigns the same salts.
    """
    salted_df = rows.withColumn("_salt", floor(rand() * HOT_KEY_SALT_BUCKETS))
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


@dataclass(frozen=True)
class UpdateLog:
    """Append-only sink for update-mode aggregations whose results are too large to rewrite with each batch.

    Each batch appends only the rows it changed. A replayed batch appends identical rows under the same
    batch ID, and these are deduplicated on read.
    """

    folder: Folder
    keys: Sequence[str]

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("long")).write.mode(
            "append"
        ).parquet(self.folder.path)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        log_df = self.folder.spark.read.parquet(self.folder.path)
        value_columns = [
            name for name in log_df.columns if name not in (*self.keys, BATCH_ID_COLUMN)
        ]
        return log_df.groupBy(*self.keys).agg(
            *(max_by(name, BATCH_ID_COLUMN).alias(name) for name in value_columns)
        )
