"""Size-aware joins that broadcast a side only after measuring it, and otherwise fall back to a shuffle join."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from matchlytics.folders import Folder
from matchlytics.functions.nested import quoted
from matchlytics.operators.balance import find_hot_keys
from matchlytics.scratch import Scratch

BROADCAST_LIMIT_KEY = "spark.matchlytics.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
SKIP_MEASUREMENT_FACTOR = 16
ROW_OVERHEAD_BYTES = 16
WORD_BYTES = 8
OBSERVATION_TIMEOUT_SECONDS = 1


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame that is cheap to re-read, with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int
    key_range: Column | None = None

    @classmethod
    def of(cls, df: DataFrame) -> SizedFrame:
        return cls(df, *df.agg(*_size_metrics(df)).first())

    @classmethod
    def saved(
        cls, df: DataFrame, scratch: Scratch | None = None, range_of: str | None = None
    ) -> SizedFrame:
        """Materialize ``df`` to scratch, collecting size metrics during the write to avoid a second pass.

        Use this on an aggregate before joining it back on its grouping key. Adaptive query execution can split
        a skewed partition in a join between two scans, but not in one that reads an aggregation's output directly.
        """
        return cls.written(
            df, (scratch or Scratch(df.sparkSession)).new_place(), range_of
        )

    @classmethod
    def written(
        cls, df: DataFrame, folder: Folder, range_of: str | None = None
    ) -> SizedFrame:
        """Write ``df`` to a new ``folder``, collecting size metrics and the min and max of the ``range_of`` column."""
        observation = Observation()
        is_timestamp = range_of and isinstance(
            df.schema[range_of].dataType, TimestampType
        )
        # Collect timestamps as epoch microseconds, because Python converts them to local time, which can be ambiguous.
        range_col = unix_micros(range_of) if is_timestamp else range_of
        range_metrics = (
            [F.min(range_col).alias("lowest"), F.max(range_col).alias("highest")]
            if range_of
            else []
        )
        df.observe(observation, *_size_metrics(df), *range_metrics).write.parquet(
            folder.path
        )
        saved_df = folder.spark.read.schema(df.schema).parquet(folder.path)
        if not (metrics := _await_metrics(observation)):
            return cls.of(saved_df)
        bounds = [
            lit(metrics[name])
            for name in ("lowest", "highest")
            if metrics.get(name) is not None
        ]
        key_range = (
            col(range_of).between(
                *(map(timestamp_micros, bounds) if is_timestamp else bounds)
            )
            if bounds
            else None
        )
        return cls(saved_df, metrics["count"], metrics["size"], key_range)

    def within_range(self, history_df: DataFrame) -> DataFrame:
        """Filter ``history_df`` to the recorded key range, if any, so the scan can skip data using Parquet statistics."""
        return (
            history_df if self.key_range is None else history_df.filter(self.key_range)
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.size < get_broadcast_limit(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is under the limit, otherwise unchanged for a shuffle join."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that this library will ask Spark to broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a scan under the limit. Skip measuring it if the plan's size estimate is far too large."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df
        if estimated_bytes
        > SKIP_MEASUREMENT_FACTOR * get_broadcast_limit(df.sparkSession)
        else SizedFrame.of(df).join_side
    )


def lookup_join(
    df: DataFrame, lookup: SizedFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which is expensive to shuffle, to a ``lookup`` with one row per key, broadcasting it if it fits."""
    if lookup.fits_broadcast:
        return df.join(lookup.join_side, keys, how)
    return skew_join(df, lookup.rows, keys, how)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    is_hot: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` of any size with one row per key.

    Rows with hot keys use a broadcast join against the matching lookup rows, of which there are fewer than
    shuffle partitions. All other rows use a shuffle join. Hot keys are detected by sampling ``df``, unless
    ``lookup_df`` has per-key counts and ``is_hot`` selects those above :func:`mean_rows_per_partition`.
    """
    key_hash = xxhash64(*([keys] if isinstance(keys, str) else keys))
    if is_hot is None:
        hot_hashes = find_hot_keys(df.select(key_hash.alias("hashed")), "hashed")
    else:
        hot_hashes = [
            key for (key,) in lookup_df.filter(is_hot).select(key_hash).collect()
        ]
    if not hot_hashes:
        return df.join(lookup_df, keys, how)
    hot_joined_df = df.filter(key_hash.isin(hot_hashes)).join(
        broadcast(lookup_df.filter(key_hash.isin(hot_hashes))), keys, how
    )
    return hot_joined_df.unionByName(
        df.filter(~key_hash.isin(hot_hashes)).join(lookup_df, keys, how)
    )


def anti_join_history(
    batch: SizedFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``history_df``, which must have unique keys.

    A plain anti-join cannot broadcast its left side, so it would shuffle every history key for each small
    batch. When the batch is under the broadcast limit, a semi-join filters the history without a shuffle,
    and only the matching keys, at most one per batch key, are broadcast for the anti-join.
    """
    keys = list(keys)
    existing_keys_df = history_df.select(*keys)
    if batch.fits_broadcast:
        existing_keys_df = broadcast(
            existing_keys_df.join(batch.join_side, keys, "left_semi")
        )
    return batch.rows.join(existing_keys_df, keys, "left_anti").selectExpr(
        *map(quoted, batch.rows.columns)
    )


def _await_metrics(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict if unavailable: Spark's event queue drops events when overloaded."""
    deadline = time.monotonic() + OBSERVATION_TIMEOUT_SECONDS
    future = observation._jo.future()
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return {}
        time.sleep(0.002)
    return observation.get if observation._jo.getRow().length() else {}


def _size_metrics(df: DataFrame) -> list[Column]:
    row_bytes = _balanced_sum_expr(
        [
            f"{ROW_OVERHEAD_BYTES}L",
            *(_byte_size_expr(quoted(f.name), f.dataType) for f in df.schema),
        ]
    )
    return [
        F.expr("count(*) AS count"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS size"),
    ]


def _byte_size_expr(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return _balanced_sum_expr(
            [
                str(ROW_OVERHEAD_BYTES),
                *(
                    _byte_size_expr(f"{expr}.{quoted(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{WORD_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        return _balanced_sum_expr(
            [
                _byte_size_expr(f"map_keys({expr})", keys_type),
                _byte_size_expr(f"map_values({expr})", values_type),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{WORD_BYTES}L * (1 + coalesce(array_size({expr}), 0))"
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_expr("element", data_type.elementType)
        return f"{WORD_BYTES} + coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size}), 0)"
    return str(WORD_BYTES)


def _balanced_sum_expr(terms: Sequence[str]) -> str:
    """Build a SQL sum of ``terms`` as a balanced tree, so the expression stays shallow even for wide tables."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_expr(terms[:mid])} + {_balanced_sum_expr(terms[mid:])})"
        if mid
        else terms[0]
    )
