"""Helpers for detecting data skew and under-partitioned scans."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, count, spark_partition_id

MIN_ROWS_PER_TASK = 200
SAMPLES_PER_PARTITION = 500


def mean_rows_per_partition(spark: SparkSession, row_count: int) -> float:
    """Return the expected number of rows per shuffle partition, assuming uniformly distributed keys."""
    return max(1.0, row_count / int(spark.conf.get("spark.sql.shuffle.partitions")))


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key`` that have more rows than an average shuffle partition.

    The result size is roughly bounded by the number of shuffle partitions, regardless of table size. Only ``key``
    is read, and large tables are sampled before the shuffle, so keys near the threshold may be misclassified.
    This can affect the query plan but never the result.
    """
    rows_per_partition = mean_rows_per_partition(df.sparkSession, df.count())
    fraction = min(1.0, SAMPLES_PER_PARTITION / rows_per_partition)
    key_counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_size"))
    )
    return [
        row[key]
        for row in key_counts.filter(
            col("_size") > fraction * rows_per_partition
        ).collect()
    ]


def repartition_scan_if_needed(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan that would leave most cores idle. Use before expensive per-row work.

    JSON compresses so well that a single Parquet row group, which only one task can read, may hold
    gigabytes of it. The check reads no columns, and a scan that is already parallel is not shuffled.
    """
    partition_ids = scan_df.select(spark_partition_id().alias("task"))
    non_empty_partitions, row_count = partition_ids.agg(
        approx_count_distinct("task"), count("*")
    ).first()
    target_partitions = min(
        scan_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / MIN_ROWS_PER_TASK),
    )
    return (
        scan_df.repartition(target_partitions)
        if 0 < 2 * non_empty_partitions <= target_partitions
        else scan_df
    )
