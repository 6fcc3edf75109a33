"""Row selection: deduplication by key, latest N rows, and top K per group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    max_by,
    min_by,
    row_number,
    struct,
)

from matchlytics.functions.nested import quoted


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Nulls sort first.

    Uses an aggregation instead of a window: each task emits one row per key, so hot keys are reduced
    before the shuffle.
    """
    return _one_per_key(df, keys, order, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``; see :func:`first_per_key`."""
    return _one_per_key(df, keys, order, max_by)


def latest_n(df: DataFrame, time_col: str, tiebreak_col: str, n: int) -> DataFrame:
    """Return the latest ``n`` rows. Null timestamps count as latest, and ties go to the smaller ``tiebreak_col``.

    Each task keeps only its local top ``n``, which avoids a global sort.
    """
    return df.orderBy(desc_nulls_first(time_col), tiebreak_col).limit(n)


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add a 1-based row number per group as ``rank``. Intended for small, already aggregated groups."""
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    Spark applies the limit within each task before the shuffle (``WindowGroupLimit``), so a large group
    sends at most ``k`` rows per task to its reducer.
    """
    return with_rank(df, group_cols, order).filter(col("rank") <= k)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *(name if name in keys else f"_row.{quoted(name)}" for name in df.columns)
    )
