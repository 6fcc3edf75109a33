"""Shared helpers for the corpus operators: document keys and scratch storage for intermediate tables.

Operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. The two form a
composite document key, so null or reused ids are safe, and duplicate rows are treated as one document and
all get the same result. Documents are ordered by id, nulls first.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    struct,
    transform,
    xxhash64,
)

from matchlytics.operators.joins import SizedFrame
from matchlytics.scratch import Scratch
from matchlytics.session import apply_defaults

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# monotonically_increasing_id() stores the row number within a partition in this many low bits.
ROW_NUMBER_BITS = 33

STAGE_SPARK_CONF = {
    # Arrow batches are held off-heap, with one copy in the executor and another in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Each step materializes its output, so shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a shared scratch directory for an operator's intermediate tables, and delete it on exit."""
    applied_keys = apply_defaults(spark, STAGE_SPARK_CONF)
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's ``spark.sql.files.maxPartitionBytes`` setting in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def document_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("doc")


def null_to_empty(column: str) -> Column:
    return coalesce(column, lit("")).alias(column)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and ``text`` of each row, replacing null text with an empty string."""
    return docs.select(document_key(), null_to_empty("text"))


def join_doc_results(docs: DataFrame, results: SizedFrame) -> DataFrame:
    """Left join ``docs`` to ``results`` on the ``doc`` key, nesting the original columns in the ``row`` struct."""
    return docs.select(struct("*").alias("row"), document_key()).join(
        results.join_side, "doc", "left"
    )


def replace_text(joined: DataFrame, text: Column) -> DataFrame:
    """Return the original rows from :func:`join_doc_results` with a new ``text``, updating ``n_chars`` if present."""
    row_schema = joined.schema["row"].dataType
    rows = joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" in row_schema.names:
        return rows.withColumn(
            "n_chars", length("text").try_cast(row_schema["n_chars"].dataType)
        )
    return rows


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it in a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]
