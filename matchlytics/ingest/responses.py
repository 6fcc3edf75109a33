"""Response handling shared by all four feeds: status routing, body parsing and validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from matchlytics.functions.nested import parse_json_strict
from matchlytics.operators.joins import SizedFrame
from matchlytics.rules import (
    RETRY_WAIT_SECONDS,
    STATUS_CORRUPT_LINE,
    STATUS_OK,
    STATUS_THROTTLED,
)
from matchlytics.schemas import REJECT_SCHEMA
from matchlytics.scratch import Scratch

# Sort key for the order in which responses were received; the id breaks timestamp ties.
RESPONSE_ORDER = ("fetched_at", "response_id")


def route_for_status(status: Column) -> Column:
    """Return ``accept`` on success, ``retry`` when throttled, and ``error`` for any other or missing status."""
    return (
        when(status == STATUS_OK, "accept")
        .when(status == STATUS_THROTTLED, "retry")
        .otherwise("error")
    )


def route_responses(
    responses: DataFrame, wait_seconds: int = RETRY_WAIT_SECONDS
) -> DataFrame:
    """Add each response's ``route`` and, for throttled responses, a ``retry_at`` timestamp."""
    route = route_for_status(col("status"))
    retry_at = timestamp_micros(unix_micros("fetched_at") + wait_seconds * 1_000_000)
    return responses.withColumns(
        {"route": route, "retry_at": when(route == "retry", retry_at)}
    )


def accepted(responses: DataFrame) -> DataFrame:
    return responses.filter(col("status") == STATUS_OK)


def deduplicate_responses(
    responses: DataFrame, keys: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Deduplicate responses by ``keys``. Duplicates are detected from the keys alone, and only their rows are shuffled."""
    keys = list(keys)
    duplicate_keys = SizedFrame.saved(
        responses.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    ).join_side
    unique_df, duplicates_df = (
        responses.join(duplicate_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(keys)).select(
        *responses.columns
    )


def filter_by_request_keys(responses: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the responses whose request key is in the single-column ``keys_df``, so other bodies are never parsed."""
    return responses.join(keys_df.toDF("request_key"), "request_key", "left_semi")


def validate_responses(
    responses: DataFrame,
    body_schema: StructType | ArrayType,
    rejection_rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the parsed body as ``doc`` and the first validation failure, if any, as ``reason``.

    ``damaged_line``, ``throttled``, ``failed`` and ``unreadable`` are checked first.
    ``rejection_rules`` maps additional reasons to conditions on ``doc``.
    """
    route = route_for_status(col("status"))
    reason = (
        _corrupt_line_reason()
        .when(route == "retry", "throttled")
        .when(route == "error", "failed")
    )
    for name, condition in {
        "unreadable": col("doc").isNull(),
        **(rejection_rules or {}),
    }.items():
        reason = reason.when(condition, name)
    accepted_body = when(col("status") == STATUS_OK, col("body"))
    return responses.select(
        "*", parse_json_strict(accepted_body, body_schema).alias("doc")
    ).withColumn("reason", reason)


def stage_responses(validated_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Write validated responses to scratch storage, so that later steps read columns instead of parsing again.

    Only invalid responses keep their raw body. ``delivery`` is a unique row id that distinguishes exact duplicates.
    """
    body = when(col("reason").isNotNull(), col("body"))
    return scratch.save(
        validated_df.withColumns(
            {"body": body, "delivery": monotonically_increasing_id()}
        )
    )


def filter_valid_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses that passed validation, without their raw body."""
    return validated_df.filter(col("reason").isNull()).drop("status", "body", "reason")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, deduplicated by ``response_id``."""
    return (
        validated_df.filter(col("reason").isNotNull())
        .select(*REJECT_SCHEMA.names)
        .dropDuplicates(["response_id"])
    )


def get_corrupt_lines(responses: DataFrame) -> DataFrame:
    """Return the :func:`rejected` rows for corrupt landed lines, without parsing any body."""
    return rejected(responses.withColumn("reason", _corrupt_line_reason()))


def _corrupt_line_reason() -> Column:
    return when(col("status") == STATUS_CORRUPT_LINE, "damaged_line")
