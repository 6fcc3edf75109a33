"""Schema alignment and column-level upserts for merging a batch into a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, lit, min_by, struct, when
from pyspark.sql.types import StructType

from matchlytics.functions.nested import quoted

INSERTED_BY = "_inserted_by"
UPDATED_BY = "_updated_by"
MERGE_COLUMNS = (INSERTED_BY, UPDATED_BY)


class UnknownColumnsError(ValueError):
    """Raised when a batch has columns missing from the target table and schema evolution is disabled."""


def align_by_name(
    batch_df: DataFrame, schema: StructType, *, widen: bool = False
) -> DataFrame:
    """Reorder and cast the columns of ``batch_df`` to match ``schema``, filling missing columns with nulls.

    Columns not in ``schema`` raise :class:`UnknownColumnsError`, unless ``widen`` is set, which keeps them at the end.
    """
    batch_cols = set(batch_df.columns)
    schema_cols = set(schema.names)
    unknown_cols = [name for name in batch_df.columns if name not in schema_cols]
    if unknown_cols and not widen:
        raise UnknownColumnsError(f"the table has no column {', '.join(unknown_cols)}")

    def build_cast_expr(name: str, sql_type: str) -> str:
        return f"CAST({quoted(name) if name in batch_cols else 'NULL'} AS {sql_type}) AS {quoted(name)}"

    cast_exprs = [
        build_cast_expr(field.name, field.dataType.simpleString()) for field in schema
    ]
    return batch_df.selectExpr(*cast_exprs, *map(quoted, unknown_cols))


def upsert_columns(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order: Column,
    *,
    in_any_order: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys from the batch and overwrite ``update_cols`` for existing keys, even with nulls.

    ``order`` is an ordering expression over the batch. A new key's first row supplies the insert-only columns,
    and every key's last row supplies ``update_cols``. Columns missing from the batch keep their existing values.
    ``carried`` names extra batch columns to pass through to the result; they are null for existing keys.

    The ``order`` values of both rows are stored in two metadata columns. With ``in_any_order``, they also resolve
    conflicts between the target and the batch, so the upsert is idempotent and independent of batch order.
    Target rows without these columns are then treated as older than any batch.
    """
    data_cols = [name for name in target_df.columns if name not in MERGE_COLUMNS]
    shared_cols = [name for name in data_cols if name in batch_df.columns]
    insert_only_cols = [
        quoted(name) for name in shared_cols if name not in (*keys, *update_cols)
    ]
    precedence_cols = [] if in_any_order else ["_in_batch"]
    metadata_cols = (
        order.alias(INSERTED_BY),
        order.alias(UPDATED_BY),
        lit(True).alias("_in_batch"),
    )
    is_new = count("_in_batch") == count("*")
    return (
        target_df.unionByName(
            batch_df.select(*map(quoted, shared_cols), *carried, *metadata_cols),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            F.min(struct(*precedence_cols, INSERTED_BY, *insert_only_cols)).alias(
                "_first"
            ),
            F.max(struct(*precedence_cols, UPDATED_BY, *update_cols)).alias("_last"),
            *(
                any_value(quoted(name), True).alias(name)
                for name in data_cols
                if name not in shared_cols
            ),
            *(when(is_new, min_by(name, INSERTED_BY)).alias(name) for name in carried),
        )
        .select("*", "_first.*", "_last.*")
        .select(*map(quoted, data_cols), *MERGE_COLUMNS, *carried)
    )
