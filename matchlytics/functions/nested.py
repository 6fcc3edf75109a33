"""Column expressions for structs and JSON strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode_outer,
    expr,
    from_json,
    get,
    lit,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from matchlytics.schemas import TEXT, build_struct

# Spark's JSON reader accepts single quotes and NaN by default; the JSON standard does not.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
SENTINEL_FIELD = "_seal"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def merge_structs(
    field_names: Sequence[str], preferred: str, fallback: str
) -> list[Column]:
    """Return one column per field, coalescing the ``preferred`` struct's value with the ``fallback`` struct's."""
    return [
        expr(f"coalesce({preferred}.{name}, {fallback}.{name}) AS {name}")
        for name in map(quoted, field_names)
    ]


def parse_json_strict(json_col: Column, schema: StructType | ArrayType) -> Column:
    """Parse ``json_col`` with ``schema``, or return null unless it is exactly one valid JSON object or string array.

    ``from_json`` alone returns partial results for truncated input and ignores anything after the first
    value. To detect both, the input is parsed as the middle element of an array, between two sentinels that
    hold its hash. The input cannot contain its own hash, so whatever brackets it opens or closes, both
    sentinels appear in the expected positions only if they enclose one complete value. A well-formed
    document with a field of an unexpected type still parses, with that field set to null.

    The result is a generator expression that yields exactly one row and must be used at the top level of a
    ``select``. This prevents Catalyst from inlining the parse into every filter and projection that uses it.
    """
    is_object = isinstance(schema, StructType)
    wrapper_schema = build_struct(
        values=ArrayType(
            build_struct(schema, **{SENTINEL_FIELD: TEXT}) if is_object else schema
        ),
        damaged=TEXT,
    )
    json_hash = xxhash64(json_col).cast("string")
    prefix, suffix = (f'{{"{SENTINEL_FIELD}":"', '"}') if is_object else ('["', '"]')
    sentinel = concat(lit(prefix), json_hash, lit(suffix))
    wrapped_json = concat(
        lit('{"values":['), sentinel, lit(","), json_col, lit(","), sentinel, lit("]}")
    )

    def unwrap(parsed: Column) -> Column:
        first, value, last = (get(parsed["values"], index) for index in range(3))
        first, last = (
            element[SENTINEL_FIELD] if is_object else get(element, 0)
            for element in (first, last)
        )
        is_single_value = (
            (array_size(parsed["values"]) == 3) & (first == last) & (last == json_hash)
        )
        is_well_formed = (
            parsed["damaged"].isNull() | try_parse_json(json_col).isNotNull()
        )
        return when(
            is_single_value & is_well_formed,
            value.dropFields(SENTINEL_FIELD) if is_object else value,
        )

    return explode_outer(
        transform(
            array(from_json(wrapped_json, wrapper_schema, STRICT_JSON_OPTIONS)), unwrap
        )
    )


def to_json_row(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as one JSON array, preserving numbers, booleans and nulls as native JSON types."""
    return to_json(array(*(col(quoted(name)).cast("variant") for name in columns)))


def from_json_row(json_col: str | Column, schema: StructType) -> list[Column]:
    """Deserialize the output of :func:`to_json_row` into scalar columns named and typed by ``schema``."""
    values = from_json(json_col, ArrayType(TEXT))
    return [
        get(values, index).cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
