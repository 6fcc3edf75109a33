"""Schema drift handling for incoming fields, whether or not the target table has a column for them.

Undeclared fields are stored with their row in ``EXTRAS_COLUMN``, a map from field name to JSON text.
This is lossless, so column types can be inferred later and values that do not match them stored separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    from_json,
    is_variant_null,
    left,
    lit,
    map_filter,
    map_from_arrays,
    map_zip_with,
    parse_json,
    to_json,
    transform,
    transform_values,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from matchlytics import schemas
from matchlytics.functions.nested import parse_json_strict, quoted
from matchlytics.ingest.responses import accepted, deduplicate_responses
from matchlytics.schemas import EXTRAS_COLUMN, FLAG, REAL, TEXT, WHOLE, build_struct

# Schemas for parsing without a fixed field list: each object is a map of variants, which preserve the JSON type.
VARIANT_MAP_TYPE = MapType(TEXT, VariantType())
VARIANT_MATCH_SCHEMA = build_struct(
    info=build_struct(participants=ArrayType(VARIANT_MAP_TYPE))
)
VARIANT_LADDER_SCHEMA = build_struct(entries=ArrayType(VARIANT_MAP_TYPE))

# The type of a JSON value by its first character. Any other character indicates a number.
JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}
DOUBLE_EXACT_INT_LIMIT = 2**53


def field_occurrence_stats(
    responses: DataFrame, stored_columns: Sequence[str]
) -> DataFrame:
    """Return counts and first/last seen times for each participant and challenge field, including invalid matches."""
    player = col("player")
    fields_by_level = create_map(
        lit("participant"), player, lit("challenges"), _challenges_map(player)
    )
    return (
        deduplicate_responses(accepted(responses))
        .select(
            "fetched_at",
            parse_json_strict(col("body"), VARIANT_MATCH_SCHEMA).alias("doc"),
        )
        .select("fetched_at", explode("doc.info.participants").alias("player"))
        .select("fetched_at", explode(fields_by_level).alias("level", "fields"))
        .select("fetched_at", "level", explode("fields").alias("field", "value"))
        .groupBy("level", "field")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_variant_null("value")).alias("null_values"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("is_stored", col("field").isin(*stored_columns))
    )


def with_player_extras(validated_df: DataFrame) -> DataFrame:
    """Add an array of per-participant extras to validated matches. Non-null challenge fields take precedence."""
    declared_fields = schemas.PARTICIPANTS_SCHEMA.names

    def merge_extras(player: Column) -> Column:
        extras_maps = _undeclared_fields(
            _challenges_map(player), declared_fields
        ), _undeclared_fields(player, ["challenges", *declared_fields])
        return map_zip_with(
            *extras_maps,
            lambda _, challenge_value, player_value: coalesce(
                challenge_value, player_value
            ),
        )

    return validated_df.withColumn(
        EXTRAS_COLUMN,
        transform(
            _reparse_body(VARIANT_MATCH_SCHEMA)["info"]["participants"], merge_extras
        ),
    )


def with_entry_extras(validated_df: DataFrame) -> DataFrame:
    """Add an array of per-entry extras to validated ladders."""
    entries = _reparse_body(VARIANT_LADDER_SCHEMA)["entries"]
    return validated_df.withColumn(
        EXTRAS_COLUMN,
        transform(
            entries,
            lambda entry: _undeclared_fields(entry, schemas.LADDER_SCHEMA.names),
        ),
    )


def with_profile_extras(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        EXTRAS_COLUMN,
        _undeclared_fields(
            _reparse_body(VARIANT_MAP_TYPE), schemas.PROFILES_SCHEMA.names
        ),
    )


def infer_new_columns(df: DataFrame, existing_columns: Sequence[str]) -> StructType:
    """Infer a schema for the extra fields of ``df`` that are not in ``existing_columns``.

    Names are compared case-insensitively, as they are in Spark.
    """
    json = col("json")
    json_type = when(_exceeds_double_precision(json), "long_integer").otherwise(
        infer_json_type(json)
    )
    field_types_df = (
        df.select(explode(EXTRAS_COLUMN).alias("field", "json"))
        .groupBy("field")
        .agg(collect_set(json_type))
    )
    columns = dict.fromkeys(map(str.lower, existing_columns))
    for field, json_types in sorted(field_types_df.collect()):
        columns.setdefault(
            field.lower(), StructField(field, _infer_column_type(set(json_types)))
        )
    return StructType([column for column in columns.values() if column])


def expand_extras(df: DataFrame, columns: StructType) -> DataFrame:
    """Populate ``columns`` from the extras. String columns accept any value; others get null for incompatible ones.

    If ``df`` already has one of the columns, its non-null values are preserved.
    """

    def extract_column(column: StructField) -> Column:
        json = col(EXTRAS_COLUMN)[column.name]
        data_type = column.dataType
        value = _decode_json_value(json).try_cast(data_type)
        value = (
            when(infer_json_type(json) == _json_type_for(data_type), value)
            if _json_type_for(data_type) != "string"
            else value
        )
        return (
            coalesce(quoted(column.name), value)
            if column.name in existing_columns
            else value
        ).alias(column.name)

    existing_columns = set(df.columns)
    replaced_columns = {EXTRAS_COLUMN, *columns.names}
    return df.select(
        *(quoted(name) for name in df.columns if name not in replaced_columns),
        *map(extract_column, columns),
    )


def misfits(
    df: DataFrame, keys: Sequence[str], columns: StructType, *, keep_all: bool
) -> DataFrame:
    """Return the ``field`` and ``json`` of each extra whose value or JSON type would not round-trip through its column.

    With ``keep_all``, also include the extras that have no column.
    """
    fits_column = lit(not keep_all)
    for data_type in {column.dataType for column in columns}:
        names = [column.name for column in columns if column.dataType == data_type]
        fits_column = when(
            col("field").isin(names), _fits_type(data_type, col("json"))
        ).otherwise(fits_column)
    values_df = df.select(*keys, explode(EXTRAS_COLUMN).alias("field", "json")).filter(
        col("json").isNotNull()
    )
    return values_df.filter(~fits_column)


def unpivot_extra_values(
    table: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    mismatched_df: DataFrame,
) -> DataFrame:
    """Unpivot the original non-null values of a table's added ``columns``, including those in ``mismatched_df``.

    Each row has the ``keys``, the ``field``, its JSON ``kind``, and a ``number_value`` or ``text_value`` for a scalar.
    """
    json_columns = (to_json(col(quoted(name)).cast("variant")) for name in columns)
    fields = map_from_arrays(
        lit(list(columns)).cast("array<string>"),
        array(*json_columns).cast("array<string>"),
    )
    unpivoted_df = table.select(*keys, explode(fields).alias("field", "json")).filter(
        col("json").isNotNull()
    )
    json = col("json")
    json_type = infer_json_type(col("json"))
    return (
        unpivoted_df.join(mismatched_df, [*keys, "field"], "left_anti")
        .unionByName(mismatched_df)
        .select(
            *keys,
            "field",
            json_type.alias("kind"),
            when(json_type == "number", json.try_cast("double")).alias("number_value"),
            when(json_type.isin("string", "boolean"), _decode_json_value(json)).alias(
                "text_value"
            ),
        )
    )


def profile_columns(table: DataFrame, previous_columns: Sequence[str]) -> DataFrame:
    """Profile each column after schema evolution: whether it is new, its non-null count, and its sum if new and numeric."""

    def build_stats_expr(field: StructField) -> str:
        name = quoted(field.name)
        is_new = field.name not in previous_columns
        sum_expr = (
            f"sum(double({name}))"
            if is_new and field.dataType in (REAL, WHOLE)
            else "double(NULL)"
        )
        return f"named_struct('added', {is_new}, 'filled', count({name}), 'total', {sum_expr})"

    stats_df = table.selectExpr(
        f"array({', '.join(map(build_stats_expr, table.schema))}) AS measures"
    )
    stats_by_column = map_from_arrays(lit(table.columns), "measures")
    return stats_df.select(
        explode(stats_by_column).alias("column_name", "measure")
    ).select("column_name", "measure.*")


def infer_json_type(json: Column) -> Column:
    type_lookup = create_map(
        *(lit(text) for pair in JSON_TYPE_BY_FIRST_CHAR.items() for text in pair)
    )
    return when(
        json.isNotNull(), coalesce(type_lookup[left(json, lit(1))], lit("number"))
    )


def _reparse_body(schema: DataType) -> Column:
    """Parse the body again with ``schema``, provided validation found it well-formed."""
    return from_json(when(col("doc").isNotNull(), col("body")), schema)


def _challenges_map(player: Column) -> Column:
    return player["challenges"].try_cast(VARIANT_MAP_TYPE)


def _undeclared_fields(fields: Column, declared_fields: Sequence[str]) -> Column:
    undeclared = map_filter(fields, lambda name, _: ~name.isin(*declared_fields))
    return transform_values(
        undeclared, lambda _, value: when(~is_variant_null(value), to_json(value))
    )


def _decode_json_value(json: Column) -> Column:
    """Unquote and unescape a JSON string. Return any other value unchanged."""
    return when(json.startswith('"'), parse_json(json).cast("string")).otherwise(json)


def _exceeds_double_precision(json: Column) -> Column:
    return ~zeroifnull(json.try_cast("long")).between(
        1 - DOUBLE_EXACT_INT_LIMIT, DOUBLE_EXACT_INT_LIMIT - 1
    )


def _json_type_for(data_type: DataType) -> str:
    return (
        "number"
        if isinstance(data_type, NumericType)
        else "boolean" if data_type == FLAG else "string"
    )


def _fits_type(data_type: DataType, json: Column) -> Column:
    fits = (infer_json_type(json) == _json_type_for(data_type)) & _decode_json_value(
        json
    ).try_cast(data_type).isNotNull()
    return fits & ~_exceeds_double_precision(json) if data_type == REAL else fits


def _infer_column_type(json_types: set[str]) -> DataType:
    """Choose a column type, defaulting to string. Numbers become doubles, as the API writes whole doubles as integers."""
    if json_types == {"boolean"}:
        return FLAG
    if json_types == {"long_integer"}:
        return WHOLE
    if json_types and json_types <= {"number", "long_integer"}:
        return REAL
    return TEXT
