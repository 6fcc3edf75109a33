"""Helpers for comparing Spark results with DuckDB query results."""

import math

import duckdb

from matchlytics.sources.landing import FEEDS
from matchlytics.sources.store import TABLES


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (*TABLES, *FEEDS):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(df, expected):
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert_same_rows(table_to_tuples(actual), table_to_tuples(expected))


def table_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def _get_column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [round(value, 6) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
