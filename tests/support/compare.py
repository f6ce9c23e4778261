"""Run SQL definitions in DuckDB and compare results."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa

from staymart.sql_definitions import build_sql_definition
from tests.support.source import TABLE_NAMES


@cache
def defined_table(name, folder):
    """Run a SQL definition against an extract folder and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table in TABLE_NAMES:
            path = Path(folder, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(build_sql_definition(name)).to_arrow_table()


def query_definition_rows(name, folder):
    return defined_table(name, folder).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts contain the same rows in any order. Floats are compared with a tolerance."""

    def sort_key(row):
        exact_fields = [
            (name, value)
            for name, value in sorted(row.items())
            if not isinstance(value, float | None)
        ]
        return repr(exact_fields)

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row.keys() == expected_row.keys()
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def assert_matches_definition(df, name, folder):
    """Assert that ``df`` matches the SQL definition's rows and types. Extra columns must be surrogate keys."""
    expected, actual = defined_table(name, folder), df.toArrow()
    assert all(
        column.endswith("_key")
        for column in set(actual.column_names) - set(expected.column_names)
    )
    actual = actual.select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not pa.types.is_floating(field.type)
    ]
    for row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        assert all(
            _values_match(row[column], expected_row[column]) for column in row
        ), f"{row} != {expected_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
