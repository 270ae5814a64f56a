"""Helpers for comparing tables regardless of row order, counting duplicate rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def to_records(table):
    """Return the rows of a DataFrame or Arrow table as dictionaries."""
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def rows(table):
    """Return the rows as tuples, sorted deterministically by value."""
    return sorted(
        (tuple(record.values()) for record in to_records(table)), key=_sort_key
    )


def index_by_key(table, key):
    return {record[key]: record for record in to_records(table)}


def get_single_record(table):
    (record,) = to_records(table)
    return record


def assert_same_rows(actual, expected):
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-11)
    return type(ours) is type(theirs) and ours == theirs


def _sort_key(row):
    exact_key = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return (
        repr(exact_key),
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(row),
    )
