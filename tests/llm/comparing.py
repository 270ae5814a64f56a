"""Assertions for comparing a DataFrame with expected rows computed in Python."""

from tests.comparing import to_records
from tests.llm.corpora import CONFLICTING_COLUMNS


def assert_rows(df, expected):
    actual = [tuple(record.values()) for record in to_records(df)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def assert_columns_preserved(table):
    """Assert that input columns whose names conflict with internal columns are unchanged."""
    for name in CONFLICTING_COLUMNS:
        assert set(table[name].to_pylist()) == {name}
