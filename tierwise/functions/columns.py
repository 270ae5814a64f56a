"""Helpers for building column expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, from_json, lit


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, which may be nested or empty.

    ``lit`` would build an expression for every element, which is slow for long arrays.
    """
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def index_in(values: Sequence[str], column: str) -> Column:
    """Return the 1-based position of the column's value in ``values``, for use as a sort key."""
    return array_position(array_literal(values, "string"), col(column))
