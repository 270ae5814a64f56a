"""Helpers for exact aggregation of cleaned invoice lines and casting amounts to doubles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

from tierwise.schema import LINE_COLUMNS


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def if_purchase(column: str) -> Column:
    """Return the column's value for purchases and null for cancellations."""
    return when(~col("is_cancellation"), col(column))


def if_cancellation(column: str) -> Column:
    """Return the column's value for cancellations and null for purchases."""
    return when(col("is_cancellation"), col(column))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded floating-point quotient, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_amounts_to_double(df: DataFrame) -> DataFrame:
    """Cast computed amounts to doubles for presentation. Prices keep their declared type."""
    return df.withColumns(
        {
            field.name: col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
            and field.name not in LINE_COLUMNS
        }
    )
