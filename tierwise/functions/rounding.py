"""Half-even (banker's) rounding for reports, always applied to the exact value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, try_divide, try_mod, when
from pyspark.sql.types import DecimalType

from tierwise.schema import MONEY

# A scale of 9 is high enough to preserve the value and low enough to drop floating-point error.
_ROUNDING_DECIMAL_TYPE = DecimalType(38, 9)


def round_to_double(value: Column, scale: int) -> Column:
    """Round a decimal or floating-point value and return it as a double.

    Floating-point error is removed first, so 0.12500000000000003 is treated as exactly 0.125.
    """
    rounded = bround(value.try_cast(_ROUNDING_DECIMAL_TYPE), scale)
    return coalesce(rounded.cast("double"), value.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the rounded quotient of two counts or amounts, or null if the denominator is zero.

    Decimal division already rounds its result, so this computes from the remainder instead to
    avoid double-rounding errors.
    """
    dividend = numerator.cast(MONEY)
    divisor = denominator.cast(MONEY)
    shifted = F.abs(dividend) * (2 * 10**scale) + F.abs(divisor)
    modulus = F.abs(divisor) * 2
    remainder = try_mod(shifted, modulus)
    half_up = try_divide(shifted - remainder, modulus)
    half_even = half_up - when(remainder == 0, half_up % 2).otherwise(0)
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return (half_even * sign / 10**scale).cast("double")


def percentage(part: Column, total: Column, scale: int) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is zero."""
    return rounded_ratio(part.cast(MONEY) * 100, total, scale)
