"""Lenient number parsing and safe arithmetic that returns null for undefined results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tallyworks.functions.columns import ColumnOrName, as_column

# ASCII digits with an optional sign, decimal point and exponent. Spark's cast alone would also
# accept "nan", "12d" and hexadecimal literals.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Monetary amounts up to this tolerance are treated as zero and are not used as denominators.
HALF_CENT = 0.005


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark orders NaN above infinity."""
    return F.abs(as_column(value)) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and +/-infinity with null."""
    return when(is_finite(value), as_column(value))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(value), lit(0))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a double, returning null unless the entire string is a finite decimal number."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a long, also accepting ``7.0`` or ``2E3``. Return null for non-integer values."""
    text = as_column(text)
    number = text.try_cast("double")
    integral_value = when(
        (number % 1 == 0) & (F.abs(number) < 2.0**63), number.cast("long")
    )
    return when(
        text.rlike(DECIMAL_PATTERN), coalesce(text.try_cast("long"), integral_value)
    )


def safe_divide(
    numerator: ColumnOrName, divisor: ColumnOrName, threshold: float = 0.0
) -> Column:
    """Return ``numerator / divisor`` if the divisor exceeds ``threshold``, otherwise null."""
    divisor = as_column(divisor)
    return when(divisor > threshold, as_column(numerator) / divisor)


def unit_rate(total: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return ``total / quantity``, or null unless both are finite and the quantity is positive."""
    return when(is_finite(total) & is_finite(quantity), safe_divide(total, quantity))
