"""Numeric string parsers and arithmetic helpers that handle division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    lit,
    nullif,
    regexp_substr,
    rint,
    try_divide,
    when,
)

# A plain cast also accepts tabs, 'NaN' and suffixes such as '1d', so validate the format first.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_IDENTIFIER_PATTERN = r"\A[0-9]{1,18}\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer with optional sign and surrounding spaces; return null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_identifier(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint; return null for any other input."""
    return when(text.rlike(_IDENTIFIER_PATTERN), text.try_cast("bigint"))


def parse_finite(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation; return null if invalid.

    Surrounding spaces are allowed.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def first_number(text: Column) -> Column:
    """Extract the first sequence of ASCII digits as an int; return null if missing or out of range."""
    return regexp_substr(text, lit("[0-9]+")).try_cast("int")


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient truncated toward zero, or null for a zero divisor."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def truncated_mean(column: Column | str) -> Column:
    """Aggregate an integer column to its mean, truncated toward zero; return null if it has no values."""
    return truncated_quotient(F.sum(column), count(column))


def rounded_quotient(dividend: Column, divisor: Column, digits: int) -> Column:
    """Divide two integers, rounding half away from zero; return null for a zero divisor.

    Uses decimal arithmetic because doubles cannot distinguish exact ties from nearby values.
    """
    return F.round(try_divide(dividend.cast("decimal(22,0)"), divisor), digits)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part, total) * 100


def round_half_even(number: Column, digits: int) -> Column:
    """Round half to even by scaling and unscaling in double precision, matching NumPy.

    This differs from ``bround``, which rounds the number's decimal representation.
    """
    scale = 10.0**digits
    return rint(number * scale) / scale


def zero_if_tiny(number: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with zero to remove floating-point noise."""
    return when(F.abs(number) <= tolerance, 0.0).otherwise(number)
