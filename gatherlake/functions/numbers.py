"""Null-safe flags, guarded metrics and exact decimal arithmetic. Ties round away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def coalesce_false(predicate: Column) -> Column:
    """Replace null with false."""
    return F.coalesce(predicate, F.lit(False))


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def if_positive(guard: Column, value: Column) -> Column:
    """Return ``value`` if ``guard`` is positive, or 0 if it is zero, negative or null."""
    return F.when(guard > 0, value).otherwise(0)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, returning a decimal rounded to six places."""
    return F.round(
        dividend.cast(_INTEGER_DECIMAL_TYPE) / divisor.cast(_INTEGER_DECIMAL_TYPE), 6
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is not positive.

    The six-place ratio is scaled and rounded again to two places, so 12 of 107 is 11.22.
    """
    return if_positive(total, F.round(ratio(part, total) * 100, 2))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Round ``dividend / divisor`` once, to the nearest integer. The divisor must be positive."""
    twice_remainder = dividend % divisor * 2
    return F.call_function("div", dividend, divisor) + F.call_function(
        "div", twice_remainder, divisor
    )


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))
