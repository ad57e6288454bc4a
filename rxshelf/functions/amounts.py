"""Exact arithmetic on quantities, so that results don't depend on partitioning."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxshelf.functions import ColumnOrName, as_column

_WIDE_INTEGER = DecimalType(30, 0)


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def sum_if(condition: Column, amount: ColumnOrName) -> Column:
    """Sum the amount over rows matching the condition, returning 0 if there are none."""
    return zero_if_null(F.sum(F.when(condition, as_column(amount))))


def quotient(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, discarding the remainder."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName, places: int) -> Column:
    """Divide two non-negative integers, rounding half up to `places` decimal places.

    Dividing as doubles first would put 41/40 just under 1.025 and could round it down.
    """
    scale = 10**places
    dividend = as_column(dividend).cast(_WIDE_INTEGER)
    divisor = as_column(divisor)
    return quotient(dividend * (2 * scale) + divisor, divisor * 2) / scale


def exceeds(amount: ColumnOrName, factor: float, base: ColumnOrName) -> Column:
    """Check whether `amount > factor * base`, using exact arithmetic on integers or decimals."""
    ratio = Fraction(factor).limit_denominator(10_000)
    return as_column(amount) * ratio.denominator > as_column(base) * ratio.numerator


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(as_column(value).cast("double")) < float("inf")
