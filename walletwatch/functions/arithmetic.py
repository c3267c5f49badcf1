"""Null-safe flags, exact money arithmetic and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
PERCENTAGE_TYPE = "decimal(5,2)"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a floating-point column with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    return when(F.abs(col_name) < float("inf"), col(col_name))


def holds(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return coalesce(condition, lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 if `condition` is true, or 0 if it is false or null."""
    return holds(condition).cast("int")


def total_count(counts: Column | str) -> Column:
    """Sum `counts`, returning 0 if there are no non-null values."""
    return coalesce(F.sum(counts), lit(0))


def total_money(amounts: Column | str) -> Column:
    """Sum `amounts` exactly, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amounts), lit(0)).cast(MONEY_TOTAL_TYPE)


def mean_money(amounts: Column | str) -> Column:
    """Average `amounts` to two decimal places, returning null if there are no non-null values."""
    return rounded_ratio(F.sum(amounts), F.count(amounts)).cast(MONEY_TYPE)


def rounded_ratio(numerator: Column, count: Column) -> Column:
    """Return `numerator / count` rounded half away from zero to two decimal places, or null if `count` is 0.

    Uses exact integer division to avoid double rounding: decimal division already rounds its result,
    and rounding it again can be off by one in the last digit.
    """
    dividend = numerator.cast(MONEY_TOTAL_TYPE)
    hundredths = call_function(
        "div", F.abs(dividend) * 200 + count, nullif(count * 2, lit(0))
    )
    return (
        when(dividend < 0, -hundredths).otherwise(hundredths).cast("decimal(20,0)")
        / 100
    )


def percentage(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is 0."""
    return try_divide(part * 100.0, whole)


def rounded_percentage(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole` to two decimal places, or null if `whole` is 0."""
    return rounded_ratio(part * 100, whole).cast(PERCENTAGE_TYPE)
