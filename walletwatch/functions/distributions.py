"""Tail probabilities of the t, chi-square and F distributions.

Computed with the incomplete beta and gamma functions from Apache Commons Math, which ships with Spark.
The result is null if any argument is null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    sequence,
    try_divide,
    try_reflect,
    when,
)

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"
_BISECTION_STEPS = 60


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = (arg.cast("double") for arg in args)
    return try_reflect(
        lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method), *double_args
    ).cast("double")


def f_upper_tail(statistic: Column, df1: Column, df2: Column) -> Column:
    """Return the upper-tail p-value of an F statistic with `df1` and `df2` degrees of freedom."""
    return _call_special_function(
        "Beta",
        "regularizedBeta",
        try_divide(df2, df2 + df1 * statistic),
        df2 / 2,
        df1 / 2,
    )


def t_two_sided(statistic: Column, df: Column) -> Column:
    """Return the two-sided p-value of a t statistic with `df` degrees of freedom."""
    return f_upper_tail(statistic * statistic, lit(1.0), df)


def chi_square_upper_tail(statistic: Column, df: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with `df` degrees of freedom."""
    return _call_special_function("Gamma", "regularizedGammaQ", df / 2, statistic / 2)


def t_critical(df: Column, alpha: float) -> Column:
    """Return the positive two-sided critical t value at significance level `alpha`. Requires `df` >= 1."""
    upper_bound = 1 / math.tan(math.pi * alpha / 2)

    def bisect(low: Column, step: Column) -> Column:
        midpoint = low + upper_bound / F.pow(lit(2.0), step)
        return when(t_two_sided(midpoint, df) > alpha, midpoint).otherwise(low)

    return when(
        df.isNotNull(),
        aggregate(sequence(lit(1), lit(_BISECTION_STEPS)), lit(0.0), bisect),
    )
