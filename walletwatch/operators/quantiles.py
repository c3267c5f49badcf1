"""Exact quantiles without a full sort or shuffle.

Spark's `percentile` collects every distinct value in one task. This module instead uses a quantile
sketch with bounded rank error to narrow the search range about a hundredfold per scan. Only the few
values left in that range are then counted exactly.
"""

import math
from bisect import bisect_right
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, when

from walletwatch.functions.literals import array_literal
from walletwatch.session import coalesce_for_aggregation

GRID_STEPS = 500
SKETCH_ACCURACY = 4 * GRID_STEPS
# A narrowed range spans the target grid step, rounding on both sides, and a margin for sketch error.
STEPS_PER_RANGE = 5
MAX_CANDIDATES = 50_000


def exact_quantile(
    df: DataFrame, column: str, quantile: Fraction, max_candidates: int = MAX_CANDIDATES
) -> float | Decimal | None:
    """Return the value at rank `quantile * (n - 1)` among the finite values, linearly interpolated.

    Returns None if there are no finite values. At most `max_candidates` distinct values are collected to the driver.
    """
    values_df = df.select(
        col(column).alias("exact"), col(column).cast("double").alias("value")
    )
    values_df = coalesce_for_aggregation(values_df.filter(F.abs("value") < math.inf))
    num_values, low, high = _bracket_quantile(values_df, quantile, max_candidates)
    if not num_values:
        return None

    candidate = when(col("value") >= low, col("exact"))
    counts = dict(
        values_df.filter(col("value") <= high).groupBy(candidate).count().collect()
    )
    num_below = counts.pop(None, 0)
    candidates = sorted(counts)
    cumulative_counts = list(accumulate(counts[value] for value in candidates))

    target_rank = quantile * (num_values - 1)
    lower, upper = (
        candidates[bisect_right(cumulative_counts, rank - num_below)]
        for rank in (math.floor(target_rank), math.ceil(target_rank))
    )
    weight = target_rank % 1
    return lower + (upper - lower) * weight.numerator / weight.denominator


def _bracket_quantile(
    values_df: DataFrame, quantile: Fraction, max_candidates: int
) -> tuple[int, float, float]:
    """Return the value count and a closed interval that brackets the quantile and has few interior values.

    Values equal to either bound are not interior, so one very frequent value cannot stall the search.
    """
    value = col("value")
    probabilities = array_literal(
        (step / GRID_STEPS for step in range(GRID_STEPS + 1)), "double"
    )
    low, high = -math.inf, math.inf
    while True:
        interior = when((value > low) & (value < high), value)
        num_values, rank_offset, num_interior, grid = values_df.agg(
            count("*"),
            count_if(value <= low),
            count(interior),
            percentile_approx(interior, probabilities, SKETCH_ACCURACY),
        ).first()
        if not num_interior:
            return num_values, low, high
        relative_rank = quantile * (num_values - 1) - rank_offset
        low_step = math.floor(relative_rank) * GRID_STEPS // num_interior - 1
        high_step = (math.ceil(relative_rank) + 1) * GRID_STEPS // num_interior + 2
        if low_step >= 0:
            low = grid[min(low_step, GRID_STEPS)]
        if high_step <= GRID_STEPS:
            high = grid[max(high_step, 0)]
        if num_interior * STEPS_PER_RANGE <= max_candidates * GRID_STEPS:
            return num_values, low, high
