"""Running sums and maxima over groups of any size.

A window processes each group in a single task. This module samples range boundaries from the sort order
and splits any group that contains a boundary into slices. Each slice runs its own window, and is then
combined with the totals of the preceding slices from a table with at most two rows per boundary.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    greatest,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from walletwatch.functions.arithmetic import indicator
from walletwatch.functions.literals import array_from_json
from walletwatch.session import shuffle_partitions

BOUNDARIES_PER_PARTITION = 8
MAX_BOUNDARIES = 16_384
MIN_SLICE_ROWS = 200
SAMPLES_PER_BOUNDARY = 8

Aggregates = Mapping[str, tuple[Callable[[str], Column], str]]


def with_running_aggregates(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    include_current: bool = True,
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregates, partitioned by `within` and sorted ascending by `order`.

    `sums` and `maxima` map output column names to source columns. With no values, a sum is 0 and a
    maximum is null. Rows that tie on `order` are processed in arbitrary order and stay in the same slice.

    `df` is shuffled once but scanned up to four times, so materialize it if it is expensive to compute.
    Passing `row_count`, even as an estimate, saves one scan.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, source) for name, source in sums.items()}
    aggregates |= {name: (F.max, source) for name, source in maxima.items()}

    group_key = struct(lit(0).alias("_all"), *within)
    sort_key = struct(*within, *order)
    group_hash = xxhash64(lit(0), *within)
    boundaries = _sample_boundaries(
        df, sort_key, group_hash, df.count() if row_count is None else row_count
    )
    in_split_group = group_hash.isin({boundary.group_hash for boundary in boundaries})
    sliced_df = _with_slice(
        df, when(in_split_group, sort_key), [boundary.key for boundary in boundaries]
    )
    prefix_totals = _slice_prefix_totals(
        sliced_df.filter(in_split_group), group_key, aggregates
    )

    frame_end = Window.currentRow if include_current else -1
    running_window = (
        Window.partitionBy(*within, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    combined = {
        name: zeroifnull(name) + zeroifnull(col("_carry")[name]) for name in sums
    }
    combined |= {name: greatest(name, col("_carry")[name]) for name in maxima}
    return (
        sliced_df.select("*", *_window_aggregates(running_window, aggregates))
        .join(
            broadcast(prefix_totals),
            (col("_slice") == col("_carry_slice")) & (group_key == col("_group")),
            "left",
        )
        .withColumns(combined)
        .drop("_slice", *prefix_totals.columns)
    )


def _window_aggregates(window: WindowSpec, aggregates: Aggregates) -> list[Column]:
    return [
        agg_func(source).over(window).alias(name)
        for name, (agg_func, source) in aggregates.items()
    ]


def _sample_boundaries(
    df: DataFrame, sort_key: Column, group_hash: Column, row_count: int
) -> list[Row]:
    """Sample evenly spaced sort keys and return them in order as JSON, each with its group hash."""
    num_boundaries = min(
        MAX_BOUNDARIES,
        BOUNDARIES_PER_PARTITION * shuffle_partitions(df.sparkSession),
        1 + row_count // MIN_SLICE_ROWS,
    )
    sample_size = SAMPLES_PER_BOUNDARY * num_boundaries
    keys_df = df.select(sort_key.alias("_key"), group_hash.alias("group_hash"))
    sample = (
        keys_df.sample(fraction=sample_size / max(sample_size, row_count), seed=0)
        .orderBy("_key")
        .limit(2 * sample_size)
    )
    key_json = to_json("_key", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return sample.select(key_json.alias("key"), "group_hash").collect()[
        ::SAMPLES_PER_BOUNDARY
    ]


def _with_slice(
    df: DataFrame, sort_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add `_slice`, the number of boundaries at or before `sort_key`, using a binary search with one step per bit."""
    ((_, key_type),) = df.select(sort_key).dtypes
    sliced_df = df.withColumns({"_key": sort_key.cast(key_type), "_slice": lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = array_from_json(boundaries[2**bit - 1 :: 2 ** (bit + 1)], key_type)
        in_upper_half = indicator(get(midpoints, "_slice") <= col("_key"))
        sliced_df = sliced_df.withColumn("_slice", 2 * col("_slice") + in_upper_half)
    return sliced_df.drop("_key")


def _slice_prefix_totals(
    sliced_df: DataFrame, group_key: Column, aggregates: Aggregates
) -> DataFrame:
    slice_totals = sliced_df.groupBy(
        group_key.alias("_group"), col("_slice").alias("_carry_slice")
    ).agg(
        *(
            agg_func(source).alias(name)
            for name, (agg_func, source) in aggregates.items()
        )
    )
    prefix_window = (
        Window.partitionBy("_group")
        .orderBy("_carry_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = {name: (agg_func, name) for name, (agg_func, _) in aggregates.items()}
    return slice_totals.select(
        "_group",
        "_carry_slice",
        struct(*_window_aggregates(prefix_window, prefix_aggs)).alias("_carry"),
    )
