"""Consecutive row numbers for whole tables, and ranks for report rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from walletwatch.functions.literals import array_literal
from walletwatch.session import materialize


class NumberedRows(NamedTuple):
    """A DataFrame with a row number column, and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, first: int = 1
) -> NumberedRows:
    """Add consecutive row numbers as `output_col`, sorted by `order` and starting at `first`.

    An unpartitioned window runs in a single task. To avoid that, the table is range-partitioned and sorted,
    and each partition numbers its own rows, offset by the row count of the preceding partitions. The sorted
    rows are materialized, so every later read sees the same numbers.
    """
    sorted_df = (
        # Break ties by input partition so that a heavily repeated sort key can span several range partitions.
        df.withColumn("_part", spark_partition_id())
        .repartitionByRange(*order, "_part")
        .sortWithinPartitions(*order)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    materialized_df = materialize(sorted_df)
    partition_stats = sorted(
        materialized_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    row_count = 0
    for partition_id, min_serial, partition_size in partition_stats:
        offsets[partition_id] = first + row_count - min_serial
        row_count += partition_size
    row_number = col("_serial") + get(array_literal(offsets, "bigint"), "_part")
    return NumberedRows(
        materialized_df.withColumn(output_col, row_number).drop("_part", "_serial"),
        row_count,
    )


def position(
    measure: str,
    tiebreakers: Sequence[str],
    within: Sequence[str] = (),
    descending: bool = True,
) -> Column:
    """Return a report row's 1-based rank by `measure`, breaking ties by `tiebreakers` (ascending, nulls last).

    Intended for aggregates with one row per category. Use `number_rows` for anything larger.
    """
    order = [
        desc(measure) if descending else asc(measure),
        *map(asc_nulls_last, tiebreakers),
    ]
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order))
