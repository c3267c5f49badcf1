"""Ordinal encoding of categorical columns, with separate fit and transform steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from walletwatch.operators.joins import lookup_join


def fit_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the code and row count per column and non-null category. Codes start at 0, in code point order."""
    code = row_number().over(Window.partitionBy("column_name").orderBy("category")) - 1
    return (
        df.unpivot([], list(columns), "column_name", "category")
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("row_count"))
        .select("column_name", "category", code.alias("code"), "row_count")
    )


def apply_codes(
    df: DataFrame, codes: DataFrame, columns: Sequence[str], spread_by: str
) -> DataFrame:
    """Add `<column>_encoded` for each column. Null and unseen categories are encoded as null.

    `codes` should be materialized, so that its size is known and it is not recomputed.
    """
    encoded = df
    for column in columns:
        column_codes = codes.filter(col("column_name") == column).select(
            col("category").alias(column), col("code").alias(f"{column}_encoded")
        )
        encoded = lookup_join(
            encoded, column_codes, column, "left", spread_by=spread_by, keys_like=df
        )
    return encoded
