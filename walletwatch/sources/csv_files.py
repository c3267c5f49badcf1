"""Write CSV files with headers losslessly, and read them by column name or as numbered lines."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    zeroifnull,
)

from walletwatch.operators.joins import lookup_join
from walletwatch.session import materialize
from walletwatch.sources import schemas

logger = logging.getLogger(__name__)

# Escape embedded quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files with headers. Nulls and empty strings are written identically."""
    string_cols = (
        nullif(col(name).cast("string"), lit("")).alias(name) for name in df.columns
    )
    df.select(*string_cols).write.options(**_CSV_OPTIONS).csv(path, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files that share a header into the declared schema of `table`.

    Columns are matched by name, ignoring order and case. Unknown columns are dropped and missing ones
    are filled with nulls. A malformed value or mismatched header fails the read.

    Files with multiline values are not splittable. If `multi_line` is set, all files are read in multiline
    mode; otherwise a quick scan for unbalanced quotes limits that mode to the files that need it.
    """
    column_types = schemas.COLUMNS[table]
    file_path = col("_metadata.file_path")
    header = [
        name.lower() for name in spark.read.options(**_CSV_OPTIONS).csv(path).columns
    ]
    logger.info("columns found in %s: %s", path, header)
    schema_ddl = ", ".join(
        f"`{name}` {column_types.get(name, 'string')}" for name in header
    )

    def read_files(use_multiline: bool) -> DataFrame:
        reader = spark.read.options(**_CSV_OPTIONS)
        return reader.csv(
            path,
            schema=schema_ddl,
            enforceSchema=False,
            mode="FAILFAST",
            multiLine=use_multiline,
        )

    df = read_files(use_multiline=multi_line)
    if not multi_line:
        unbalanced_df = spark.read.text(path).filter(
            regexp_count("value", lit('"')) % 2 == 1
        )
        if multiline_files := [
            name for (name,) in unbalanced_df.select(file_path).distinct().collect()
        ]:
            df = df.filter(~file_path.isin(multiline_files)).union(
                read_files(use_multiline=True).filter(file_path.isin(multiline_files))
            )
    return df.select(
        *(
            name if name in header else lit(None).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `file_name`, `line_no` (1-based) and `line` columns. Large files are read in parallel."""
    lines_df = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets_df = materialize(
        lines_df.groupBy("file_name", "block")
        .agg(F.min("serial").alias("first"), count("*").alias("lines"))
        .select(
            "file_name",
            "block",
            (
                zeroifnull(F.sum("lines").over(preceding_window)) + 1 - col("first")
            ).alias("shift"),
        )
    )
    return lookup_join(
        lines_df, block_offsets_df, ["file_name", "block"], spread_by="serial"
    ).select("file_name", (col("serial") + col("shift")).alias("line_no"), "line")
