"""Read, validate, summarise and export the transaction feed."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from walletwatch.functions.arithmetic import rounded_percentage
from walletwatch.functions.literals import create_literal_df
from walletwatch.operators.ranking import position
from walletwatch.registry import job
from walletwatch.sources.csv_files import read_csv, write_csv
from walletwatch.sources.schemas import FEED, ddl
from walletwatch.sources.store import Store, open_output, read_table

logger = logging.getLogger(__name__)

EXPORT = "feed_export"


class FeedInput(NamedTuple):
    """An input feed's rows, and whether reading them requires CSV parsing."""

    rows: DataFrame
    is_csv: bool = False


def read_feed(
    spark: SparkSession,
    location: str,
    feed_path: str | None = None,
    feed_format: str = "parquet",
) -> FeedInput:
    """Read the feed from `feed_path`, defaulting to the feed table at `location`.

    `feed_path` points to 'parquet' files, 'csv' files with a header, or the output of an export or ingest job,
    in which case the latest version is read.
    """
    store = Store(spark, feed_path or location)
    if feed_path and not store.version:
        if feed_format == "csv":
            return FeedInput(read_csv(spark, feed_path, FEED), is_csv=True)
        return FeedInput(spark.read.load(feed_path, feed_format, ddl(FEED)))
    if EXPORT in store.attachments and (
        feed_format == "csv" or FEED not in store.tables
    ):
        return FeedInput(
            read_csv(spark, store.attachments[EXPORT], FEED, multi_line=True),
            is_csv=True,
        )
    return FeedInput(store.read(FEED))


def has_reference() -> Column:
    """Return whether a row has a non-empty `reference_number`, its business key."""
    return col("reference_number").isNotNull() & (col("reference_number") != "")


def reject_reason() -> Column:
    """Return the name of the first missing field required for a keyed load, or null for a valid row."""
    return (
        when(~has_reference(), "reference_number")
        .when(col("amount").isNull(), "amount")
        .when(col("timestamp").isNull(), "timestamp")
    )


def get_rejected_records(feed_df: DataFrame) -> DataFrame:
    """Return the distinct records that a keyed load rejects, with their `reject_reason`."""
    return (
        feed_df.withColumn("reject_reason", reject_reason())
        .dropna(subset="reject_reason")
        .distinct()
    )


def latest_record_struct(*columns: str) -> Column:
    """Aggregate each group to a struct of `columns` from its latest record (highest `transaction_index`)."""
    return max_by(struct(*columns), "transaction_index")


def summarise_feed(feed_df: DataFrame) -> DataFrame:
    """Return counts and percentages of all rows for the 'total', 'fraud', 'fraud_type' and 'network' sections."""
    is_fraud = col("is_fraud")
    categories = {
        "total": lit("all"),
        "fraud": when(is_fraud, "all"),
        "fraud_type": when(is_fraud, col("fraud_type")),
        "network": col("network"),
    }
    default_rows_df = create_literal_df(
        feed_df.sparkSession,
        [("total", "all", 0), ("fraud", "all", 0)],
        {"section": "string", "category": "string", "count": "bigint"},
    )
    total_rows = F.max("row_count").over(Window.partitionBy())
    return (
        feed_df.groupBy("is_fraud", "fraud_type", "network")
        .count()
        .unpivot(
            "count",
            [category.alias(section) for section, category in categories.items()],
            "section",
            "category",
        )
        .dropna()
        .unionByName(default_rows_df)
        .groupBy("section", "category")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("share_pct", rounded_percentage(col("row_count"), total_rows))
        .withColumn("position", position("row_count", ["category"], within=["section"]))
    )


@job
def feed_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarise the feed before loading: row count, fraud rate, fraud types and networks."""
    return summarise_feed(read_table(spark, location, FEED))


@job
def export_feed_csv(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export the feed as CSV files with a header, and return the rows read back from them.

    The files are written to a new directory under `output`, which replaces the previous export on commit.
    Loads that use `output` as their feed read only the current export.
    """
    output_store = open_output(spark, output)
    export_dir = output_store.fresh_folder(EXPORT)
    write_csv(read_table(spark, location, FEED), export_dir)
    output_store.commit(attach={EXPORT: export_dir})
    logger.info("the current export is %s", export_dir)
    return read_csv(spark, export_dir, FEED, multi_line=True)
