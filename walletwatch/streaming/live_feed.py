"""Streaming tables built from the transaction feed."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from walletwatch.functions.arithmetic import percentage
from walletwatch.functions.clock import truncate_to_hour
from walletwatch.loading.feed import reject_reason, get_rejected_records
from walletwatch.registry import job
from walletwatch.session import run_concurrently
from walletwatch.sources.schemas import FEED, ddl
from walletwatch.sources.store import Store, Table, open_output
from walletwatch.streaming.keyed_table import KeyedTable
from walletwatch.streaming.runtime import (
    AVAILABLE_NOW,
    StreamSource,
    Pace,
    process_micro_batches,
    create_tables_if_not_exist,
)

LATEST_FEED = KeyedTable(
    "latest_feed", ("reference_number",), ddl(FEED), precedence="transaction_index"
)
REJECTED_FEED = KeyedTable(
    "rejected_feed", ("transaction_index",), f"{ddl(FEED)}, reject_reason string"
)
HOURLY_RATES = KeyedTable(
    "hourly_fraud_rate",
    ("window_start", "network"),
    "window_start timestamp_ntz, network string, total_transactions bigint, labelled_transactions bigint, "
    "fraud_cases bigint, fraud_rate double",
)


@job
def stream_feed_upsert(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest version of each feed transaction as duplicates and corrections arrive.

    The row with the highest transaction_index is kept regardless of arrival order, so the stream is stateless.
    """
    store = open_output(spark, output)
    create_tables_if_not_exist(
        store, LATEST_FEED.declaration | REJECTED_FEED.declaration
    )
    process_micro_batches(StreamSource(location, [FEED], pace), store, _upsert_feed)
    return LATEST_FEED.read(store)


def _upsert_feed(store: Store, batch: DataFrame) -> dict[str, Table]:
    valid_records = LATEST_FEED.latest_per_key(batch.filter(reject_reason().isNull()))
    rejected_records = get_rejected_records(batch)
    latest_tables, rejected_tables = run_concurrently(
        store.spark,
        lambda: LATEST_FEED.upsert(store, valid_records),
        lambda: REJECTED_FEED.upsert(store, rejected_records),
    )
    return latest_tables | rejected_tables


def hourly_fraud_rates(feed: DataFrame) -> DataFrame:
    """Compute volume and fraud rate per clock hour and network, deduplicated by transaction_index.

    Duplicates and late rows can arrive at any time, so there is no watermark, and a streaming query keeps
    every index it has seen in state.
    """
    hourly_feed = feed.filter(col("timestamp").isNotNull()).select(
        "transaction_index",
        truncate_to_hour("timestamp").alias("window_start"),
        "network",
        "is_fraud",
    )
    return (
        _drop_adjacent_duplicates(hourly_feed)
        .dropDuplicates(["transaction_index"])
        .groupBy("window_start", "network")
        .agg(
            count("*").alias("total_transactions"),
            count("is_fraud").alias("labelled_transactions"),
            count_if("is_fraud").alias("fraud_cases"),
        )
        .withColumn(
            "fraud_rate", percentage(col("fraud_cases"), col("labelled_transactions"))
        )
    )


def _drop_adjacent_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch before the shuffle.

    This limits skew, since a streaming `dropDuplicates` sends all duplicates of a key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


@job
def stream_hourly_fraud_rate(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly volume and fraud rate per network from the streaming feed."""
    store = open_output(spark, output)
    create_tables_if_not_exist(store, HOURLY_RATES.declaration)
    process_micro_batches(
        StreamSource(location, [FEED], pace, hourly_fraud_rates),
        store,
        HOURLY_RATES.upsert,
    )
    return HOURLY_RATES.read(store)
