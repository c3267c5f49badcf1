"""Updates and deletes on warehouse tables, each published as one new version."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from walletwatch.functions.arithmetic import holds
from walletwatch.functions.clock import moment, add_seconds
from walletwatch.functions.draws import DEFAULT_SEED, KeyedRandom
from walletwatch.loading.feed import has_reference, latest_record_struct
from walletwatch.loading.linking import FEED_LABEL_SOURCE
from walletwatch.operators.joins import lookup_join
from walletwatch.registry import job
from walletwatch.session import materialize
from walletwatch.sources.schemas import FEED, LABELS, TRANSACTIONS
from walletwatch.sources.store import open_copy, read_table

logger = logging.getLogger(__name__)

BACKFILL_START = "2024-01-01 00:00:00"
BACKFILL_SPAN_SECONDS = 365 * 24 * 3_600
MERGE_ACTIONS = ("inserted", "updated", "kept")
# Transactions that match on these columns are duplicates.
DEDUP_COLUMNS = ("reference_number", "amount", "currency", "transaction_timestamp")


@job
def backfill_created_at(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    start: str = BACKFILL_START,
    span_seconds: int = BACKFILL_SPAN_SECONDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set every transaction's created_at to a random timestamp within a time range, and return the table.

    The random offset is determined by the transaction ID and the seed, so reruns are idempotent.
    """
    warehouse = open_copy(spark, location, output)
    offset = KeyedRandom("transaction_id", seed).between("created_at", 0, span_seconds)
    updated_df = warehouse.read(TRANSACTIONS).withColumn(
        "created_at", add_seconds(moment(start), offset)
    )
    warehouse.publish(replace={TRANSACTIONS: updated_df})
    return warehouse.read(TRANSACTIONS)


def upsert_labels(
    labels_df: DataFrame, transactions_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Upsert each reference number's latest feed label for all its transactions, adding an `action` column."""
    latest_labels_df = (
        feed_df.filter(has_reference() & col("is_fraud").isNotNull())
        .groupBy("reference_number")
        .agg(latest_record_struct("is_fraud", "fraud_type").alias("verdict"))
    )
    updates_df = lookup_join(
        transactions_df,
        latest_labels_df,
        "reference_number",
        spread_by="transaction_id",
    )
    new_label = col("verdict")
    is_unchanged = new_label.isNull() | (new_label == struct("is_fraud", "fraud_type"))
    return labels_df.join(
        updates_df.select("transaction_id", "verdict"), "transaction_id", "full"
    ).select(
        "transaction_id",
        when(is_unchanged, col("is_fraud"))
        .otherwise(new_label["is_fraud"])
        .alias("is_fraud"),
        when(is_unchanged, col("fraud_type"))
        .otherwise(new_label["fraud_type"])
        .alias("fraud_type"),
        when(is_unchanged, col("source")).otherwise(FEED_LABEL_SOURCE).alias("source"),
        when(is_unchanged, "kept")
        .when(col("is_fraud").isNull(), "inserted")
        .otherwise("updated")
        .alias("action"),
    )


@job
def label_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's latest labels: insert missing labels and update changed ones."""
    warehouse = open_copy(spark, location, output)
    merged_df = upsert_labels(
        warehouse.read(LABELS),
        warehouse.read(TRANSACTIONS),
        read_table(spark, location, FEED),
    )
    metrics = Observation()
    observed_df = merged_df.observe(
        metrics,
        *(count_if(col("action") == action).alias(action) for action in MERGE_ACTIONS),
    )
    labels_table = warehouse.write(LABELS, observed_df)
    warehouse.commit(
        replace={LABELS: labels_table}, marks={"last_label_merge": metrics.get}
    )
    logger.info(
        "labels: %(inserted)d inserted, %(updated)d updated, %(kept)d kept", metrics.get
    )
    return labels_table.read(spark)


def find_duplicate_transactions(
    transactions_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return the duplicates to remove, each with its group's lowest ID as kept_transaction_id.

    If the kept transaction has no label, it inherits one from the first labelled duplicate, flagged by `label_moved`.
    """
    # Wrapping the key in a struct makes the comparison null-safe.
    dedup_key = struct(*DEDUP_COLUMNS).alias("identity")
    keyed_df = transactions_df.filter(has_reference()).select(
        "transaction_id", dedup_key
    )
    duplicate_groups_df = materialize(
        keyed_df.groupBy("identity")
        .agg(
            F.min("transaction_id").alias("kept_transaction_id"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    group_members_df = materialize(
        lookup_join(
            keyed_df, duplicate_groups_df, "identity", spread_by="transaction_id"
        ).select("transaction_id", "kept_transaction_id", "identity.reference_number")
    )
    label_sources_df = (
        group_members_df.join(labels_df, "transaction_id")
        .groupBy("kept_transaction_id")
        .agg(F.min("transaction_id").alias("first_labelled"))
    )
    duplicates_df = group_members_df.filter(
        col("transaction_id") != col("kept_transaction_id")
    )
    return lookup_join(
        duplicates_df,
        label_sources_df,
        "kept_transaction_id",
        "left",
        spread_by="transaction_id",
    ).select(
        *group_members_df.columns,
        holds(col("transaction_id") == col("first_labelled")).alias("label_moved"),
    )


@job
def remove_reloaded_transactions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Delete duplicates created by repeated loads, keeping labels consistent, and return the duplicates."""
    warehouse = open_copy(spark, location, output)
    transactions_df = warehouse.read(TRANSACTIONS)
    labels_df = warehouse.read(LABELS)
    duplicates_df = materialize(find_duplicate_transactions(transactions_df, labels_df))
    deduped_labels_df = (
        labels_df.join(duplicates_df, "transaction_id", "left")
        .filter(col("label_moved").isNull() | col("label_moved"))
        .withColumn("transaction_id", coalesce("kept_transaction_id", "transaction_id"))
        .select(*labels_df.columns)
    )
    deduped_transactions_df = transactions_df.join(
        duplicates_df, "transaction_id", "left_anti"
    )
    warehouse.publish(
        replace={TRANSACTIONS: deduped_transactions_df, LABELS: deduped_labels_df}
    )
    return duplicates_df
