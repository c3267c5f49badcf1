"""Full and incremental loads of the feed into the warehouse.

Each load writes its devices, transactions and labels in a single atomic commit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when, xxhash64

from walletwatch.functions.draws import DEFAULT_SEED, KeyedRandom
from walletwatch.loading.feed import (
    FeedInput,
    read_feed,
    reject_reason,
    get_rejected_records,
)
from walletwatch.loading.linking import (
    MissingDimensionError,
    PartyPools,
    active,
    to_labels,
    to_transactions,
    assign_slots,
    new_devices,
    next_key,
    with_random_device,
)
from walletwatch.operators.joins import lookup_join, prefilter
from walletwatch.operators.ranking import NumberedRows, number_rows
from walletwatch.registry import job
from walletwatch.session import materialize, materialize_with_metrics, run_concurrently
from walletwatch.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    DEVICES,
    LABELS,
    TRANSACTIONS,
)
from walletwatch.sources.store import RECEIPT_PREFIX, Store, open_copy, read_table

FEED_QUARANTINE = "feed_quarantine"
# The warehouse derives location from the sender's customer record and does not store phone numbers.
UNSTORED_FEED_COLUMNS = ("province", "urban_rural", "sender_phone", "receiver_phone")


def load_all(
    warehouse: Store,
    batch: FeedInput,
    load_id: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Register new devices, append every feed row with its label, and return the stored rows.

    Loads are idempotent: a `load_id` already committed at this exact location is treated as a retry and skipped.
    The default ID is a digest of the feed's content. To load the same batch twice intentionally, use
    a new output or pass a custom ID.
    """
    feed, get_digest = _read_with_digest(batch)
    receipt_key = f"{RECEIPT_PREFIX}load:{load_id or get_digest()}"
    if receipt_key not in warehouse.marks:
        written = warehouse.write_all(_build_full_load_tables(warehouse, feed, seed))
        receipt = {
            name: {**warehouse.describe(part), "rows_added": part.row_count}
            for name, part in written.items()
        }
        warehouse.commit(append=written, marks={receipt_key: receipt})
    transactions_df, labels_df = (
        warehouse.resolve(warehouse.marks[receipt_key][name]).read(warehouse.spark)
        for name in (TRANSACTIONS, LABELS)
    )
    return transactions_df.drop("created_at").join(labels_df, "transaction_id", "left")


def _read_with_digest(batch: FeedInput) -> tuple[DataFrame, Callable[[], str]]:
    """Return the rows and a callable for their digest. CSV input is parsed and hashed in a single pass."""
    hash_total = F.sum(xxhash64(*batch.rows.columns).cast("decimal(20,0)"))
    digest = concat_ws(":", count("*"), hash_total)
    if not batch.is_csv:
        return batch.rows, lambda: batch.rows.agg(digest).first()[0]
    parsed_df, metrics = materialize_with_metrics(batch.rows, digest=digest)
    return parsed_df, lambda: metrics["digest"]


def _with_transaction_ids(warehouse: Store, feed: DataFrame) -> NumberedRows:
    first_id = next_key(warehouse, TRANSACTIONS, LABELS)
    return number_rows(
        feed.drop(*UNSTORED_FEED_COLUMNS),
        ["transaction_index"],
        "transaction_id",
        first_id,
    )


def _build_full_load_tables(
    warehouse: Store, feed: DataFrame, seed: int
) -> dict[str, DataFrame]:
    first_device_id = next_key(warehouse, DEVICES)
    devices, keyed_df, pools = run_concurrently(
        warehouse.spark,
        lambda: new_devices(warehouse.read(CUSTOMERS), first_device_id, seed),
        lambda: _with_transaction_ids(warehouse, feed).rows,
        lambda: PartyPools(warehouse),
    )
    if not devices.size:
        raise MissingDimensionError(
            "the warehouse has no customer to register devices for"
        )
    rng = KeyedRandom("transaction_id", seed)
    linked_df = pools.link(keyed_df, rng).withColumn(
        "device_id", first_device_id + rng.below("device", devices.size)
    )
    return {
        DEVICES: devices.rows,
        TRANSACTIONS: to_transactions(linked_df),
        LABELS: to_labels(keyed_df),
    }


def load_incremental(
    warehouse: Store, feed: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append the latest valid record for each new reference number, and quarantine invalid rows.

    Returns the action for every transaction_index: 'rejected', 'superseded', 'known' or 'inserted'.
    """
    deduped_df = feed.dropDuplicates(["transaction_index"])
    # Aggregate both sides to one row per reference number before joining to avoid join key skew.
    latest_df = (
        feed.filter(reject_reason().isNull())
        .groupBy("reference_number")
        .agg(F.max("transaction_index").alias("transaction_index"))
    )
    existing_df = (
        prefilter(warehouse.read(TRANSACTIONS), feed, "reference_number")
        .groupBy("reference_number")
        .agg(F.min("transaction_id").alias("stored_id"))
    )
    candidates_df = materialize(
        latest_df.join(existing_df, "reference_number", "left").drop("reference_number")
    )

    new_df = candidates_df.filter(col("stored_id").isNull())
    inserts = _with_transaction_ids(
        warehouse, deduped_df.join(new_df, "transaction_index", "left_semi")
    )
    appends = {FEED_QUARANTINE: _get_new_rejects(warehouse, feed)}
    if inserts.size:
        pools, devices = run_concurrently(
            warehouse.spark,
            lambda: PartyPools(warehouse),
            lambda: assign_slots(warehouse.read(DEVICES), "device_id"),
        )
        rng = KeyedRandom("transaction_id", seed)
        linked_df = with_random_device(pools.link(inserts.rows, rng), devices, rng)
        appends |= {
            TRANSACTIONS: to_transactions(linked_df),
            LABELS: to_labels(inserts.rows),
        }
    warehouse.publish(append=appends)

    known_df = candidates_df.dropna().select(
        "transaction_index", lit("known"), "stored_id"
    )
    status_df = inserts.rows.select(
        "transaction_index", lit("inserted").alias("placed"), "transaction_id"
    ).union(known_df)
    action = when(reject_reason().isNotNull(), "rejected").otherwise(
        coalesce("placed", lit("superseded"))
    )
    return deduped_df.join(status_df, "transaction_index", "left").select(
        "transaction_index",
        "reference_number",
        action.alias("action"),
        "transaction_id",
    )


def _get_new_rejects(warehouse: Store, feed: DataFrame) -> DataFrame:
    rejected_df = get_rejected_records(feed)
    return (
        rejected_df.subtract(warehouse.read(FEED_QUARANTINE))
        if FEED_QUARANTINE in warehouse.tables
        else rejected_df
    )


@job
def load_warehouse(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    feed: str | None = None,
    feed_format: str = "parquet",
    load_id: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a full load: register devices, assign surrogate and foreign keys, and append transactions and labels."""
    return load_all(
        open_copy(spark, location, output),
        read_feed(spark, location, feed, feed_format),
        load_id,
        seed,
    )


@job
def incremental_load(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    feed: str | None = None,
    feed_format: str = "parquet",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load only the feed transactions not yet in the warehouse, so reruns are idempotent."""
    feed_df, is_csv = read_feed(spark, location, feed, feed_format)
    return load_incremental(
        open_copy(spark, location, output),
        materialize(feed_df) if is_csv else feed_df,
        seed,
    )


@job
def device_fanout(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Register one or two new devices for every customer, and return them."""
    warehouse = open_copy(spark, location, output)
    devices = new_devices(warehouse.read(CUSTOMERS), next_key(warehouse, DEVICES), seed)
    return warehouse.publish(append={DEVICES: devices.rows})[DEVICES].read(spark)


@job
def active_accounts(spark: SparkSession, location: str) -> DataFrame:
    """List the active accounts eligible for linking, with each network's pool size."""
    active_df = active(read_table(spark, location, ACCOUNTS))
    pools_df = materialize(
        active_df.groupBy("network").agg(count("*").alias("pool_size"))
    )
    return lookup_join(
        active_df, pools_df, "network", "left", spread_by="account_id"
    ).select(*active_df.columns, "pool_size")
