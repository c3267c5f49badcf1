"""Warehouse joins shared by reports, models and investigations.

Accounts, customers and locations are joined into one dimension first, so transactions need a single
lookup join and are shuffled by sender at most once. When many jobs read the same version of a
warehouse, `prejoin_warehouse` materializes that join so that they do not have to recompute it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from walletwatch.functions.clock import extract_time_parts
from walletwatch.operators.joins import (
    broadcast_if_small,
    input_bytes,
    lookup_join,
    hint_merge_if_large,
)
from walletwatch.registry import job
from walletwatch.sources.schemas import (
    ACCOUNTS,
    COLUMNS,
    CUSTOMERS,
    DEVICES,
    LABELS,
    LOCATIONS,
    TRANSACTIONS,
)
from walletwatch.sources.store import Store, open_copy

PREJOINED = "prejoined_transactions"
_PREJOINED_TABLES = (TRANSACTIONS, LABELS, ACCOUNTS, CUSTOMERS, LOCATIONS)
_TABLE_BY_KEY = {
    "sender_account_id": ACCOUNTS,
    "receiver_account_id": ACCOUNTS,
    "device_id": DEVICES,
}


def senders(warehouse: Store) -> DataFrame:
    """Return each sender_account_id with its network, customer and home location, dropping unmatched accounts."""
    customers = lookup_join(
        warehouse.read(CUSTOMERS),
        warehouse.read(LOCATIONS),
        "location_id",
        spread_by="customer_id",
    )
    accounts = warehouse.read(ACCOUNTS).select(
        col("account_id").alias("sender_account_id"), "customer_id", "network"
    )
    return lookup_join(
        accounts,
        customers,
        "customer_id",
        spread_by="sender_account_id",
        rows_of=warehouse.read(CUSTOMERS),
    )


def device_flags(warehouse: Store) -> DataFrame:
    """Return each device_id with `device_flagged`."""
    return warehouse.read(DEVICES).select(
        "device_id", col("is_flagged").alias("device_flagged")
    )


def enrich(
    df: DataFrame,
    warehouse: Store,
    dimension: DataFrame,
    join_key: str,
    how: str = "inner",
) -> DataFrame:
    """Join transactions to an account or device dimension, estimating size and skew from the warehouse tables."""
    transactions = warehouse.read(TRANSACTIONS)
    base_table = warehouse.read(_TABLE_BY_KEY[join_key])
    return lookup_join(
        df,
        dimension,
        join_key,
        how,
        spread_by="transaction_id",
        keys_like=transactions,
        rows_of=base_table,
    )


def with_sender(df: DataFrame, warehouse: Store, how: str = "inner") -> DataFrame:
    """Add the sender's network, customer and home location columns."""
    return enrich(df, warehouse, senders(warehouse), "sender_account_id", how)


def with_device_flag(df: DataFrame, warehouse: Store) -> DataFrame:
    """Add `device_flagged`, which is null when the device is null or unknown."""
    return enrich(df, warehouse, device_flags(warehouse), "device_id", "left")


def join_labels(warehouse: Store, how: str = "inner") -> DataFrame:
    """Join the stored transactions to their labels. The two tables have similar row counts."""
    return warehouse.read(TRANSACTIONS).join(
        hint_merge_if_large(warehouse.read(LABELS)), "transaction_id", how
    )


def labelled_transactions(warehouse: Store) -> DataFrame:
    """Return the labelled transactions with their label columns."""
    if _is_prejoined(warehouse):
        return warehouse.read(PREJOINED).select(
            *(COLUMNS[TRANSACTIONS] | COLUMNS[LABELS])
        )
    return join_labels(warehouse)


def unlabelled_transactions(warehouse: Store) -> DataFrame:
    """Return the transactions that have no label yet."""
    return join_labels(warehouse, "left_anti")


def flagged_transactions(warehouse: Store) -> DataFrame:
    """Return all transactions with `is_fraud`, which is false when unlabelled. Only positive labels are joined."""
    fraud_labels = (
        warehouse.read(LABELS).filter("is_fraud").select("transaction_id", "is_fraud")
    )
    return (
        warehouse.read(TRANSACTIONS)
        .join(fraud_labels, "transaction_id", "left")
        .fillna({"is_fraud": False})
    )


def analysable_transactions(warehouse: Store) -> DataFrame:
    """Return the labelled transactions that have a known sender, with label, sender and time part columns."""
    if _is_prejoined(warehouse):
        df = warehouse.read(PREJOINED).filter(col("customer_id").isNotNull())
    else:
        df = with_sender(labelled_transactions(warehouse), warehouse)
    return df.withColumns(extract_time_parts("transaction_timestamp"))


def analysable_totals(
    warehouse: Store, group_cols: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Compute additive aggregates of the analysable transactions, grouped by the sender attributes `group_cols`.

    Transactions are pre-aggregated per sender before the dimension join. This avoids a second full shuffle
    and removes skew on the sender key.
    """
    measures = [measure.alias(name) for name, measure in sums.items()]
    if _is_prejoined(warehouse):
        return analysable_transactions(warehouse).groupBy(*group_cols).agg(*measures)
    sender_totals = (
        labelled_transactions(warehouse).groupBy("sender_account_id").agg(*measures)
    )
    enriched_df = sender_totals.join(
        broadcast_if_small(senders(warehouse), warehouse.read(ACCOUNTS)),
        "sender_account_id",
    )
    return enriched_df.groupBy(*group_cols).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in sums)
    )


def read_analysable(spark: SparkSession, location: str) -> DataFrame:
    """Return `analysable_transactions` for the warehouse at `location`."""
    return analysable_transactions(Store(spark, location))


def _prejoin_fingerprint(warehouse: Store) -> list[dict]:
    """Return the folders and size of each source table, which change whenever the table does."""
    return [
        {
            "bytes": input_bytes(warehouse.read(name)),
            **warehouse.describe(warehouse.tables[name]),
        }
        for name in _PREJOINED_TABLES
    ]


def _is_prejoined(warehouse: Store) -> bool:
    return PREJOINED in warehouse.marks and warehouse.marks[
        PREJOINED
    ] == _prejoin_fingerprint(warehouse)


@job
def prejoin_warehouse(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Materialize the labelled transactions with their sender attributes, so that later jobs skip those joins.

    Jobs that are given `output` as their location use the prejoined table until a source table changes.
    Rows are clustered by `is_fraud`, which lets fraud-only jobs skip most of each file.
    """
    warehouse = open_copy(spark, location, output)
    fingerprint = _prejoin_fingerprint(warehouse)
    joined_df = with_sender(labelled_transactions(warehouse), warehouse, "left").select(
        *(COLUMNS[TRANSACTIONS] | COLUMNS[LABELS]),
        "network",
        *(COLUMNS[CUSTOMERS] | COLUMNS[LOCATIONS])
    )
    warehouse.publish(
        replace={PREJOINED: joined_df.sortWithinPartitions("is_fraud")},
        marks={PREJOINED: fingerprint},
    )
    return warehouse.read(PREJOINED)


@job
def analysis_frame(spark: SparkSession, location: str) -> DataFrame:
    """Return the transactions used by all reports and hypothesis tests, with sender attributes and label."""
    return read_analysable(spark, location).select(
        "transaction_id",
        "amount",
        "currency",
        "transaction_type",
        "channel",
        "hour",
        "day_of_week",
        "month",
        "network",
        "kyc_level",
        "sim_swap_count",
        "province",
        "urban_rural",
        "risk_score",
        "is_fraud",
        "fraud_type",
    )


@job
def model_frame(spark: SparkSession, location: str) -> DataFrame:
    """Return the transactions used for model training, with sender attributes, device flag and label."""
    warehouse = Store(spark, location)
    return with_device_flag(analysable_transactions(warehouse), warehouse).select(
        "transaction_id",
        "amount",
        "currency",
        "transaction_type",
        "channel",
        "status",
        "hour",
        "day_of_week",
        "month",
        "network",
        "kyc_level",
        "sim_swap_count",
        "device_flagged",
        col("risk_score").alias("location_risk"),
        "urban_rural",
        "is_fraud",
    )
