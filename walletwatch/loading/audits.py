"""Post-load audits: row counts, referential integrity and feed reconciliation."""

from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from walletwatch.functions.arithmetic import total_count
from walletwatch.loading.feed import has_reference, latest_record_struct
from walletwatch.operators.joins import prefilter
from walletwatch.registry import job
from walletwatch.sources.schemas import (
    ACCOUNTS,
    AGENTS,
    CUSTOMERS,
    DEVICES,
    FEED,
    LABELS,
    LOCATIONS,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    get_primary_key,
)
from walletwatch.sources.store import Store


class ForeignKey(NamedTuple):
    """A column of `table` that references the primary key of the `target` table."""

    table: str
    column: str
    target: str

    @property
    def referring(self) -> tuple[str, str]:
        return self.table, self.column

    @property
    def referred(self) -> tuple[str, str]:
        return self.target, get_primary_key(self.target)


FOREIGN_KEYS = (
    ForeignKey(TRANSACTIONS, "sender_account_id", ACCOUNTS),
    ForeignKey(TRANSACTIONS, "receiver_account_id", ACCOUNTS),
    ForeignKey(TRANSACTIONS, "device_id", DEVICES),
    ForeignKey(TRANSACTIONS, "agent_id", AGENTS),
    ForeignKey(TRANSACTIONS, "transaction_id", LABELS),
    ForeignKey(LABELS, "transaction_id", TRANSACTIONS),
    ForeignKey(ACCOUNTS, "customer_id", CUSTOMERS),
    ForeignKey(DEVICES, "customer_id", CUSTOMERS),
    ForeignKey(CUSTOMERS, "location_id", LOCATIONS),
)
RECONCILED_FIELDS = ("amount", "channel", "currency", "timestamp", "transaction_type")


@job
def table_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count and primary key range of every warehouse table."""
    warehouse = Store(spark, location)
    count_dfs = (
        warehouse.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            F.min(get_primary_key(table)).alias("min_id"),
            F.max(get_primary_key(table)).alias("max_id"),
        )
        for table in WAREHOUSE_TABLES
    )
    return reduce(DataFrame.union, count_dfs)


@job
def integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count null and orphaned values for each foreign key, since reports and models would silently drop those rows.

    Columns that reference the same key are counted in a single aggregation instead of being joined, so
    partial aggregation reduces even a heavily skewed key to one row before the shuffle.
    """
    warehouse = Store(spark, location)
    fk_groups = groupby(FOREIGN_KEYS, key=lambda fk: get_primary_key(fk.target))
    return reduce(
        DataFrame.union,
        (_audit_foreign_keys(warehouse, list(group)) for _, group in fk_groups),
    )


def _audit_foreign_keys(
    warehouse: Store, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    columns = sorted(
        {column for fk in foreign_keys for column in (fk.referring, fk.referred)}
    )
    key_dfs = (
        warehouse.read(table).select(
            col(column).alias("key"), lit(column_idx).alias("place")
        )
        for column_idx, (table, column) in enumerate(columns)
    )
    counts_by_column = array(
        *(count_if(col("place") == column_idx) for column_idx in range(len(columns)))
    )
    key_counts_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("key")
        .agg(counts_by_column.alias("uses"))
    )

    def build_metrics(fk: ForeignKey) -> Column:
        fk_count, pk_count = (
            col("uses")[columns.index(column)] for column in (fk.referring, fk.referred)
        )
        is_orphan = col("key").isNotNull() & (fk_count > 0) & (pk_count == 0)
        return struct(
            lit(f"{fk.table}.{fk.column}").alias("link"),
            total_count(fk_count).alias("total_rows"),
            total_count(when(col("key").isNull(), fk_count)).alias("null_rows"),
            total_count(when(is_orphan, fk_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    return key_counts_df.agg(
        array(*map(build_metrics, foreign_keys)).alias("links")
    ).select(inline("links"))


def reconcile(feed_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Compare the latest feed record for each reference number with the first matching stored transaction."""
    latest_feed_df = (
        feed_df.filter(has_reference())
        .select("reference_number", "transaction_index", *RECONCILED_FIELDS)
        .distinct()
        .groupBy("reference_number")
        .agg(
            count("*").alias("feed_versions"),
            latest_record_struct(*RECONCILED_FIELDS).alias("delivered"),
        )
    )
    stored_df = (
        prefilter(transactions_df, feed_df, "reference_number")
        .withColumnRenamed("transaction_timestamp", "timestamp")
        .groupBy("reference_number")
        .agg(
            count("*").alias("stored_rows"),
            F.min("transaction_id").alias("transaction_id"),
            min_by(struct(*RECONCILED_FIELDS), "transaction_id").alias("stored"),
        )
    )
    mismatches = (
        when(~equal_null(f"delivered.{name}", f"stored.{name}"), name)
        for name in RECONCILED_FIELDS
    )
    has_mismatch = col("delivered") != col("stored")
    return latest_feed_df.join(stored_df, "reference_number", "left").select(
        "reference_number",
        "feed_versions",
        zeroifnull("stored_rows").alias("stored_rows"),
        "transaction_id",
        when(col("stored").isNull(), "missing")
        .when(has_mismatch, "different")
        .otherwise("matched")
        .alias("outcome"),
        when(has_mismatch, concat_ws(",", *mismatches)).alias("differing_fields"),
    )


@job
def feed_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Find feed transactions that are missing, duplicated or mismatched in the warehouse."""
    warehouse = Store(spark, location)
    return reconcile(warehouse.read(FEED), warehouse.read(TRANSACTIONS))
