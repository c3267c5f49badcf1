"""Streaming alerts for drained ledger accounts and wallets that send from a new device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from walletwatch.functions.arithmetic import finite_or_null
from walletwatch.functions.balances import is_night_hour, sender_drained
from walletwatch.operators.joins import lookup_join, filter_by_keys
from walletwatch.operators.running import with_running_aggregates
from walletwatch.plans.frames import device_flags
from walletwatch.registry import job
from walletwatch.reports.ledger import large_amount_threshold
from walletwatch.session import materialize, materialize_with_count
from walletwatch.sources.schemas import LEDGER, TRANSACTIONS
from walletwatch.sources.store import Store, Table, open_output, read_table
from walletwatch.streaming.keyed_table import KeyedTable
from walletwatch.streaming.runtime import (
    AVAILABLE_NOW,
    StreamSource,
    Pace,
    append_stream,
    process_micro_batches,
    create_tables_if_not_exist,
)

LEDGER_ALERTS = "ledger_alerts"
THRESHOLD = "threshold"

_USE_COLUMNS = ("sender_account_id", "device_id", "transaction_id", "first_used")
FIRST_USES = KeyedTable(
    "device_first_uses",
    ("sender_account_id", "device_id"),
    "sender_account_id bigint, device_id bigint, transaction_id bigint, first_used timestamp_ntz, "
    "previous_device_id bigint, device_flagged boolean",
    is_probed=True,
)


def detect_account_drains(ledger: DataFrame, threshold: float | None) -> DataFrame:
    """Return the ledger rows (batch or streaming) that drain the sender's account with an amount above `threshold`."""
    threshold_col = lit(threshold).cast("double")
    return ledger.filter(
        sender_drained() & (finite_or_null("amount") > threshold_col)
    ).select(
        "step",
        "type",
        "nameorig",
        "namedest",
        "amount",
        threshold_col.alias("threshold"),
        is_night_hour().alias("is_peak_hour"),
    )


@job
def stream_ledger_alerts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert for each incoming ledger row that drains the sender's account with a large amount.

    The amount threshold is computed from the ledger when the stream first starts and reused after restarts.
    """
    store = open_output(spark, output)
    if THRESHOLD not in store.marks:
        store.commit(
            marks={
                THRESHOLD: large_amount_threshold(read_table(spark, location, LEDGER))
            }
        )
    source = StreamSource(
        location,
        [LEDGER],
        pace,
        lambda ledger: detect_account_drains(ledger, store.marks[THRESHOLD]),
    )
    return append_stream(source, store, LEDGER_ALERTS)


def build_device_history(device_uses: DataFrame) -> DataFrame:
    """Return each sender's first use of each device, along with the previous device in order of first use."""
    earliest_use = F.min(struct("first_used", "transaction_id", "device_id"))
    first_uses, row_count = materialize_with_count(
        device_uses.groupBy("sender_account_id", "device_id").agg(
            earliest_use.alias("use")
        )
    )
    history = with_running_aggregates(
        first_uses.select("*", "use.first_used", "use.transaction_id"),
        within=["sender_account_id"],
        order=["first_used", "transaction_id"],
        maxima={"previous": "use"},
        include_current=False,
        row_count=row_count,
    )
    return history.select(
        *_USE_COLUMNS, col("previous.device_id").alias("previous_device_id")
    )


@job
def stream_new_device_alerts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert when a wallet sends from a device that it has not used before.

    The stored table holds every first use, and all but a sender's earliest are alerts. Each batch recomputes
    the device history of its senders and upserts only the changes, which corrects for late-arriving rows.
    """
    store = open_output(spark, output)
    create_tables_if_not_exist(store, FIRST_USES.declaration)
    source = StreamSource(location, [TRANSACTIONS], pace, _device_uses)
    process_micro_batches(
        source,
        store,
        lambda output_store, batch: _upsert_device_history(
            output_store, batch, Store(spark, location)
        ),
    )
    return FIRST_USES.read(store).filter(col("previous_device_id").isNotNull())


def _device_uses(transactions: DataFrame) -> DataFrame:
    return (
        transactions.withColumnRenamed("transaction_timestamp", "first_used")
        .select(*_USE_COLUMNS)
        .dropna()
    )


def _upsert_device_history(
    store: Store, batch: DataFrame, warehouse: Store
) -> dict[str, Table]:
    batch = materialize(batch)
    sender_history = FIRST_USES.read(
        store, lambda df: filter_by_keys(df, batch, "sender_account_id")
    )
    existing_uses = sender_history.drop("device_flagged")
    changes = materialize(
        build_device_history(existing_uses.select(*_USE_COLUMNS).union(batch)).subtract(
            existing_uses
        )
    )
    flags = device_flags(warehouse)
    changes_with_flags = lookup_join(
        changes, flags, "device_id", "left", spread_by="transaction_id", rows_of=flags
    )
    return FIRST_USES.upsert(
        store, changes_with_flags.fillna({"device_flagged": False})
    )
