"""Streaming tables built from warehouse transactions: province totals, labelled transactions and model scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from walletwatch.functions.arithmetic import indicator, total_money
from walletwatch.functions.clock import period_start
from walletwatch.models.serving import transaction_model
from walletwatch.operators.joins import (
    fits_broadcast,
    in_key_range,
    lookup_join,
    prefilter,
)
from walletwatch.plans.frames import senders
from walletwatch.registry import job
from walletwatch.session import materialize
from walletwatch.sources.schemas import COLUMNS, LABELS, TRANSACTIONS
from walletwatch.sources.store import Store, Table, open_output
from walletwatch.streaming.compaction import append_and_compact
from walletwatch.streaming.runtime import (
    AVAILABLE_NOW,
    StreamSource,
    Pace,
    append_stream,
    process_micro_batches,
    create_tables_if_not_exist,
)

PROVINCE_TOTALS = "province_totals"
PROVINCE_TOTALS_SCHEMA = (
    "tx_date date, province string, currency string, total_transactions bigint, unlabelled_transactions bigint, "
    "fraud_cases bigint, total_amount decimal(28,2)"
)

LABELLED = "labelled_transactions"
PENDING_TRANSACTIONS = "waiting_transactions"
PENDING_LABELS = "waiting_labels"
_TRANSACTION_COLUMNS = (
    "transaction_id",
    "sender_account_id",
    "amount",
    "currency",
    "transaction_timestamp",
)
_LABEL_COLUMNS = tuple(COLUMNS[LABELS])
_JOIN_TABLE_COLUMNS = {
    LABELLED: _TRANSACTION_COLUMNS + _LABEL_COLUMNS[1:],
    PENDING_TRANSACTIONS: _TRANSACTION_COLUMNS,
    PENDING_LABELS: _LABEL_COLUMNS,
}

SCORES = "scores"


@job
def stream_province_totals(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily totals by sender province and currency for the dashboard map.

    A stream-static join would scan all labels for every batch. Instead, each batch reads only the labels in its
    ID range and adds its counts to the small totals table. Sender provinces come from a snapshot taken at startup.
    """
    store = open_output(spark, output)
    create_tables_if_not_exist(store, {PROVINCE_TOTALS: PROVINCE_TOTALS_SCHEMA})
    provinces = materialize(
        senders(Store(spark, location)).select("sender_account_id", "province")
    )

    def drop_null_timestamps(transactions: DataFrame) -> DataFrame:
        return transactions.select(*_TRANSACTION_COLUMNS).dropna(
            subset="transaction_timestamp"
        )

    def update_totals(output_store: Store, batch: DataFrame) -> dict[str, Table]:
        totals = _add_to_totals(
            output_store.read(PROVINCE_TOTALS),
            batch,
            provinces,
            Store(spark, location).read(LABELS),
        )
        return {PROVINCE_TOTALS: output_store.write(PROVINCE_TOTALS, totals)}

    process_micro_batches(
        StreamSource(location, [TRANSACTIONS], pace, drop_null_timestamps),
        store,
        update_totals,
    )
    return store.read(PROVINCE_TOTALS)


def _add_to_totals(
    totals: DataFrame, batch: DataFrame, provinces: DataFrame, labels: DataFrame
) -> DataFrame:
    # IDs are sequential, so a range filter lets the scan skip nearly all of the label table.
    labels = labels.filter(in_key_range(batch, "transaction_id"))
    province_lookup = (
        provinces
        if fits_broadcast(provinces)
        else prefilter(provinces, batch, "sender_account_id")
    )
    with_province = lookup_join(
        batch,
        province_lookup,
        "sender_account_id",
        spread_by="transaction_id",
        rows_of=provinces,
    )
    increments = with_province.join(labels, "transaction_id", "left").select(
        period_start("transaction_timestamp", "day").alias("tx_date"),
        "province",
        "currency",
        lit(1).alias("total_transactions"),
        indicator(col("is_fraud").isNull()).alias("unlabelled_transactions"),
        indicator(col("is_fraud")).alias("fraud_cases"),
        col("amount").alias("total_amount"),
    )
    count_columns = ("total_transactions", "unlabelled_transactions", "fraud_cases")
    return (
        totals.unionByName(increments)
        .groupBy("tx_date", "province", "currency")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            total_money("total_amount").alias("total_amount"),
        )
    )


@job
def stream_label_join(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join streaming transactions to their fraud labels, however late either side arrives.

    Without a watermark, Spark's stream-stream join would keep every row of both sides in state indefinitely.
    Each ID appears once per side, so this job buffers a row only if it has no match yet, and later batches
    search the pending rows only within their own ID range.
    """
    store = open_output(spark, output)
    fields = {
        name: f"{name} {data_type}"
        for name, data_type in (COLUMNS[TRANSACTIONS] | COLUMNS[LABELS]).items()
    }
    create_tables_if_not_exist(
        store,
        {
            name: ", ".join(map(fields.get, columns))
            for name, columns in _JOIN_TABLE_COLUMNS.items()
        },
    )

    def union_streams(transactions: DataFrame, labels: DataFrame) -> DataFrame:
        return transactions.select(*_TRANSACTION_COLUMNS).unionByName(
            labels, allowMissingColumns=True
        )

    process_micro_batches(
        StreamSource(location, [TRANSACTIONS, LABELS], pace, union_streams),
        store,
        _join_batch,
    )
    return store.read(LABELLED)


def read_unmatched(store: Store, pending: DataFrame) -> DataFrame:
    """Return the pending rows that are still unmatched. Matched rows safely remain in the table until compaction."""
    matched = store.read(LABELLED).filter(in_key_range(pending, "transaction_id"))
    return pending.join(matched, "transaction_id", "left_anti")


def _join_batch(store: Store, batch: DataFrame) -> dict[str, Table]:
    def read_pending_matches(name: str, incoming: DataFrame) -> DataFrame:
        if not store.tables[name].folders:
            return store.read(name)
        candidates = store.read(name).filter(in_key_range(incoming, "transaction_id"))
        return candidates.join(
            incoming.select("transaction_id"), "transaction_id", "left_semi"
        )

    # `is_fraud` is never null for labels, which distinguishes them from transactions.
    has_label = col("is_fraud").isNotNull()
    new_transactions = batch.filter(~has_label).select(*_TRANSACTION_COLUMNS)
    new_labels = batch.filter(has_label).select(*_LABEL_COLUMNS)
    transactions = read_pending_matches(PENDING_TRANSACTIONS, new_labels).union(
        new_transactions
    )
    labels = read_pending_matches(PENDING_LABELS, new_transactions).union(new_labels)
    joined = transactions.withColumn("has_transaction", lit(True)).join(
        labels, "transaction_id", "full"
    )
    target_table = (
        when(~has_label, PENDING_TRANSACTIONS)
        .when(col("has_transaction"), LABELLED)
        .otherwise(PENDING_LABELS)
    )

    def compact_pending(pending: DataFrame) -> DataFrame:
        return read_unmatched(store, pending).orderBy("transaction_id")

    return {
        name: append_and_compact(
            store, name, new_data, None if name == LABELLED else compact_pending
        )
        for name, new_data in store.write_routed(
            joined, target_table, _JOIN_TABLE_COLUMNS
        ).items()
    }


@job
def stream_scoring(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    model: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each incoming transaction with the saved logistic regression model.

    The model is loaded from `model` if given, otherwise from `output`. It is trained only if none is saved
    there, so a restart reuses the same model.
    """
    warehouse = Store(spark, location)
    store = open_output(spark, output)
    saved_model = transaction_model(warehouse, Store(spark, model) if model else store)
    known_senders = materialize(senders(warehouse))
    score_fn = partial(
        saved_model.score_transactions, warehouse=warehouse, known_senders=known_senders
    )
    return append_stream(
        StreamSource(location, [TRANSACTIONS], pace, score_fn), store, SCORES
    )
