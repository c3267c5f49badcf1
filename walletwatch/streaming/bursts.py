"""Sessionize each wallet's transactions to detect bursts, allowing for arbitrarily late data.

Spark's session windows need a watermark, which would drop late rows, and they send all of a wallet's rows
to one task. This job stores one summary per session (a "run" in the stored tables) and one row per distinct
receiver in a session. Each batch is merged with adjacent summaries, so a long session costs no more than a new one.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from walletwatch.functions.arithmetic import MONEY_TOTAL_TYPE
from walletwatch.functions.clock import (
    SECOND,
    to_epoch_micros,
    period_start,
    add_seconds,
)
from walletwatch.operators.joins import lookup_join, prefilter
from walletwatch.registry import job
from walletwatch.session import materialize, run_concurrently
from walletwatch.sources.schemas import TRANSACTIONS
from walletwatch.sources.store import Store, Table, open_output
from walletwatch.streaming.compaction import append_and_compact
from walletwatch.streaming.keyed_table import KeyedTable
from walletwatch.streaming.runtime import (
    AVAILABLE_NOW,
    StreamSource,
    Pace,
    process_micro_batches,
    create_tables_if_not_exist,
)

MAX_GAP_SECONDS = 600
MIN_BURST_ROWS = 3
# Maximum number of senders with long sessions listed by ID in the scan filter; the rest determine its date cutoff.
NAMED_SENDERS = 100
SENDER = "sender_account_id"
RECEIVER = "receiver_account_id"
FIRST, LAST = "first_timestamp", "last_timestamp"

# A receiver row belongs to the session that covers `paid_at`, so merging sessions never rewrites these rows.
RECEIVERS = "run_receivers"
RECEIVERS_SCHEMA = (
    f"{SENDER} bigint, {RECEIVER} bigint, paid_at timestamp_ntz, day date"
)
# A session merged into an earlier one becomes a tombstone that keeps its timestamps but has null metrics.
RUNS = KeyedTable(
    "sender_runs",
    (SENDER, FIRST),
    f"{SENDER} bigint, {FIRST} timestamp_ntz, {LAST} timestamp_ntz, total_transactions bigint, "
    f"receiver_count bigint, total_amount {MONEY_TOTAL_TYPE}, last_day date",
)


@job
def stream_sender_bursts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Detect bursts of transactions from one wallet; a late row may extend a session or merge two."""
    store = open_output(spark, output)
    create_tables_if_not_exist(store, {RECEIVERS: RECEIVERS_SCHEMA, **RUNS.declaration})
    process_micro_batches(
        StreamSource(location, [TRANSACTIONS], pace, _with_time_bucket),
        store,
        _merge_batch,
    )
    return read_bursts(store)


def read_bursts(store: Store) -> DataFrame:
    """Read the sender sessions with at least three transactions, each within ten minutes of the previous one."""
    return (
        RUNS.read(store)
        .filter(col("total_transactions") >= MIN_BURST_ROWS)
        .drop("last_day")
    )


def _with_time_bucket(transactions: DataFrame) -> DataFrame:
    """Assign each transaction to a ten-minute bucket (`slot`).

    A sender's rows in one bucket always share a session, leaving at most 144 buckets per sender and day to sessionize.
    """
    payments = transactions.withColumnRenamed(
        "transaction_timestamp", "paid_at"
    ).dropna(subset=[SENDER, "paid_at"])
    bucket = to_epoch_micros("paid_at") - pmod(
        to_epoch_micros("paid_at"), lit(MAX_GAP_SECONDS * SECOND)
    )
    return payments.select(SENDER, RECEIVER, "amount", "paid_at", bucket.alias("slot"))


def _merge_batch(store: Store, batch: DataFrame) -> dict[str, Table]:
    payments = materialize(
        batch.groupBy(SENDER, "slot", RECEIVER).agg(
            F.min("paid_at").alias(FIRST),
            F.max("paid_at").alias(LAST),
            count("*").alias("total_transactions"),
            F.sum("amount").alias("total_amount"),
        )
    )
    buckets = payments.groupBy(SENDER, "slot").agg(*_session_aggregates())
    segments = materialize(
        _sessionize(
            buckets.unionByName(
                _find_nearby_sessions(store, payments), allowMissingColumns=True
            )
        )
    )
    new_receivers = materialize(_find_new_receivers(store, payments, segments))

    new_receiver_counts = new_receivers.groupBy(SENDER, "run").agg(
        count("*").alias("gained")
    )
    sessions = segments.groupBy(SENDER, "run").agg(
        *_session_aggregates(), F.max("receiver_count").alias("receiver_count")
    )
    updated_sessions = sessions.join(
        new_receiver_counts, [SENDER, "run"], "left"
    ).withColumn("receiver_count", zeroifnull("receiver_count") + zeroifnull("gained"))
    tombstones = segments.filter(_is_stored() & (col(FIRST) != col("run"))).select(
        SENDER, FIRST, LAST
    )
    changes = updated_sessions.drop("run", "gained").unionByName(
        tombstones, allowMissingColumns=True
    )
    receivers_to_insert = new_receivers.filter("NOT is_listed").select(
        SENDER, RECEIVER, "paid_at"
    )
    receivers_with_day = receivers_to_insert.withColumn(
        "day", period_start("paid_at", "day")
    )
    session_tables, written_receivers = run_concurrently(
        store.spark,
        lambda: RUNS.upsert(
            store, changes.withColumn("last_day", period_start(LAST, "day"))
        ),
        lambda: store.write(RECEIVERS, receivers_with_day.sortWithinPartitions(SENDER)),
    )
    return {
        **session_tables,
        RECEIVERS: append_and_compact(store, RECEIVERS, written_receivers),
    }


def _session_aggregates() -> list[Column]:
    return [
        F.min(FIRST).alias(FIRST),
        F.max(LAST).alias(LAST),
        F.sum("total_transactions").alias("total_transactions"),
        zeroifnull(F.sum("total_amount")).cast(MONEY_TOTAL_TYPE).alias("total_amount"),
    ]


def _is_stored() -> Column:
    """Return whether a segment is a stored session rather than a time bucket from the current batch."""
    return col("slot").isNull()


def _find_nearby_sessions(store: Store, payments: DataFrame) -> DataFrame:
    """Return the stored sessions within MAX_GAP_SECONDS of their sender's time range in the batch."""
    if not store.tables[RUNS.name].folders:
        return RUNS.read(store)
    bounds = add_seconds(F.min(FIRST), -MAX_GAP_SECONDS), add_seconds(
        F.max(LAST), MAX_GAP_SECONDS
    )
    time_ranges = materialize(
        payments.groupBy(SENDER).agg(*bounds).toDF(SENDER, "since", "until")
    )
    first_day = time_ranges.agg(F.min("since").cast("date")).first()[0]

    # A session's end time never decreases, so if any version passes these filters, the latest one does too.
    def filter_overlapping(sessions: DataFrame) -> DataFrame:
        candidates = lookup_join(
            sessions.filter(col("last_day") >= lit(first_day)),
            time_ranges,
            SENDER,
            spread_by=FIRST,
        )
        return candidates.filter(
            (col(LAST) >= col("since")) & (col(FIRST) <= col("until"))
        ).select(*sessions.columns)

    return RUNS.read(store, filter_overlapping).filter(
        col("total_transactions").isNotNull()
    )


def _sessionize(segments: DataFrame) -> DataFrame:
    """Label each segment with its session start (`run`), keeping only the sessions that the batch changes.

    In each session, `is_main` marks the stored segment with the most receivers, which the others are merged into.
    """
    sender_window = Window.partitionBy(SENDER).orderBy(FIRST, "slot")
    session_window = Window.partitionBy(SENDER, "run")
    previous_end = F.max(LAST).over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col(FIRST) <= add_seconds(previous_end, MAX_GAP_SECONDS)
    main_start = F.max(when(_is_stored(), struct("receiver_count", FIRST))).over(
        session_window
    )[FIRST]
    return (
        segments.withColumn(
            "start", when(continues_session, None).otherwise(col(FIRST))
        )
        .withColumn("run", F.max("start").over(sender_window))
        .withColumns(
            {
                "is_main": _is_stored() & (col(FIRST) == main_start),
                "slots": count("slot").over(session_window),
            }
        )
        .filter("slots > 0")
    )


def _find_new_receivers(
    store: Store, payments: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return each session's receivers that are missing from its main segment.

    `is_listed` marks those already stored for another segment of the session.
    """
    bucket_sessions = segments.filter(~_is_stored()).select(SENDER, "slot", "run")
    session_payments = lookup_join(
        payments.dropna(subset=RECEIVER),
        bucket_sessions,
        [SENDER, "slot"],
        spread_by=RECEIVER,
    )
    null_is_main = lit(None).cast("boolean").alias("is_main")
    candidates = session_payments.select(
        SENDER, "run", RECEIVER, col(FIRST).alias("paid_at"), null_is_main
    )
    if store.tables[RECEIVERS].folders:
        stored_receivers = _read_session_receivers(
            store, segments.filter(_is_stored())
        ).select(*candidates.columns)
        candidates = materialize(
            candidates.union(stored_receivers.filter("NOT is_main"))
        )
        candidates = candidates.unionByName(
            prefilter(stored_receivers.filter("is_main"), candidates, RECEIVER)
        )
    return (
        candidates.groupBy(SENDER, "run", RECEIVER)
        .agg(F.min("paid_at").alias("paid_at"), F.max("is_main").alias("is_main"))
        .filter("is_main IS NOT TRUE")
        .withColumn("is_listed", col("is_main").isNotNull())
    )


def _read_session_receivers(store: Store, stored_segments: DataFrame) -> DataFrame:
    """Read the stored receivers of the given sessions.

    Senders with the oldest sessions are filtered by ID, so a few long sessions do not widen the scan for all senders.
    """
    start_days = stored_segments.groupBy(SENDER).agg(
        F.min(period_start(FIRST, "day")).alias("day")
    )
    earliest_starts = start_days.orderBy("day").take(NAMED_SENDERS)
    scan_filter = col(SENDER).isin([row[SENDER] for row in earliest_starts])
    if len(earliest_starts) == NAMED_SENDERS:
        scan_filter |= col("day") >= earliest_starts[-1].day
    receivers = store.read(RECEIVERS).filter(
        scan_filter
        & (col("day") >= lit(earliest_starts[0].day if earliest_starts else None))
    )

    day = explode(
        sequence(
            unix_date(period_start(FIRST, "day")), unix_date(period_start(LAST, "day"))
        )
    )
    segments_by_day = stored_segments.select(
        SENDER, FIRST, LAST, "run", "is_main", day.alias("day")
    )
    joined = lookup_join(
        receivers.withColumn("day", unix_date("day")),
        segments_by_day,
        [SENDER, "day"],
        spread_by=RECEIVER,
    )
    return joined.filter(col("paid_at").between(col(FIRST), col(LAST)))
