"""Streams give their batch result whatever the arrival order, batch size and stops."""

import random
import time
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.brute_force import ExactLogistic
from tests.support.compare import assert_same_rows, collect_dicts, index_by_key
from tests.support.tables import add_file, read_rows, run_sql, write_tables
from walletwatch.functions.literals import create_literal_df
from walletwatch.loading.ingest import ingest_feed_csv
from walletwatch.loading.loads import load_warehouse
from walletwatch.models.features import WAREHOUSE_FEATURES, warehouse_feature_matrix
from walletwatch.session import map_concurrently
from walletwatch.sources.schemas import (
    COLUMNS,
    FEED,
    LABELS,
    LEDGER,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    ddl,
)
from walletwatch.sources.store import Store
from walletwatch.sql_text import read_job_sql
from walletwatch.streaming import compaction
from walletwatch.streaming.alerts import stream_ledger_alerts, stream_new_device_alerts
from walletwatch.streaming.bursts import stream_sender_bursts
from walletwatch.streaming.keyed_table import KeyedTable
from walletwatch.streaming.live_feed import (
    LATEST_FEED,
    REJECTED_FEED,
    stream_feed_upsert,
    stream_hourly_fraud_rate,
)
from walletwatch.streaming.live_warehouse import (
    PENDING_LABELS,
    PENDING_TRANSACTIONS,
    read_unmatched,
    stream_label_join,
    stream_province_totals,
    stream_scoring,
)
from walletwatch.streaming.runtime import (
    PROCESSED_FOLDERS,
    LAST_BATCH,
    Pace,
    ReplacedInputError,
    create_tables_if_not_exist,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
TRANSACTION_STREAMS = (
    stream_province_totals,
    stream_label_join,
    stream_sender_bursts,
    stream_new_device_alerts,
    stream_scoring,
)


def run_until_crash(monkeypatch, start, batch: int, after_commit: bool) -> None:
    """Run a stream that dies just before, or just after, it commits the given batch."""
    commit = Store.commit

    def commit_and_die(store, *arguments, marks=None, **options):
        is_fatal = (marks or {}).get(LAST_BATCH) == batch
        if after_commit or not is_fatal:
            commit(store, *arguments, marks=marks, **options)
        if is_fatal:
            raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Store, "commit", commit_and_die)
        start()


@pytest.mark.parametrize(
    "job",
    [
        stream_feed_upsert,
        stream_hourly_fraud_rate,
        stream_province_totals,
        stream_label_join,
        stream_sender_bursts,
        stream_new_device_alerts,
    ],
)
def test_shuffled_batches_and_two_stops_change_nothing(
    spark, awkward, tmp_path, output, monkeypatch, job
):
    shuffled = {
        name: random.Random(name).sample(rows, len(rows))
        for name, rows in awkward.items()
    }
    location = write_tables(tmp_path / "arrivals", files=3, **shuffled)

    def start():
        return job(spark, location, output, ONE_FILE_PER_BATCH)

    run_until_crash(monkeypatch, start, batch=0, after_commit=False)
    run_until_crash(monkeypatch, start, batch=1, after_commit=True)
    assert_same_rows(start(), run_sql(location, read_job_sql(job)))
    assert Store(spark, output).marks[LAST_BATCH] == 2


@pytest.mark.parametrize("job", [stream_feed_upsert, stream_ledger_alerts])
def test_a_stream_to_which_nothing_has_come_has_an_empty_table(spark, tmp_path, job):
    for table in (FEED, LEDGER):
        (tmp_path / f"{table}.parquet").mkdir()
    assert job(spark, str(tmp_path)).collect() == []


def test_a_stream_with_an_interval_keeps_taking_files(spark, awkward, tmp_path, output):
    location = write_tables(tmp_path / "arrivals")
    add_file(tmp_path, FEED, awkward[FEED])
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_feed_upsert, spark, location, output, Pace(interval="1 second")
        )
        while not (spark.streams.active or running.done()):
            wait([running], timeout=0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            # A link makes the file appear whole, as a file source expects.
            Path(location, f"{FEED}.parquet", "late.parquet").hardlink_to(
                tmp_path / f"{FEED}.parquet/part-0.parquet"
            )
            # The first wait may end on a listing that began before the file was there.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        running.result(), run_sql(location, read_job_sql(stream_feed_upsert))
    )


def test_unusable_feed_rows_are_quarantined_once(spark, awkward, awkward_dir, output):
    stream_feed_upsert(spark, awkward_dir, output, ONE_FILE_PER_BATCH)
    unusable = (
        row
        for row in awkward[FEED]
        if {None, ""} & {row["reference_number"], row["amount"], row["timestamp"]}
    )
    quarantined = index_by_key(
        REJECTED_FEED.read(Store(spark, output)), "transaction_index"
    )
    assert quarantined.keys() == {row["transaction_index"] for row in unusable}


def test_only_rows_without_a_partner_keep_waiting(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 2)

    def deliver(transaction_ids, label_ids) -> list[list[int]]:
        add_file(
            tmp_path, TRANSACTIONS, [{"transaction_id": key} for key in transaction_ids]
        )
        add_file(
            tmp_path,
            LABELS,
            [{"transaction_id": key, "is_fraud": False} for key in label_ids],
        )
        pairs = stream_label_join(spark, str(tmp_path), output)
        store = Store(spark, output)
        tables = (
            pairs,
            *(
                read_unmatched(store, store.read(name))
                for name in (PENDING_TRANSACTIONS, PENDING_LABELS)
            ),
        )
        return [sorted(index_by_key(table, "transaction_id")) for table in tables]

    assert deliver([1, 2], [2, 3]) == [[2], [1], [3]]
    assert deliver([3, 4], [1]) == [[1, 2, 3], [4], []]
    assert deliver([5], []) == [[1, 2, 3], [4, 5], []]
    assert sorted(
        index_by_key(Store(spark, output).read(PENDING_TRANSACTIONS), "transaction_id")
    ) == [4, 5]


@pytest.fixture(scope="module")
def loaded_twice(spark, awkward, tmp_path_factory):
    """Streams that have run on a warehouse before and after a load in place, and on a copy with one more load."""
    folder = tmp_path_factory.mktemp("loads")
    location = write_tables(folder / "in place, too", **awkward)
    copy = str(folder / "copy")

    def run_all(source: str, name: str) -> dict:
        def run(job):
            return collect_dicts(job(spark, source, str(folder / name / job.__name__)))

        return dict(
            zip(TRANSACTION_STREAMS, map_concurrently(spark, run, TRANSACTION_STREAMS))
        )

    run_all(location, "continued")
    load_warehouse(spark, location, location)
    warehouse = Store(spark, location)
    warehouse.write(TRANSACTIONS, warehouse.read(TRANSACTIONS))
    load_warehouse(spark, location, copy)
    return {location: run_all(location, "continued"), copy: run_all(copy, "fresh")}


@pytest.mark.parametrize("job", TRANSACTION_STREAMS)
def test_streams_see_every_committed_row_and_no_other(
    spark, loaded_twice, tmp_path, job
):
    for number, (location, results) in enumerate(loaded_twice.items()):
        warehouse = Store(spark, location)
        flat = write_tables(
            tmp_path / str(number),
            **{name: collect_dicts(warehouse.read(name)) for name in WAREHOUSE_TABLES},
        )
        if job is stream_scoring:
            stored = index_by_key(read_rows(flat, TRANSACTIONS), "transaction_id")
            assert index_by_key(results[job], "transaction_id").keys() == stored.keys()
        else:
            assert_same_rows(results[job], run_sql(flat, read_job_sql(job)))


def test_a_running_stream_follows_commits_until_its_table_is_replaced(
    spark, awkward_dir, tmp_path, output
):
    source = Store(spark, str(tmp_path / "source"))
    feed = Store(spark, awkward_dir).read(FEED)
    create_tables_if_not_exist(source, {FEED: ddl(FEED)})
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_feed_upsert,
            spark,
            source.location,
            output,
            Pace(interval="1 second"),
        )

        def wait_for(mark: str) -> None:
            deadline = time.monotonic() + 60
            while (
                mark not in Store(spark, output).marks
                and not running.done()
                and time.monotonic() < deadline
            ):
                wait([running], timeout=0.2)

        try:
            wait_for(PROCESSED_FOLDERS)
            source.publish(append={FEED: feed})
            wait_for(LAST_BATCH)
            source.publish(replace={FEED: feed.limit(1)})
            assert isinstance(running.exception(timeout=60), ReplacedInputError)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        LATEST_FEED.read(Store(spark, output)),
        run_sql(awkward_dir, read_job_sql(stream_feed_upsert)),
    )


def test_a_stream_follows_the_output_of_an_ingest_job(
    spark, small_dir, tmp_path, output
):
    ingest_feed_csv(spark, small_dir, output)
    flat = write_tables(
        tmp_path / "flat",
        transactions_raw=collect_dicts(Store(spark, output).read(FEED)),
    )
    assert_same_rows(
        stream_feed_upsert(spark, output),
        run_sql(flat, read_job_sql(stream_feed_upsert)),
    )


def count_shuffled_and_written_rows(spark, action) -> int:
    """The rows that the stages of `action` shuffle or write."""
    context = spark.sparkContext._jsc.sc()
    jobs_before = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(jobs_before, context.dagScheduler().numTotalJobs()),
    )
    stages = map(
        context.statusStore().lastStageAttempt,
        {stage for job in jobs if job for stage in job.stageIds},
    )
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


@pytest.mark.parametrize("job", [stream_sender_bursts, stream_label_join])
def test_equal_batches_move_equally_many_rows(spark, tmp_path, output, job):
    # One sender never pauses and keeps finding new receivers, and every other row never gets a label.
    location, moved = write_tables(tmp_path), []
    for batch in range(10):
        keys = range(200 * batch, 200 * (batch + 1))
        payments = [
            {
                "transaction_id": key,
                "sender_account_id": 1,
                "receiver_account_id": key * (key % 3),
            }
            | {
                "transaction_timestamp": datetime(2024, 5, 1, 20)
                + timedelta(minutes=key)
            }
            for key in keys
        ]
        add_file(tmp_path, TRANSACTIONS, payments)
        add_file(
            tmp_path,
            LABELS,
            [{"transaction_id": key, "is_fraud": False} for key in keys[::2]],
        )
        moved.append(
            count_shuffled_and_written_rows(spark, lambda: job(spark, location, output))
        )
    assert 200 <= min(moved[1:]) and max(moved[1:]) <= 1.05 * min(moved[1:])
    assert_same_rows(job(spark, location, output), run_sql(location, read_job_sql(job)))


def test_late_rows_create_extend_and_join_bursts(spark, tmp_path, output):
    start = datetime(2024, 3, 10, 1, 30)

    def deliver(*minutes: int) -> list[tuple[int, int, int]]:
        times = (start + timedelta(minutes=minute) for minute in minutes)
        add_file(
            tmp_path,
            TRANSACTIONS,
            [{"sender_account_id": 1, "transaction_timestamp": at} for at in times],
        )
        return sorted(
            (
                *((at - start) // timedelta(minutes=1) for at in row[1:3]),
                row.total_transactions,
            )
            for row in stream_sender_bursts(spark, str(tmp_path), output).collect()
        )

    assert deliver(0, 10, 36, 37, 38, 48, 58, 200, 200, 200) == [
        (36, 58, 5),
        (200, 200, 3),
    ]
    assert deliver(20) == [(0, 20, 3), (36, 58, 5), (200, 200, 3)]
    assert deliver(30) == [(0, 58, 9), (200, 200, 3)]
    assert deliver(190) == [(0, 58, 9), (190, 200, 4)]


def test_ledger_threshold_is_kept_after_a_restart(spark, awkward, tmp_path, output):
    location = write_tables(tmp_path, files=2, balance_ledger=awkward[LEDGER])
    expected = run_sql(location, read_job_sql(stream_ledger_alerts))
    assert_same_rows(
        stream_ledger_alerts(spark, location, output, ONE_FILE_PER_BATCH), expected
    )

    add_file(tmp_path, LEDGER, awkward[LEDGER] + [{"amount": 1e9}] * 1_000)
    assert_same_rows(stream_ledger_alerts(spark, location, output), expected * 2)


def test_scoring_goes_on_with_the_same_model_after_a_restart(
    spark, small_dir, tmp_path, output
):
    tables = {table: read_rows(small_dir, table) for table in COLUMNS}
    location = write_tables(tmp_path, files=2, **tables)
    scores = index_by_key(
        stream_scoring(spark, location, output, pace=ONE_FILE_PER_BATCH),
        "transaction_id",
    )
    assert scores.keys() == index_by_key(tables[TRANSACTIONS], "transaction_id").keys()
    for row in scores.values():
        assert row["prediction"] == (
            row["probability"] > 0.5 if row["scorable"] else None
        )

    matrix = run_sql(location, read_job_sql(warehouse_feature_matrix))
    assert all(
        scores[row["transaction_id"]]["scorable"] == (None not in row.values())
        for row in matrix
    )
    examples = [row for row in matrix if None not in row.values()]
    exact = ExactLogistic(examples, WAREHOUSE_FEATURES).probabilities(examples)
    assert (
        np.abs(
            [scores[row["transaction_id"]]["probability"] for row in examples] - exact
        ).mean()
        < 0.001
    )

    # A model trained again on these all-fraud twins would score them differently.
    arriving = [
        {**row, "transaction_id": -row["transaction_id"]}
        for row in tables[TRANSACTIONS]
    ]
    add_file(tmp_path, TRANSACTIONS, arriving)
    add_file(
        tmp_path, LABELS, [{"transaction_id": -key, "is_fraud": True} for key in scores]
    )
    twins = [{**row, "transaction_id": -key} for key, row in scores.items()]
    assert_same_rows(
        stream_scoring(spark, location, output), [*scores.values(), *twins]
    )


def test_keyed_table_compacts_without_changing_its_rows(spark, output, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 2)
    columns = {"name": "string", "value": "int"}
    table = KeyedTable("values", ("name",), "name string, value int")
    store = Store(spark, output)
    expected = {}
    create_tables_if_not_exist(store, table.declaration)
    for changes in ({"a": 5, None: 1}, {"a": 2}, {None: None, "b": 3}, {"a": 0}):
        store.commit(
            table.upsert(store, create_literal_df(spark, changes.items(), columns))
        )
        expected |= changes
        assert_same_rows(
            table.read(store),
            collect_dicts(create_literal_df(spark, expected.items(), columns)),
        )
        assert len(store.tables["values"].folders) <= 2


def test_compaction_leaves_a_large_folder_alone(spark, output, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 3)
    store = Store(spark, output)
    (large,) = store.publish(replace={"ids": spark.range(50_000)})["ids"].folders
    for _ in range(3):
        store.commit(
            {
                "ids": compaction.append_and_compact(
                    store, "ids", store.write("ids", spark.range(1))
                )
            }
        )
    assert (
        len(store.tables["ids"].folders) == 2 and large in store.tables["ids"].folders
    )
    assert store.read("ids").count() == 50_003
