from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests.support.compare import (
    assert_binomial,
    assert_same_rows,
    collect_dicts,
    index_by_key,
)
from tests.support.tables import read_rows, write_tables
from walletwatch.loading.feed import export_feed_csv
from walletwatch.loading.ingest import ingest_feed_csv
from walletwatch.loading.linking import DEVICE_MODELS, MissingDimensionError
from walletwatch.loading.loads import (
    FEED_QUARANTINE,
    device_fanout,
    incremental_load,
    load_warehouse,
)
from walletwatch.loading.repairs import (
    backfill_created_at,
    label_upsert,
    remove_reloaded_transactions,
)
from walletwatch.sources.schemas import (
    ACCOUNTS,
    AGENTS,
    CUSTOMERS,
    DEVICES,
    FEED,
    LABELS,
    TRANSACTIONS,
)
from walletwatch.sources.store import Store

UNCHANGED_COLUMNS = (
    "transaction_index",
    "amount",
    "currency",
    "transaction_type",
    "channel",
    "reference_number",
)
TINY_WAREHOUSE = {
    ACCOUNTS: [
        {"account_id": 10 * key, "network": "Alpha", "account_status": "active"}
        for key in range(4)
    ],
    CUSTOMERS: [{"customer_id": 1}, {"customer_id": 2}],
    AGENTS: [{"agent_id": 5}, {"agent_id": 9}],
    FEED: [{"transaction_index": 1, "network": "Alpha", "channel": "agent"}] * 6_000,
}


def stored(spark, location: str, table: str) -> dict[int, dict]:
    df = Store(spark, location).read(table)
    return index_by_key(df, df.columns[0])


def assert_linked(transaction: dict, source: dict, tables: dict, device_ids) -> None:
    active_accounts = [
        account for account in tables[ACCOUNTS] if account["account_status"] == "active"
    ]
    same_network = [
        row
        for row in active_accounts
        if row["network"] is not None and row["network"] == source["network"]
    ]
    candidate_ids = {
        account["account_id"] for account in same_network or active_accounts
    }
    account_ids = {transaction["sender_account_id"], transaction["receiver_account_id"]}
    assert account_ids <= candidate_ids and len(account_ids) == min(
        2, len(candidate_ids)
    )
    assert transaction["device_id"] in device_ids
    agent_ids = (
        {agent["agent_id"] for agent in tables[AGENTS]}
        if source["channel"] == "agent"
        else {None}
    )
    assert transaction["agent_id"] in agent_ids
    assert (transaction["transaction_timestamp"], transaction["status"]) == (
        source["timestamp"],
        "completed",
    )


def get_expected_label(source: dict) -> tuple:
    return (
        (None, None, None)
        if source["is_fraud"] is None
        else (source["is_fraud"], source["fraud_type"], "synthetic")
    )


@pytest.fixture(scope="module")
def first_load(spark, awkward_dir, tmp_path_factory) -> tuple[str, list[dict]]:
    output = str(tmp_path_factory.mktemp("loaded"))
    return output, collect_dicts(
        load_warehouse(spark, awkward_dir, output).sort("transaction_id")
    )


def test_load_assigns_surrogate_keys_foreign_keys_and_labels(
    spark, awkward, first_load
):
    output, loaded_rows = first_load
    feed = sorted(awkward[FEED], key=lambda row: row["transaction_index"])
    new_device_ids = (
        stored(spark, output, DEVICES).keys()
        - index_by_key(awkward[DEVICES], "device_id").keys()
    )
    first_id = max(label["transaction_id"] for label in awkward[LABELS]) + 1
    assert [row["transaction_id"] for row in loaded_rows] == list(
        range(first_id, first_id + len(feed))
    )
    for row, source in zip(loaded_rows, feed):
        assert [row[name] for name in UNCHANGED_COLUMNS] == [
            source[name] for name in UNCHANGED_COLUMNS
        ]
        assert (
            row["is_fraud"],
            row["fraud_type"],
            row["source"],
        ) == get_expected_label(source)
        assert_linked(row, source, awkward, new_device_ids)

    label_count = sum(row["is_fraud"] is not None for row in feed)
    assert len(stored(spark, output, TRANSACTIONS)) == len(awkward[TRANSACTIONS]) + len(
        feed
    )
    assert len(stored(spark, output, LABELS)) == len(awkward[LABELS]) + label_count
    (load_metadata,) = Store(spark, output).marks.values()
    rows_added = {table: entry["rows_added"] for table, entry in load_metadata.items()}
    assert rows_added == {
        DEVICES: len(new_device_ids),
        TRANSACTIONS: len(feed),
        LABELS: label_count,
    }


def test_load_is_deterministic_across_interruptions_reruns_and_row_order(
    spark, awkward, first_load, reordered_dir, output, stop_before_commit, as_if_large
):
    with stop_before_commit():
        load_warehouse(spark, reordered_dir, output)
    for _ in range(2):
        assert_same_rows(load_warehouse(spark, reordered_dir, output), first_load[1])
    assert len(stored(spark, output, TRANSACTIONS)) == len(awkward[TRANSACTIONS]) + len(
        awkward[FEED]
    )


def test_reload_to_new_output_appends_feed_again(spark, awkward, first_load, output):
    first_output, first_rows = first_load
    first_id = first_rows[-1]["transaction_id"] + 1
    row_count = len(first_rows)
    for _ in range(2):
        reloaded_rows = index_by_key(
            load_warehouse(spark, first_output, output), "transaction_id"
        )
        assert sorted(reloaded_rows) == list(range(first_id, first_id + row_count))
    assert (
        len(stored(spark, output, TRANSACTIONS))
        == len(awkward[TRANSACTIONS]) + 2 * row_count
    )


@pytest.mark.parametrize("deliver", [export_feed_csv, ingest_feed_csv])
def test_redelivered_feed_loads_without_duplicates(spark, small_dir, output, deliver):
    deliver(spark, small_dir, output)
    valid_rows = [
        row
        for row in collect_dicts(deliver(spark, small_dir, output))
        if not row.get("reject_reason")
    ]
    loaded_rows = collect_dicts(load_warehouse(spark, small_dir, feed=output))
    assert Counter(row["transaction_index"] for row in loaded_rows) == Counter(
        row["transaction_index"] for row in valid_rows
    )


def test_foreign_key_sampling_is_uniform_for_identical_rows(spark, tmp_path, output):
    loaded_rows = load_warehouse(
        spark, write_tables(tmp_path, files=3, **TINY_WAREHOUSE), output
    ).collect()
    assert sorted(row.transaction_id for row in loaded_rows) == list(range(1, 6_001))
    cardinalities = {("sender_account_id", "receiver_account_id"): 12, ("agent_id",): 2}
    cardinalities["device_id",] = len(stored(spark, output, DEVICES))
    for columns, cardinality in cardinalities.items():
        counts = Counter(tuple(row[name] for name in columns) for row in loaded_rows)
        assert len(counts) == cardinality
        for count in counts.values():
            assert_binomial(count, 6_000, 1 / cardinality)


def test_csv_feed_reloads_with_new_load_id(spark, tmp_path):
    location = write_tables(tmp_path / "warehouse", **TINY_WAREHOUSE)
    feed_path = tmp_path / "feed.csv"
    feed_path.write_text(
        "transaction_index,reference_number,is_fraud,timestamp\n1,007,True,2024-03-10 02:30:00\n"
    )
    for expected_id, load_id in enumerate(("monday", "tuesday"), 1):
        (row,) = load_warehouse(
            spark, location, location, str(feed_path), "csv", load_id
        ).collect()
        assert (row.transaction_id, row.reference_number, row.is_fraud) == (
            expected_id,
            "007",
            True,
        )
        assert row.transaction_timestamp == datetime(2024, 3, 10, 2, 30)


@pytest.mark.parametrize(
    ("table", "missing"),
    [(ACCOUNTS, "active account"), (CUSTOMERS, "customer"), (AGENTS, "agent")],
)
def test_load_raises_on_empty_dimension_table(spark, tmp_path, output, table, missing):
    with pytest.raises(MissingDimensionError, match=f"no {missing}"):
        load_warehouse(
            spark, write_tables(tmp_path, **{**TINY_WAREHOUSE, table: []}), output
        )
    assert Store(spark, output).version == 0


def test_incremental_load_inserts_each_reference_once(
    spark, awkward, awkward_dir, output, stop_before_commit
):
    with stop_before_commit():
        incremental_load(spark, awkward_dir, output)
    actions = incremental_load(spark, awkward_dir, output).collect()
    rerun_actions = incremental_load(spark, awkward_dir, output).collect()
    assert set(rerun_actions) == {
        (*row[:2], row.action.replace("inserted", "known"), row.transaction_id)
        for row in actions
    }

    feed = {row["transaction_index"]: row for row in awkward[FEED]}
    inserted = {
        row.transaction_id: feed[row.transaction_index]
        for row in actions
        if row.action == "inserted"
    }
    transactions = stored(spark, output, TRANSACTIONS)
    labels = stored(spark, output, LABELS)
    assert len(transactions) == len(awkward[TRANSACTIONS]) + len(inserted)
    for key, source in inserted.items():
        assert transactions[key]["reference_number"] == source["reference_number"]
        assert_linked(
            transactions[key],
            source,
            awkward,
            index_by_key(awkward[DEVICES], "device_id"),
        )
        assert tuple(
            labels.get(key, {}).get(name)
            for name in ("is_fraud", "fraud_type", "source")
        ) == get_expected_label(source)
    rejected = {row.transaction_index for row in actions if row.action == "rejected"}
    assert stored(spark, output, FEED_QUARANTINE).keys() == rejected


def test_device_fanout_adds_one_or_two_devices_per_customer(spark, medium_dir, output):
    customers = read_rows(medium_dir, CUSTOMERS)
    existing_devices = read_rows(medium_dir, DEVICES)
    devices = device_fanout(spark, medium_dir, output).sort("device_id").collect()
    first_id = max(device["device_id"] for device in existing_devices) + 1
    owner_ids = [device.customer_id for device in devices]
    assert [device.device_id for device in devices] == list(
        range(first_id, first_id + len(devices))
    )
    assert owner_ids == sorted(owner_ids) and set(owner_ids) == {
        customer["customer_id"] for customer in customers
    }
    assert set(Counter(owner_ids).values()) == {1, 2}
    assert_binomial(len(devices) - len(customers), len(customers), 0.5)
    for model in DEVICE_MODELS:
        assert_binomial(
            sum(device.device_model == model for device in devices), len(devices), 1 / 6
        )
    assert all(351 * 10**14 <= int(device.imei) < 36 * 10**15 for device in devices)
    assert {device[-3:] for device in devices} == {
        (date(2023, 1, 1), date(2024, 12, 31), False)
    }
    assert len(stored(spark, output, DEVICES)) == len(existing_devices) + len(devices)


def test_backfill_updates_only_created_at_and_is_idempotent(spark, medium_dir, output):
    before = index_by_key(read_rows(medium_dir, TRANSACTIONS), "transaction_id")
    after = index_by_key(
        backfill_created_at(spark, medium_dir, output), "transaction_id"
    )
    assert {
        key: {**row, "created_at": before[key]["created_at"]}
        for key, row in after.items()
    } == before
    assert (
        index_by_key(backfill_created_at(spark, output, output), "transaction_id")
        == after
    )

    timestamps = [row["created_at"] for row in after.values()]
    assert all(
        datetime(2024, 1, 1) <= ts <= datetime(2024, 12, 31) and not ts.microsecond
        for ts in timestamps
    )
    days_by_month = Counter(
        (date(2024, 1, 1) + timedelta(days=day)).month for day in range(365)
    )
    for month, days in days_by_month.items():
        assert_binomial(
            sum(ts.month == month for ts in timestamps), len(timestamps), days / 365
        )


def test_backfill_range_is_inclusive(spark, awkward_dir):
    df = backfill_created_at(
        spark, awkward_dir, start="2024-03-10 02:00:00", span_seconds=1
    ).select("created_at")
    assert {row[0] for row in df.collect()} == {
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 2, 0, 1),
    }


def test_label_upsert_is_idempotent(spark, awkward_dir, output):
    first_rows = collect_dicts(label_upsert(spark, awkward_dir, output))
    assert Store(spark, output).marks["last_label_merge"] == Counter(
        row["action"] for row in first_rows
    )
    assert_same_rows(
        label_upsert(spark, awkward_dir, output),
        [{**row, "action": "kept"} for row in first_rows],
    )


def test_deduplication_keeps_labels_consistent(spark, awkward, awkward_dir, output):
    removed = remove_reloaded_transactions(spark, awkward_dir, output).collect()
    transactions = index_by_key(awkward[TRANSACTIONS], "transaction_id")
    labels = index_by_key(awkward[LABELS], "transaction_id")
    candidate_labels = defaultdict(list)
    for duplicate in sorted(removed):
        del transactions[duplicate.transaction_id]
        if duplicate.transaction_id in labels:
            candidate_labels[duplicate.kept_transaction_id].append(
                labels.pop(duplicate.transaction_id)
            )
    for retained_id, (first_label, *_) in candidate_labels.items():
        labels.setdefault(retained_id, {**first_label, "transaction_id": retained_id})

    assert any(duplicate.label_moved for duplicate in removed)
    assert Store(spark, output).version == 1
    assert (stored(spark, output, TRANSACTIONS), stored(spark, output, LABELS)) == (
        transactions,
        labels,
    )
    assert remove_reloaded_transactions(spark, output).isEmpty()
