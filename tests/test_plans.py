"""Tests for shuffles and scans in job plans when no table is small enough to broadcast."""

import re

import pytest

from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.tables import add_file, run_sql, write_tables
from walletwatch.models.features import category_codes
from walletwatch.operators import joins
from walletwatch.plans import frames, full_run
from walletwatch.reports import rates
from walletwatch.reports.dashboard import dashboard_refresh
from walletwatch.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    DEVICES,
    LABELS,
    TRANSACTIONS,
    get_primary_key,
)
from walletwatch.sources.store import Store, read_table
from walletwatch.sql_text import read_job_sql


@pytest.mark.parametrize(
    "job",
    [
        rates.fraud_overview,
        rates.fraud_by_province,
        rates.fraud_by_network,
        rates.geographic_hotspots,
    ],
)
def test_sender_reports_shuffle_transactions_only_for_label_join(
    spark, awkward_dir, as_if_large, job
):
    report_df = job(spark, awkward_dir)
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(sender_account_id.*\n(.*)",
        get_physical_plan(report_df),
    )
    assert (
        len(shuffle_inputs) == 2
        and "partial_count" in shuffle_inputs[0]
        and "is_fraud" not in shuffle_inputs[1]
    )
    assert (
        get_physical_plan(report_df).count("Exchange hashpartitioning(transaction_id")
        == 2
    )
    assert_same_rows(report_df, run_sql(awkward_dir, read_job_sql(job)))


def test_month_refresh_filters_label_scan_by_id_range(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        Store,
        "write_parts",
        lambda store, name, rows, part: plans.append(get_physical_plan(rows)) or {},
    )
    dashboard_refresh(spark, small_dir, month="2024-03")
    (label_filter,) = re.findall(
        r"Filter (.*)\n.*FileScan parquet \[[^]]*is_fraud", plans[0]
    )
    assert re.search(
        r"transaction_id#\w+ >= \d+.*transaction_id#\w+ <= \d+", label_filter
    )


def test_hot_keys_are_sampled_once_per_table_version(
    spark, awkward, tmp_path, monkeypatch
):
    location = write_tables(tmp_path, **awkward)
    sample_calls = []
    monkeypatch.setattr(
        joins, "_sample_pieces", lambda *args: sample_calls.append(args) or {}
    )

    def detect_and_count_calls() -> int:
        assert not joins.HotKeys(
            read_table(spark, location, TRANSACTIONS), "sender_account_id"
        )
        return len(sample_calls)

    assert [detect_and_count_calls(), detect_and_count_calls()] == [1, 1]
    add_file(tmp_path, TRANSACTIONS, awkward[TRANSACTIONS])
    assert detect_and_count_calls() == 2


@pytest.mark.parametrize("listed_keys", [2, 1_000])
def test_filter_by_keys_matches_rows_by_key_list_or_range(
    spark, monkeypatch, listed_keys
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", listed_keys)
    matched_df = joins.filter_by_keys(spark.range(20), spark.range(5, 40, 5), "id")
    assert sorted(row.id for row in matched_df.collect()) == [5, 10, 15]


@pytest.fixture
def many_labels_dir(spark, awkward, tmp_path):
    """Yield a warehouse whose labels fit the broadcast threshold on disk, but not as a hash table."""
    extra_labels = [
        {"transaction_id": 10**15 + key, "is_fraud": False} for key in range(20_000)
    ]
    location = write_tables(
        tmp_path, **awkward | {LABELS: awkward[LABELS] + extra_labels}
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "500k")
    yield location
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def label_joins(rows) -> list[str]:
    return re.findall(r"(\w+Join) \[transaction_id", get_physical_plan(rows))


def test_labels_are_broadcast_only_when_row_count_is_small(
    spark, awkward_dir, many_labels_dir
):
    assert joins.fits_broadcast(read_table(spark, many_labels_dir, LABELS))
    assert label_joins(
        frames.read_analysable(spark, many_labels_dir).select("currency")
    ) == ["SortMergeJoin"]
    assert label_joins(
        frames.read_analysable(spark, awkward_dir).select("currency")
    ) == ["BroadcastHashJoin"]


def test_unlabelled_transactions_does_not_broadcast_large_label_table(
    spark, many_labels_dir
):
    unlabelled_df = frames.unlabelled_transactions(Store(spark, many_labels_dir))
    assert label_joins(unlabelled_df) == ["SortMergeJoin"]
    reference_sql = (
        "FROM wallet_transactions ANTI JOIN fraud_labels USING (transaction_id)"
    )
    assert_same_rows(unlabelled_df, run_sql(many_labels_dir, reference_sql))


def test_full_run_counts_verdicts_without_broadcasting_large_label_table(
    spark, many_labels_dir
):
    verdict_dfs = [
        stage.verdicts(Store(spark, many_labels_dir))
        for stage in full_run.STAGES
        if stage.reads
    ]
    assert list(map(label_joins, verdict_dfs)) == [["SortMergeJoin"]] * 3


@pytest.fixture
def many_parties_dir(spark, awkward, tmp_path):
    """Yield a warehouse whose accounts, customers and devices fit the broadcast threshold only on disk."""
    padded_tables = {
        table: awkward[table]
        + [{get_primary_key(table): 10**9 + key} for key in range(12_000)]
        for table in (ACCOUNTS, CUSTOMERS, DEVICES)
    }
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "500k")
    yield write_tables(tmp_path, **awkward | padded_tables)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
