"""Tests for the report job, dashboard refreshes, sampling and the error bounds of approximate aggregates."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.support.compare import (
    assert_binomial,
    assert_same_rows,
    collect_dicts,
    index_by_key,
    get_physical_plan,
)
from tests.support.tables import add_file, run_sql, write_tables
from walletwatch.investigations.wallets import (
    approx_heavy_accounts,
    top_fraud_receivers,
)
from walletwatch.loading.repairs import backfill_created_at
from walletwatch.plans.frames import analysis_frame, prejoin_warehouse
from walletwatch.registry import all_jobs
from walletwatch.reports.amounts import sample_exact
from walletwatch.reports.dashboard import (
    DASHBOARD,
    approx_active_senders,
    dashboard_refresh,
    volume_trend,
)
from walletwatch.reports.ledger import approx_amount_quantiles
from walletwatch.reports.rates import fraud_by_network
from walletwatch.reports.statistical import SECTIONS, statistical_report
from walletwatch.sources.store import Store
from walletwatch.sql_text import has_sql, read_job_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def test_report_publishes_every_section(spark, awkward_dir, output):
    test_results = index_by_key(
        statistical_report(spark, awkward_dir, output), "test_name"
    )
    store, jobs = Store(spark, output), all_jobs()
    assert store.marks["joined_rows"] == len(
        run_sql(awkward_dir, read_job_sql(analysis_frame))
    )
    for name in SECTIONS:
        job = jobs[name]
        expected = (
            run_sql(awkward_dir, read_job_sql(job))
            if has_sql(job)
            else collect_dicts(job(spark, awkward_dir))
        )
        assert_same_rows(store.read(name), expected)

    welch, chi, anova = (
        store.read(name).first()
        for name in ("welch_t_test", "chi_square_test", "anova_one_way")
    )
    assert {name: tuple(row.values())[1:6] for name, row in test_results.items()} == {
        "welch_t": (
            welch.n_fraud + welch.n_legit,
            welch.t_statistic,
            welch.df,
            None,
            welch.p_value,
        ),
        "chi_square": (chi.n, chi.statistic, 1, None, chi.p_value),
        "anova": (
            anova.n,
            anova.f_statistic,
            anova.df_between,
            anova.df_within,
            anova.p_value,
        ),
    }


def test_report_on_empty_warehouse_has_three_null_test_results(spark, empty_dir):
    assert [row[1:] for row in statistical_report(spark, empty_dir).collect()] == [
        (0, *[None] * 5)
    ] * 3


def test_month_refresh_overwrites_only_that_month(
    spark, awkward, awkward_dir, output, tmp_path
):
    march = date(2024, 3, 1)
    december = date(2024, 12, 1)
    rows_before = collect_dicts(dashboard_refresh(spark, awkward_dir, output))
    folders_before = set(Store(spark, output).tables[DASHBOARD].folders)

    repriced_without_december = [
        {**row, "amount": Decimal(1)}
        for row in awkward["wallet_transactions"]
        if not row["transaction_timestamp"] or row["transaction_timestamp"].month != 12
    ]
    updated_dir = write_tables(
        tmp_path / "changed",
        **{**awkward, "wallet_transactions": repriced_without_december},
    )
    for month in ("2024-03", "2024-12", "2024-03"):
        refreshed_df = dashboard_refresh(spark, updated_dir, output, month)

    march_rows = [
        row
        for row in run_sql(updated_dir, read_job_sql(dashboard_refresh))
        if row["month_start"] == march
    ]
    assert_same_rows(
        refreshed_df,
        march_rows
        + [row for row in rows_before if row["month_start"] not in (march, december)],
    )
    assert (
        len(folders_before - set(Store(spark, output).tables[DASHBOARD].folders)) == 2
    )


def test_sample_has_5000_unchanged_rows_and_preserves_fraud_rate(spark, medium_dir):
    population = index_by_key(
        run_sql(medium_dir, read_job_sql(analysis_frame)), "transaction_id"
    )
    sample = index_by_key(sample_exact(spark, medium_dir), "transaction_id")
    assert len(sample) == 5_000
    assert all(
        row[name] == population[key][name]
        for key, row in sample.items()
        for name in ("amount", "is_fraud")
    )
    fraud_rate = np.mean([row["is_fraud"] for row in population.values()])
    assert_binomial(sum(row["is_fraud"] for row in sample.values()), 5_000, fraud_rate)


def test_approx_percentiles_are_within_rank_error_bound(spark, location):
    groups = run_sql(
        location,
        """SELECT 'type' AS scope, type, list(amount) AS amounts
           FROM balance_ledger WHERE isfinite(amount) GROUP BY type
           UNION ALL SELECT 'all', NULL, list(amount) FROM balance_ledger WHERE isfinite(amount) HAVING count(*) > 0""",
    )
    amounts = {
        (group["scope"], group["type"]): np.array(group["amounts"]) for group in groups
    }
    estimates = approx_amount_quantiles(spark, location).collect()
    assert {row[:3] for row in estimates} == {
        (*group, percentile) for group in amounts for percentile in (50, 95, 99)
    }
    for scope, transaction_type, percentile, n, estimate in estimates:
        values = amounts[scope, transaction_type]
        quantile = percentile / 100
        assert n == len(values)
        assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1


def test_approx_active_senders_are_within_tolerance(spark, location):
    exact_counts = run_sql(
        location,
        """SELECT grain, date_trunc(grain, transaction_timestamp)::DATE AS start, network,
                  count(*) AS n, count(DISTINCT account_id) AS senders
           FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM wallet_transactions)
           JOIN accounts ON account_id = sender_account_id
           WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2, 3""",
    )
    estimates = {
        row[:3]: row for row in approx_active_senders(spark, location).collect()
    }
    assert len(estimates) == len(exact_counts)
    for period in exact_counts:
        estimate = estimates[period["grain"], period["start"], period["network"]]
        assert estimate.total_transactions == period["n"]
        assert abs(estimate.active_senders - period["senders"]) <= max(
            2, 0.05 * period["senders"]
        )


def test_approx_heavy_accounts_finds_heavy_hitters_within_error_bound(spark, location):
    heavy_hitters = {
        row[:2]: row for row in approx_heavy_accounts(spark, location).collect()
    }
    for side in ("sender", "receiver"):
        counts = run_sql(
            location,
            f"SELECT {side}_account_id AS id, count(*) AS n FROM wallet_transactions WHERE id IS NOT NULL GROUP BY id",
        )
        total = sum(account["n"] for account in counts)
        for account in counts:
            row = heavy_hitters.pop((side, account["id"]), None)
            assert (
                account["n"] >= 0.004 * total if row else account["n"] < 0.005 * total
            )
            assert not row or (
                row.side_rows == total
                and abs(row.estimated_count - account["n"]) <= 0.001 * total
            )
    assert not heavy_hitters


def test_materialized_join_is_reused_until_source_tables_change(
    spark, awkward, tmp_path, output
):
    location = write_tables(tmp_path / "source", **awkward)

    def recomputes_join(job) -> bool:
        result_df = job(spark, output)
        assert_same_rows(result_df, run_sql(location, read_job_sql(job)))
        return "Join" in get_physical_plan(result_df)

    prejoin_warehouse(spark, location, output)
    assert not recomputes_join(analysis_frame) and not recomputes_join(volume_trend)
    backfill_created_at(spark, output, output)
    assert recomputes_join(volume_trend)

    prejoin_warehouse(spark, output, output)
    assert not recomputes_join(volume_trend)
    add_file(tmp_path / "source", "accounts", [{"account_id": 41, "customer_id": 1}])
    assert recomputes_join(analysis_frame)


def test_reports_prune_unused_columns(spark, small_dir):
    plan = get_physical_plan(fraud_by_network(spark, small_dir))
    assert "ReadSchema: struct<transaction_id:bigint,sender_account_id:bigint>" in plan


def test_fraud_filter_and_rank_limit_are_pushed_down(spark, small_dir, as_if_large):
    plan = get_physical_plan(top_fraud_receivers(spark, small_dir))
    assert "EqualTo(is_fraud,true)" in plan
    assert "row_number(), 10, Partial" in plan
