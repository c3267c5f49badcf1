"""Tests that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.tables import run_sql
from walletwatch.registry import all_jobs
from walletwatch.sql_text import has_sql, read_job_sql

# The end-to-end run trains four models, so it is checked against its SQL only once, in its own tests.
JOBS = {
    name: job
    for name, job in all_jobs().items()
    if has_sql(job) and name != "end_to_end_run"
}
JOBS_WITH_SIZE_CHECKS = (
    "warehouse_feature_matrix",
    "feed_reconciliation",
    "label_upsert",
    "remove_reloaded_transactions",
    "shared_devices",
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare(spark, name: str, location: str) -> list[dict]:
    result_df = JOBS[name](spark, location)
    expected = run_sql(location, read_job_sql(JOBS[name]))
    assert_same_rows(result_df, expected)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
    assert all(list(row) == result_df.columns for row in expected[:1])
    return expected


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons four at a time, since a single one leaves most cores idle on small tables."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            compare, spark, name, request.getfixturevalue(tables)
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SIZE_CHECKS)
def test_job_matches_reference_sql_without_broadcasts(
    spark, awkward_dir, as_if_large, name
):
    compare(spark, name, awkward_dir)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    rows = comparisons[name, tables].result()
    assert (
        rows or tables != "awkward_dir"
    ), "the awkward tables should give every job something to find"
