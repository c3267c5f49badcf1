"""Job that builds and publishes the full statistical fraud report."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from walletwatch.plans.frames import read_analysable
from walletwatch.registry import job
from walletwatch.reports.amounts import bin_amounts, summarise_amounts
from walletwatch.reports.hypotheses import (
    compare_class_amounts,
    compare_fraud_types,
    compare_peak_hours,
    peak_table,
)
from walletwatch.reports.rates import hourly_rates, network_rates, province_rates
from walletwatch.session import map_concurrently, materialize
from walletwatch.sources.store import open_output

logger = logging.getLogger(__name__)

REPORT_COLUMNS = ("amount", "hour", "network", "province", "is_fraud", "fraud_type")
TEST_RESULTS = "test_results"
SECTIONS = {
    "amount_summary": summarise_amounts,
    "fraud_by_province": province_rates,
    "fraud_by_network": network_rates,
    "fraud_by_hour": hourly_rates,
    "peak_contingency": peak_table,
    "amount_histogram": bin_amounts,
    "welch_t_test": compare_class_amounts,
    "chi_square_test": compare_peak_hours,
    "anova_one_way": compare_fraud_types,
}


@job
def statistical_report(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish the summaries, chart data and three hypothesis tests, and return the test results.

    The warehouse tables are joined once and projected to REPORT_COLUMNS. All tables in SECTIONS are
    computed from that result and committed to `output` atomically.
    """
    output_store = open_output(spark, output)
    joined_df = materialize(read_analysable(spark, location).select(*REPORT_COLUMNS))
    row_count = joined_df.count()
    logger.info("reporting on %d joined transactions", row_count)

    written_tables = map_concurrently(
        spark,
        lambda name: output_store.write(name, SECTIONS[name](joined_df)),
        SECTIONS,
    )
    sections = dict(zip(SECTIONS, written_tables))
    results_table = output_store.write(
        TEST_RESULTS,
        _combine_test_results(
            {name: table.read(spark) for name, table in sections.items()}
        ),
    )
    output_store.commit(
        replace={**sections, TEST_RESULTS: results_table},
        marks={"joined_rows": row_count},
    )
    return output_store.read(TEST_RESULTS)


def _combine_test_results(sections: Mapping[str, DataFrame]) -> DataFrame:
    result_dfs = [
        _format_test_result(
            sections["welch_t_test"],
            "welch_t",
            col("n_fraud") + col("n_legit"),
            "t_statistic",
            "df",
        ),
        _format_test_result(
            sections["chi_square_test"], "chi_square", col("n"), "statistic", "df"
        ),
        _format_test_result(
            sections["anova_one_way"],
            "anova",
            col("n"),
            "f_statistic",
            "df_between",
            "df_within",
        ),
    ]
    return reduce(DataFrame.unionByName, result_dfs)


def _format_test_result(
    result_df: DataFrame,
    test_name: str,
    n: Column,
    statistic_col: str,
    dof1_col: str,
    dof2_col: str | None = None,
) -> DataFrame:
    has_statistic = col(statistic_col).isNotNull()
    return result_df.select(
        lit(test_name).alias("test_name"),
        n.alias("n"),
        col(statistic_col).alias("statistic"),
        when(has_statistic, col(dof1_col)).cast("double").alias("df1"),
        when(has_statistic, col(dof2_col) if dof2_col else None)
        .cast("double")
        .alias("df2"),
        "p_value",
        "reject_null",
    )
