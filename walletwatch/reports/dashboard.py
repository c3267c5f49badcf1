"""Aggregate tables for the dashboard's volume, hotspot and fraud-type views."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    when,
    zeroifnull,
)

from walletwatch.functions.arithmetic import mean_money, percentage, total_money
from walletwatch.functions.clock import moment, period_start
from walletwatch.operators.joins import in_key_range
from walletwatch.plans.frames import enrich, labelled_transactions, read_analysable
from walletwatch.registry import job
from walletwatch.reports.rates import fraud_counts, fraud_rate
from walletwatch.sources.schemas import ACCOUNTS, TRANSACTIONS
from walletwatch.sources.store import (
    Store,
    Table,
    open_output,
    get_partition_value,
    read_table,
    get_schema_ddl,
)

DASHBOARD = "dashboard"

BASELINE_DAYS = 28
SPIKE_MIN_CASES = 3
SPIKE_FACTOR = 2

# 2**14 registers give a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14


def monthly_aggregate(df: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by month, location, currency and fraud type."""
    return fraud_counts(
        df,
        period_start("transaction_timestamp", "month").alias("month_start"),
        "province",
        "urban_rural",
        "currency",
        "fraud_type",
        total_amount=total_money("amount"),
        fraud_amount=total_money(when(col("is_fraud"), col("amount"))),
    )


@job
def dashboard_refresh(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Publish the dashboard's aggregate table, or refresh a single `month` (YYYY-MM).

    The table is partitioned by month. Refreshing a month joins only that month's transactions and leaves
    the other partitions unchanged.
    """
    output_store = open_output(spark, output)
    df = read_analysable(spark, location)
    retained_partitions = []
    if month:
        month_start = date.fromisoformat(f"{month}-01")
        # IDs are sequential, so filtering on the month's ID range lets the scan skip most of the label table.
        month_df = read_table(spark, location, TRANSACTIONS).filter(
            _in_month(month_start)
        )
        df = df.filter(
            _in_month(month_start) & in_key_range(month_df, "transaction_id")
        )
        existing_partitions = (
            output_store.tables[DASHBOARD].folders
            if DASHBOARD in output_store.tables
            else ()
        )
        retained_partitions = [
            path
            for path in existing_partitions
            if get_partition_value(path) != month_start.isoformat()
        ]

    monthly_df = monthly_aggregate(df)
    new_partitions = output_store.write_parts(DASHBOARD, monthly_df, col("month_start"))
    output_store.commit(
        replace={
            DASHBOARD: Table(
                get_schema_ddl(monthly_df),
                (*retained_partitions, *new_partitions.values()),
            )
        }
    )
    return output_store.read(DASHBOARD)


def _in_month(month_start: date) -> Column:
    next_month = (month_start + timedelta(days=31)).replace(day=1)
    timestamp = col("transaction_timestamp")
    return (timestamp >= moment(month_start.isoformat())) & (
        timestamp < moment(next_month.isoformat())
    )


def _explode_periods(daily_df: DataFrame, *grains: str) -> DataFrame:
    """Expand each row of a daily aggregate into one row per time grain, with its period start."""
    period_starts = [period_start("day", grain).alias(grain) for grain in grains]
    return daily_df.unpivot(
        daily_df.drop("day").columns, period_starts, "grain", "period_start"
    )


def _with_day(df: DataFrame) -> DataFrame:
    timestamp_col = "transaction_timestamp"
    return df.filter(col(timestamp_col).isNotNull()).withColumn(
        "day", period_start(timestamp_col, "day")
    )


@job
def volume_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compute the daily and monthly count, total amount and fraud rate of labelled transactions per currency."""
    transactions_df = _with_day(labelled_transactions(Store(spark, location)))
    daily_df = fraud_counts(
        transactions_df, "day", "currency", total_amount=F.sum("amount")
    )
    return (
        _explode_periods(daily_df, "day", "month")
        .groupBy("grain", "period_start", "currency")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("fraud_cases").alias("fraud_cases"),
            total_money("total_amount").alias("total_amount"),
        )
        .select("*", fraud_rate())
    )


@job
def fraud_vector_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarise the case count, share of all cases and amounts per fraud type and currency."""
    share = percentage(col("cases"), F.sum("cases").over(Window.partitionBy()))
    return (
        labelled_transactions(Store(spark, location))
        .filter("is_fraud")
        .groupBy("fraud_type", "currency")
        .agg(
            count("*").alias("cases"),
            total_money("amount").alias("total_amount"),
            mean_money("amount").alias("avg_amount"),
        )
        .select(
            "fraud_type",
            "currency",
            "cases",
            share.alias("share_pct"),
            "total_amount",
            "avg_amount",
        )
    )


@job
def daily_fraud_spikes(spark: SparkSession, location: str) -> DataFrame:
    """Flag days on which a province has at least 3 fraud cases and over twice its trailing 28-day fraud rate."""
    daily_df = fraud_counts(
        _with_day(read_analysable(spark, location)),
        "province",
        col("day").alias("tx_date"),
    )
    baseline_window = (
        Window.partitionBy("province")
        .orderBy(unix_date("tx_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    # Compare the rates by cross-multiplying. Use decimals because the products can overflow 64-bit integers.
    cases, baseline_cases = (
        col(name).cast("decimal(18,0)") for name in ("fraud_cases", "baseline_fraud")
    )
    total = col("total_transactions")
    baseline_total = col("baseline_transactions")
    exceeds_threshold = cases * baseline_total > SPIKE_FACTOR * baseline_cases * total
    return daily_df.withColumns(
        {
            "baseline_transactions": zeroifnull(
                F.sum("total_transactions").over(baseline_window)
            ),
            "baseline_fraud": zeroifnull(F.sum("fraud_cases").over(baseline_window)),
        }
    ).withColumn("is_spike", (cases >= SPIKE_MIN_CASES) & exceeds_threshold)


@job
def approx_active_senders(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct sender accounts per network by day, month and year.

    Builds one HyperLogLog sketch per day and network, then merges them for the monthly and yearly estimates.
    """
    warehouse = Store(spark, location)
    networks_df = warehouse.read(ACCOUNTS).select(
        col("account_id").alias("sender_account_id"), "network"
    )
    daily_df = (
        enrich(
            _with_day(warehouse.read(TRANSACTIONS)),
            warehouse,
            networks_df,
            "sender_account_id",
        )
        .groupBy("day", "network")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("sender_account_id", SKETCH_LOG_REGISTERS).alias("senders"),
        )
    )
    return (
        _explode_periods(daily_df, "day", "month", "year")
        .groupBy("grain", "period_start", "network")
        .agg(
            F.sum("rows").alias("total_transactions"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("active_senders"),
        )
    )
