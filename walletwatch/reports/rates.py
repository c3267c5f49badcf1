"""Fraud rates overall and by location, network, hour and customer risk."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide, when

from walletwatch.functions.arithmetic import (
    MONEY_TYPE,
    finite_or_null,
    holds,
    percentage,
    rounded_percentage,
    rounded_ratio,
)
from walletwatch.operators.ranking import position
from walletwatch.plans.frames import (
    analysable_totals,
    analysable_transactions,
    read_analysable,
    with_device_flag,
)
from walletwatch.registry import job
from walletwatch.sources.schemas import TRANSACTIONS
from walletwatch.sources.store import Store


def _count_aggregates() -> dict[str, Column]:
    return {"total_transactions": count("*"), "fraud_cases": count_if("is_fraud")}


def _fraud_amount_aggregates() -> dict[str, Column]:
    amount = when(col("is_fraud"), col("amount"))
    return {"fraud_amount": F.sum(amount), "fraud_cases_with_amount": count(amount)}


def fraud_counts(rows: DataFrame, *keys: Column | str, **measures: Column) -> DataFrame:
    """Group by `keys` and compute `total_transactions`, `fraud_cases` and any additional `measures`."""
    return rows.groupBy(*keys).agg(
        *(
            measure.alias(name)
            for name, measure in (_count_aggregates() | measures).items()
        )
    )


def fraud_rate(rounded: bool = False) -> Column:
    """Return the fraud rate as a percentage, computed from the output columns of `fraud_counts`."""
    percentage_fn = rounded_percentage if rounded else percentage
    return percentage_fn(col("fraud_cases"), col("total_transactions")).alias(
        "fraud_rate"
    )


def rank_by_fraud_rate(
    counts_df: DataFrame, *keys: str, **measures: Column
) -> DataFrame:
    """Rank the output of `fraud_counts` by rounded fraud rate, descending, and include any additional `measures`."""
    return (
        counts_df.withColumns(measures)
        .select(*keys, *_count_aggregates(), fraud_rate(rounded=True), *measures)
        .withColumn("position", position("fraud_rate", keys))
        .orderBy("position")
    )


def _rank_provinces(counts_df: DataFrame) -> DataFrame:
    mean_amount = rounded_ratio(
        col("fraud_amount"), col("fraud_cases_with_amount")
    ).cast(MONEY_TYPE)
    return rank_by_fraud_rate(counts_df, "province", avg_fraud_amount=mean_amount)


def _rank_networks(counts_df: DataFrame) -> DataFrame:
    ranked_df = rank_by_fraud_rate(counts_df, "network")
    return ranked_df.withColumnsRenamed(
        {"total_transactions": "total", "fraud_cases": "fraud"}
    )


def province_rates(rows: DataFrame) -> DataFrame:
    """Rank provinces by fraud rate and include their mean fraud amount."""
    return _rank_provinces(fraud_counts(rows, "province", **_fraud_amount_aggregates()))


def network_rates(rows: DataFrame) -> DataFrame:
    """Rank networks by fraud rate."""
    return _rank_networks(fraud_counts(rows, "network"))


def hourly_rates(rows: DataFrame) -> DataFrame:
    """Return the unrounded fraud rate for each hour present in the data."""
    return fraud_counts(rows, "hour").select("*", fraud_rate())


@job
def fraud_overview(spark: SparkSession, location: str) -> DataFrame:
    """Count analysable transactions, the fraud cases among them, and excluded transactions."""
    warehouse = Store(spark, location)
    source_count = warehouse.read(TRANSACTIONS).agg(count("*")).scalar()
    return analysable_totals(warehouse, [], _count_aggregates()).select(
        "*",
        fraud_rate(rounded=True),
        (source_count - col("total_transactions")).alias("excluded_transactions"),
    )


@job
def fraud_by_province(spark: SparkSession, location: str) -> DataFrame:
    """Rank sender provinces by fraud rate, with transaction volume and mean fraud amount."""
    return _rank_provinces(
        analysable_totals(
            Store(spark, location),
            ["province"],
            _count_aggregates() | _fraud_amount_aggregates(),
        )
    )


@job
def fraud_by_network(spark: SparkSession, location: str) -> DataFrame:
    """Rank mobile networks by the fraud rate of their accounts' outgoing transactions."""
    return _rank_networks(
        analysable_totals(Store(spark, location), ["network"], _count_aggregates())
    )


@job
def fraud_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Compute the fraud rate for each hour of the day."""
    return hourly_rates(read_analysable(spark, location))


@job
def geographic_hotspots(spark: SparkSession, location: str) -> DataFrame:
    """Rank the urban and rural areas of all provinces by fraud rate, with their mean prior risk score."""
    area_cols = ("province", "urban_rural")
    risk = finite_or_null("risk_score")
    weight = col("total_transactions")
    risk_counts_df = analysable_totals(
        Store(spark, location), [*area_cols, "risk_score"], _count_aggregates()
    )
    mean_risk = try_divide(F.sum(risk * weight), F.sum(when(risk.isNotNull(), weight)))
    counts_df = risk_counts_df.groupBy(*area_cols).agg(
        *(F.sum(name).alias(name) for name in _count_aggregates()),
        mean_risk.alias("mean_risk")
    )
    return rank_by_fraud_rate(counts_df, *area_cols, avg_risk_score=col("mean_risk"))


@job
def sim_swap_kyc_risk(spark: SparkSession, location: str) -> DataFrame:
    """Compute the fraud rate for each combination of KYC level, SIM swap history and device flag.

    `lift` is the segment's fraud rate divided by the overall fraud rate.
    """
    warehouse = Store(spark, location)
    transactions_df = with_device_flag(
        analysable_transactions(warehouse), warehouse
    ).withColumns(
        {
            "sim_swap_risk": holds(col("sim_swap_count") > 0),
            "device_flagged": holds(col("device_flagged")),
        }
    )
    segment_cols = ("kyc_level", "sim_swap_risk", "device_flagged")
    global_window = Window.partitionBy()
    overall_rate = percentage(
        F.sum("fraud_cases").over(global_window),
        F.sum("total_transactions").over(global_window),
    )
    return (
        fraud_counts(
            transactions_df, *segment_cols, customer_count=count_distinct("customer_id")
        )
        .select(
            *segment_cols,
            "total_transactions",
            "customer_count",
            "fraud_cases",
            fraud_rate()
        )
        .withColumn("lift", try_divide("fraud_rate", overall_rate))
    )
