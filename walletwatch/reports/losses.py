"""Fraud losses converted to USD at the exchange rate as of each transaction date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last, max_by, when, zeroifnull

from walletwatch.functions.clock import period_start
from walletwatch.operators.joins import lookup_join
from walletwatch.plans.frames import labelled_transactions
from walletwatch.registry import job
from walletwatch.session import materialize
from walletwatch.sources.schemas import EXCHANGE_RATES
from walletwatch.sources.store import Store

DOLLAR = "USD"


def forward_fill_rates(days_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Forward-fill the latest positive `usd_per_unit` for each `currency` and `day` in `days_df` or `quotes_df`.

    Same-day quotes are deduplicated to the last published (highest `rate_id`), so the window has one row per day.
    """
    valid_quotes_df = quotes_df.filter(col("usd_per_unit") > 0).withColumnRenamed(
        "rate_date", "day"
    )
    calendar_df = valid_quotes_df.unionByName(
        days_df.select("currency", "day"), allowMissingColumns=True
    )
    fill_window = Window.partitionBy("currency").orderBy("day")
    return (
        calendar_df.dropna(subset=["currency", "day"])
        .groupBy("currency", "day")
        .agg(max_by("usd_per_unit", "rate_id").alias("quoted"))
        .select(
            "currency",
            "day",
            last("quoted", ignorenulls=True).over(fill_window).alias("usd_per_unit"),
        )
    )


@job
def fraud_loss_in_one_currency(spark: SparkSession, location: str) -> DataFrame:
    """Sum fraud losses in USD per month and fraud type, and count the cases that cannot be converted."""
    warehouse = Store(spark, location)
    day = period_start("transaction_timestamp", "day").alias("day")
    fraud_df = labelled_transactions(warehouse).filter("is_fraud")
    cases_df = materialize(
        fraud_df.select("transaction_id", "currency", day, "amount", "fraud_type")
    )
    rates_df = materialize(forward_fill_rates(cases_df, warehouse.read(EXCHANGE_RATES)))

    amount = col("amount")
    loss_usd = when(col("currency") == DOLLAR, amount).otherwise(
        F.round(amount * col("usd_per_unit"), 2)
    )
    return (
        lookup_join(
            cases_df, rates_df, ["currency", "day"], "left", spread_by="transaction_id"
        )
        .groupBy(period_start("day", "month").alias("month_start"), "fraud_type")
        .agg(
            count("*").alias("fraud_cases"),
            count_if(loss_usd.isNull()).alias("unconverted_cases"),
            zeroifnull(F.sum(loss_usd)).cast("decimal(38,2)").alias("loss_usd"),
        )
    )
