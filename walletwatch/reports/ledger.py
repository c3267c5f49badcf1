"""Amount percentiles and reconciliation checks for the balance ledger."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from walletwatch.functions.arithmetic import finite_or_null
from walletwatch.functions.balances import (
    LEDGER_NUMERIC_COLUMNS,
    receiver_balance_error,
    receiver_was_empty,
    sender_drained,
    sender_balance_error,
)
from walletwatch.operators.quantiles import exact_quantile
from walletwatch.registry import job
from walletwatch.session import coalesce_for_aggregation
from walletwatch.sources.schemas import LEDGER
from walletwatch.sources.store import read_table

LARGE_AMOUNT_QUANTILE = Fraction(95, 100)
BALANCE_TOLERANCE = 0.005
ESTIMATED_PERCENTILES = (50, 95, 99)
# The sketch's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_500


def large_amount_threshold(ledger_df: DataFrame) -> float | None:
    """Return the exact 95th percentile amount, above which a ledger row is considered large."""
    return exact_quantile(ledger_df, "amount", LARGE_AMOUNT_QUANTILE)


@job
def ledger_amount_quantile(spark: SparkSession, location: str) -> DataFrame:
    """Compute the exact 95th percentile of ledger amounts and count the rows and fraud cases above it."""
    ledger_df = read_table(spark, location, LEDGER)
    threshold = lit(large_amount_threshold(ledger_df)).cast("double")
    is_large = finite_or_null("amount") > threshold
    return ledger_df.agg(
        count(finite_or_null("amount")).alias("n"),
        threshold.alias("threshold"),
        count_if(is_large).alias("large_rows"),
        count_if(is_large & (col("isfraud") == 1)).alias("large_fraud_rows"),
    )


@job
def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and upper percentiles of ledger amounts, overall and per type, in one scan."""
    probabilities = [percentile / 100 for percentile in ESTIMATED_PERCENTILES]
    estimates = map_from_arrays(lit(list(ESTIMATED_PERCENTILES)), "estimates")
    return (
        coalesce_for_aggregation(read_table(spark, location, LEDGER))
        .filter(finite_or_null("amount").isNotNull())
        .rollup("type")
        .agg(
            when(grouping("type") == 1, "all").otherwise("type").alias("scope"),
            count("*").alias("n"),
            percentile_approx("amount", probabilities, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", explode(estimates).alias("percentile", "estimate"))
        .select("scope", "type", "percentile", "n", "estimate")
    )


@job
def ledger_balance_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count balance mismatches, drained senders and zero-balance receivers per ledger type and fraud label.

    Rows with a null or non-finite numeric value are counted as incomplete and excluded from the other checks.
    """
    is_complete = lit(True)
    for name in LEDGER_NUMERIC_COLUMNS:
        is_complete &= finite_or_null(name).isNotNull()
    return (
        read_table(spark, location, LEDGER)
        .groupBy("type", "isfraud")
        .agg(
            count("*").alias("row_count"),
            count_if(~is_complete).alias("incomplete_rows"),
            count_if(
                is_complete & (F.abs(sender_balance_error()) > BALANCE_TOLERANCE)
            ).alias("orig_mismatches"),
            count_if(
                is_complete & (F.abs(receiver_balance_error()) > BALANCE_TOLERANCE)
            ).alias("dest_mismatches"),
            count_if(is_complete & sender_drained()).alias("drained_rows"),
            count_if(is_complete & receiver_was_empty()).alias("empty_dest_rows"),
        )
    )
