"""Amount distributions of fraudulent and legitimate transactions."""

from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, when

from walletwatch.functions.arithmetic import MONEY_TYPE, mean_money
from walletwatch.functions.draws import DEFAULT_SEED
from walletwatch.functions.literals import create_literal_df
from walletwatch.operators.quantiles import exact_quantile
from walletwatch.operators.sampling import exact_sample
from walletwatch.plans.frames import read_analysable
from walletwatch.registry import job
from walletwatch.session import map_concurrently, materialize

HISTOGRAM_BINS = 50
HISTOGRAM_LIMIT = 500
SAMPLE_SIZE = 5_000


def summarise_amounts(rows: DataFrame) -> DataFrame:
    """Return the row count and the mean, exact median and maximum amount per class. Scans `rows` several times."""

    def compute_median(is_fraud: bool) -> Column:
        median = exact_quantile(
            rows.filter(col("is_fraud") == is_fraud), "amount", Fraction(1, 2)
        )
        return lit(median).cast(MONEY_TYPE)

    fraud_median, legitimate_median = map_concurrently(
        rows.sparkSession, compute_median, (True, False)
    )
    return rows.groupBy("is_fraud").agg(
        count("*").alias("count"),
        mean_money("amount").alias("avg_amount"),
        when(col("is_fraud"), fraud_median)
        .otherwise(legitimate_median)
        .alias("med_amount"),
        F.max("amount").alias("max_amount"),
    )


def bin_amounts(
    rows: DataFrame, bins: int = HISTOGRAM_BINS, limit: int = HISTOGRAM_LIMIT
) -> DataFrame:
    """Count rows per class in `bins` bins with centres evenly spaced from 0 to `limit`, including empty bins.

    Upper bin edges are inclusive. Bins are assigned using integer cents to avoid rounding errors at the edges.
    """
    cents = (col("amount") * 100).cast("bigint")
    limit_cents = limit * 100
    bin_index = call_function(
        "div", 2 * (bins - 1) * cents + limit_cents - 1, lit(2 * limit_cents)
    )
    binned_df = rows.filter(col("amount").between(0, limit)).select(
        "is_fraud", bin_index.cast("int").alias("bin"), "amount"
    )
    class_bin_pairs = product((False, True), range(bins))
    all_bins_df = create_literal_df(
        rows.sparkSession, class_bin_pairs, {"is_fraud": "boolean", "bin": "int"}
    )
    return (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("is_fraud", "bin")
        .agg(
            (col("bin") * (limit / (bins - 1))).alias("bin_centre"),
            count("amount").alias("row_count"),
        )
    )


@job
def amount_summary(spark: SparkSession, location: str) -> DataFrame:
    """Compare count, mean, exact median and maximum amount between fraud and legitimate transactions."""
    return summarise_amounts(
        materialize(read_analysable(spark, location).select("is_fraud", "amount"))
    )


@job
def amount_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Count fraud and legitimate transactions in 50 amount bins from 0 to 500."""
    return bin_amounts(read_analysable(spark, location))


@job
def sample_exact(
    spark: SparkSession,
    location: str,
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible random sample of analysable transactions for plotting and inspection."""
    transactions_df = read_analysable(spark, location).select(
        "transaction_id",
        "sender_account_id",
        "transaction_timestamp",
        "amount",
        "is_fraud",
    )
    return exact_sample(transactions_df, "transaction_id", size, seed)
