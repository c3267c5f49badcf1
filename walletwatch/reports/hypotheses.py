"""Significance tests comparing fraudulent and legitimate transactions."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from walletwatch.functions.clock import PEAK_HOURS
from walletwatch.functions.literals import create_literal_df
from walletwatch.operators.significance import (
    anova,
    chi_square,
    pairwise_welch_tests,
    welch_test,
)
from walletwatch.plans.frames import read_analysable
from walletwatch.registry import job

SCREENED_ATTRIBUTES = (
    "currency",
    "transaction_type",
    "channel",
    "hour",
    "network",
    "kyc_level",
    "province",
    "urban_rural",
)


def _with_peak_flag(rows: DataFrame) -> DataFrame:
    return rows.withColumn("is_peak_hour", col("hour").isin(*PEAK_HOURS))


def _class_summaries() -> list[Column]:
    aliases = {
        "a.n": "n_fraud",
        "b.n": "n_legit",
        "a.mean": "mean_fraud",
        "b.mean": "mean_legit",
    }
    return [col(field).alias(name) for field, name in aliases.items()]


def peak_table(rows: DataFrame) -> DataFrame:
    """Build the 2x2 contingency table of peak hour by fraud label, with expected counts under independence."""
    cells = (
        struct(
            lit(is_peak).alias("is_peak_hour"),
            lit(is_fraud).alias("is_fraud"),
            count_if(
                (col("is_peak_hour") == is_peak) & (col("is_fraud") == is_fraud)
            ).alias("observed"),
        )
        for is_peak, is_fraud in product((False, True), repeat=2)
    )
    hour_total, class_total, grand_total = (
        F.sum("observed").over(Window.partitionBy(*keys))
        for keys in (["is_peak_hour"], ["is_fraud"], [])
    )
    return (
        _with_peak_flag(rows)
        .agg(array(*cells).alias("cells"))
        .select(inline("cells"))
        .withColumn(
            "expected", try_divide(hour_total.cast("double") * class_total, grand_total)
        )
    )


def compare_class_amounts(rows: DataFrame) -> DataFrame:
    """Run Welch's t-test on the difference in mean amount (fraud minus legitimate)."""
    return welch_test(rows, "amount", "is_fraud").select(
        *_class_summaries(),
        "t_statistic",
        "df",
        "p_value",
        "ci_low",
        "ci_high",
        "reject_null"
    )


def compare_peak_hours(rows: DataFrame) -> DataFrame:
    """Run a chi-square test of independence between peak hours and fraud. The test is non-directional."""
    return chi_square(_with_peak_flag(rows), "is_peak_hour", "is_fraud").select(
        "n",
        "statistic",
        col("df").cast("int"),
        "p_value",
        "min_expected",
        "reject_null",
    )


def compare_fraud_types(rows: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of fraud amounts by fraud type."""
    return anova(rows.filter("is_fraud"), "amount", "fraud_type")


@job
def peak_contingency(spark: SparkSession, location: str) -> DataFrame:
    """Cross-tabulate peak hours against fraud, with expected counts."""
    return peak_table(read_analysable(spark, location))


@job
def welch_t_test(spark: SparkSession, location: str) -> DataFrame:
    """Test for a difference between mean fraud and legitimate amounts, with a 95% confidence interval."""
    return compare_class_amounts(read_analysable(spark, location))


@job
def chi_square_test(spark: SparkSession, location: str) -> DataFrame:
    """Test whether fraud is independent of peak hours."""
    return compare_peak_hours(read_analysable(spark, location))


@job
def anova_one_way(spark: SparkSession, location: str) -> DataFrame:
    """Test whether mean amounts differ between fraud types."""
    return compare_fraud_types(read_analysable(spark, location))


@job
def welch_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Run Welch's t-test on amounts per province and currency, to avoid confounding from pooled segments."""
    segment_cols = ["province", "currency"]
    return welch_test(
        read_analysable(spark, location), "amount", "is_fraud", by=segment_cols
    ).select(
        *segment_cols,
        *_class_summaries(),
        "t_statistic",
        "df",
        "p_value",
        "reject_null"
    )


@job
def chi_square_screen(spark: SparkSession, location: str) -> DataFrame:
    """Test each categorical attribute for association with fraud in a single scan."""
    levels_df = (
        read_analysable(spark, location)
        .select(
            "is_fraud",
            *(col(attribute).cast("string") for attribute in SCREENED_ATTRIBUTES)
        )
        .unpivot("is_fraud", list(SCREENED_ATTRIBUTES), "attribute", "level")
    )
    attributes_df = create_literal_df(
        spark, zip(SCREENED_ATTRIBUTES), {"attribute": "string"}
    )
    levels_df = levels_df.unionByName(attributes_df, allowMissingColumns=True)
    return chi_square(levels_df, "level", "is_fraud", by=["attribute"]).drop(
        "min_expected"
    )


@job
def fraud_type_pairwise_tests(spark: SparkSession, location: str) -> DataFrame:
    """Test which pairs of fraud types differ in mean amount, with Holm correction for multiple comparisons."""
    return pairwise_welch_tests(
        read_analysable(spark, location).filter("is_fraud"), "amount", "fraud_type"
    ).select(
        col("group_a").alias("type_a"),
        col("group_b").alias("type_b"),
        col("a.n").alias("n_a"),
        col("b.n").alias("n_b"),
        "mean_difference",
        "t_statistic",
        "df",
        "p_value",
        "p_holm",
        "reject_null",
    )
