"""Baselines and monitoring that need no fitted model: single-feature metrics, simple rules and feature drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lag, lit, log, when

from walletwatch.functions.arithmetic import finite_or_null, indicator
from walletwatch.functions.balances import sender_drained
from walletwatch.functions.clock import period_start
from walletwatch.functions.literals import create_literal_df
from walletwatch.models.features import WAREHOUSE_CATEGORIES, fraud_label
from walletwatch.operators.metrics import (
    classification_report,
    confusion_counts,
    roc_auc,
    threshold_curve,
)
from walletwatch.plans.frames import labelled_transactions, read_analysable
from walletwatch.registry import job
from walletwatch.session import materialize
from walletwatch.sources.schemas import LEDGER
from walletwatch.sources.store import Store, read_table

NUMERIC_ATTRIBUTES = (
    "amount",
    "hour",
    "day_of_week",
    "month",
    "kyc_level",
    "sim_swap_count",
    "risk_score",
)
# Lower bound on category shares, so the PSI stays finite when a value is missing from one month.
MIN_SHARE = 0.0001


@job
def feature_auc(spark: SparkSession, location: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature as a standalone fraud score."""
    feature_values_df = (
        read_analysable(spark, location)
        .select(
            fraud_label(), *(col(name).cast("double") for name in NUMERIC_ATTRIBUTES)
        )
        .unpivot("label", list(NUMERIC_ATTRIBUTES), "feature", "value")
        .withColumn("value", finite_or_null("value"))
    )
    all_features_df = create_literal_df(
        spark, zip(NUMERIC_ATTRIBUTES), {"feature": "string"}
    )
    auc_df = all_features_df.join(
        roc_auc(feature_values_df, "value", by=["feature"]), "feature", "left"
    )
    return auc_df.fillna(0, ["n_fraud", "n_legit"])


@job
def amount_threshold_curve(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact ROC and precision-recall curves over transaction amounts, to help choose an alert threshold."""
    return threshold_curve(
        labelled_transactions(Store(spark, location)).select("amount", fraud_label()),
        "amount",
    )


@job
def ledger_rule_report(spark: SparkSession, location: str) -> DataFrame:
    """Build a classification report for two simple ledger rules that serve as model baselines."""
    rules = {"drained": sender_drained(), "source_flag": col("isflaggedfraud") == 1}
    predictions_df = (
        read_table(spark, location, LEDGER)
        .select(
            col("isfraud").alias("label"),
            *(indicator(rule).alias(name) for name, rule in rules.items())
        )
        .unpivot("label", list(rules), "rule_name", "prediction")
        .unionByName(
            create_literal_df(spark, zip(rules), {"rule_name": "string"}),
            allowMissingColumns=True,
        )
    )
    return classification_report(
        confusion_counts(predictions_df, col("prediction"), by=["rule_name"]),
        by=["rule_name"],
    )


@job
def feature_drift(spark: SparkSession, location: str) -> DataFrame:
    """Measure each categorical feature's month-over-month drift using the population stability index (PSI)."""
    counts_df = materialize(
        read_analysable(spark, location)
        .withColumn("month_start", period_start("transaction_timestamp", "month"))
        .dropna(subset="month_start")
        .unpivot("month_start", list(WAREHOUSE_CATEGORIES), "feature", "value")
        .groupBy("feature", "value", col("month_start").alias("seen_in"))
        .count()
    )
    window = Window.orderBy("month_start")
    months_df = (
        counts_df.filter(col("feature") == WAREHOUSE_CATEGORIES[0])
        .groupBy(col("seen_in").alias("month_start"))
        .agg(F.sum("count").alias("row_count"))
        .withColumns(
            {
                "previous_month": lag("month_start").over(window),
                "previous_rows": lag("row_count").over(window),
            }
        )
        .dropna()
    )

    def get_share(month_col: str, total_col: str) -> Column:
        observed_share = F.sum(
            when(col("seen_in") == col(month_col), col("count") / col(total_col))
        )
        return greatest(observed_share, lit(MIN_SHARE))

    group_cols = ["feature", "month_start", "previous_month", "row_count"]
    current_share = col("now")
    previous_share = col("before")
    return (
        counts_df.join(
            months_df.withColumn(
                "seen_in", explode(array("month_start", "previous_month"))
            ),
            "seen_in",
        )
        .groupBy(*group_cols, "value")
        .agg(
            get_share("month_start", "row_count").alias("now"),
            get_share("previous_month", "previous_rows").alias("before"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(
                (current_share - previous_share) * log(current_share / previous_share)
            ).alias("psi")
        )
    )
