"""Feature engineering for warehouse transactions and ledger rows.

Fitting (category codes and the large-amount threshold) is separate from transformation, so new rows
get exactly the same features that a model was trained on.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when, xxhash64

from walletwatch.functions import balances
from walletwatch.functions.arithmetic import finite_or_null, indicator
from walletwatch.functions.clock import WEEKEND_DAYS, extract_time_parts
from walletwatch.operators.encoding import apply_codes, fit_codes
from walletwatch.plans.frames import (
    analysable_transactions,
    enrich,
    senders,
    with_device_flag,
)
from walletwatch.registry import job
from walletwatch.reports.ledger import large_amount_threshold
from walletwatch.session import materialize, run_concurrently
from walletwatch.sources.schemas import LEDGER
from walletwatch.sources.store import Store, read_table

WAREHOUSE_CATEGORIES = (
    "currency",
    "transaction_type",
    "channel",
    "network",
    "urban_rural",
)
WAREHOUSE_FEATURES = (
    "amount",
    "hour",
    "day_of_week",
    "month",
    "kyc_level",
    "sim_swap_count",
    "location_risk",
    "is_weekend",
    "sim_swap_risk",
    "currency_encoded",
    "transaction_type_encoded",
    "channel_encoded",
    "network_encoded",
    "urban_rural_encoded",
    "device_flagged_encoded",
)

LEDGER_CATEGORIES = ("type",)
LEDGER_FEATURES = (
    *balances.LEDGER_NUMERIC_COLUMNS,
    "balance_error_orig",
    "balance_error_dest",
    "orig_account_drained",
    "is_large_transaction",
    "dest_was_empty",
    "hour",
    "is_peak_hour",
    "type_encoded",
)

# A null in any of these columns produces a null feature.
_REQUIRED_INPUTS = (
    "transaction_timestamp",
    "amount",
    "kyc_level",
    "sim_swap_count",
    "risk_score",
    *WAREHOUSE_CATEGORIES,
)


@dataclass(frozen=True)
class FeatureMatrix:
    """Rows with `features` and a binary `label`, all nullable, plus the fitted preprocessing state."""

    rows: DataFrame
    features: Sequence[str]
    codes: DataFrame
    key: str | None = None
    large_amount: float | None = None

    def complete(self) -> DataFrame:
        """Return the rows usable for training: those with no null feature or label."""
        return self.rows.dropna(subset=[*self.features, "label"])

    def incomplete(self) -> DataFrame:
        """Return the key, features and label of rows with a null feature or label."""
        columns = [*self.features, "label"]
        has_null = reduce(operator.or_, map(isnull, columns))
        return self.rows.filter(has_null).select(
            *([self.key] if self.key else []), *columns
        )

    def examples(self, *passthrough_cols: str) -> DataFrame:
        """Return the features, label and `passthrough_cols` of complete rows, with the key or a hash as `row_id`."""
        columns = [*self.features, "label"]
        row_id = col(self.key) if self.key else xxhash64(*columns)
        return self.complete().select(
            *columns, *passthrough_cols, row_id.alias("row_id")
        )


def fraud_label() -> Column:
    """Return `is_fraud` as a 0/1 column named `label`."""
    return indicator(col("is_fraud")).alias("label")


def with_warehouse_features(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add WAREHOUSE_FEATURES to transactions already enriched with sender details and the device flag."""
    encoded = apply_codes(df, codes, WAREHOUSE_CATEGORIES, spread_by="transaction_id")
    return encoded.withColumns(extract_time_parts("transaction_timestamp")).withColumns(
        {
            "amount": col("amount").cast("double"),
            "location_risk": finite_or_null("risk_score"),
            "is_weekend": indicator(col("day_of_week").isin(*WEEKEND_DAYS)),
            "sim_swap_risk": indicator(col("sim_swap_count") > 0),
            "device_flagged_encoded": indicator(col("device_flagged")),
        }
    )


def build_transaction_features(
    transactions: DataFrame,
    warehouse: Store,
    codes: DataFrame,
    known_senders: DataFrame | None = None,
) -> DataFrame:
    """Compute WAREHOUSE_FEATURES for batch or streaming transactions. Unknown senders yield null sender features.

    Streaming callers should pass materialized `senders` as `known_senders` to avoid rebuilding them every micro-batch.
    """
    sender_details = senders(warehouse) if known_senders is None else known_senders
    enriched = enrich(
        transactions, warehouse, sender_details, "sender_account_id", "left"
    )
    return with_warehouse_features(with_device_flag(enriched, warehouse), codes)


def with_ledger_features(
    ledger: DataFrame, codes: DataFrame, amount_threshold: float | None
) -> DataFrame:
    """Add LEDGER_FEATURES and the label to ledger rows."""
    cleaned = ledger.withColumns(
        {name: finite_or_null(name) for name in balances.LEDGER_NUMERIC_COLUMNS}
    )
    return apply_codes(
        cleaned, codes, LEDGER_CATEGORIES, spread_by="amount"
    ).withColumns(
        {
            "balance_error_orig": balances.sender_balance_error(),
            "balance_error_dest": balances.receiver_balance_error(),
            "orig_account_drained": indicator(balances.sender_drained()),
            "is_large_transaction": indicator(col("amount") > lit(amount_threshold)),
            "dest_was_empty": indicator(balances.receiver_was_empty()),
            "hour": balances.step_hour(),
            "is_peak_hour": indicator(balances.is_night_hour()),
            "label": when(col("isfraud").isin(0, 1), col("isfraud")),
        }
    )


def build_warehouse_matrix(warehouse: Store) -> FeatureMatrix:
    """Build the feature matrix for all analysable transactions. The warehouse joins run only once."""
    joined = with_device_flag(analysable_transactions(warehouse), warehouse)
    df = materialize(
        joined.select(
            "transaction_id",
            *_REQUIRED_INPUTS,
            "province",
            "device_flagged",
            fraud_label()
        )
    )
    codes = materialize(fit_codes(df, WAREHOUSE_CATEGORIES))
    return FeatureMatrix(
        with_warehouse_features(df, codes),
        WAREHOUSE_FEATURES,
        codes,
        key="transaction_id",
    )


def get_complete_transactions(warehouse: Store) -> DataFrame:
    """Return the transaction_id and label of the complete rows of `build_warehouse_matrix`, without building it."""
    df = analysable_transactions(warehouse).withColumn(
        "risk_score", finite_or_null("risk_score")
    )
    return df.dropna(subset=_REQUIRED_INPUTS).select("transaction_id", fraud_label())


def build_ledger_matrix(ledger: DataFrame) -> FeatureMatrix:
    """Build the feature matrix for all ledger rows."""
    codes, amount_threshold = run_concurrently(
        ledger.sparkSession,
        lambda: materialize(fit_codes(ledger, LEDGER_CATEGORIES)),
        lambda: large_amount_threshold(ledger),
    )
    features_df = with_ledger_features(ledger, codes, amount_threshold)
    return FeatureMatrix(
        features_df, LEDGER_FEATURES, codes, large_amount=amount_threshold
    )


@job
def category_codes(spark: SparkSession, location: str) -> DataFrame:
    """Build the lookup tables that encode the categorical warehouse and ledger columns."""
    warehouse = Store(spark, location)
    warehouse_codes = fit_codes(
        analysable_transactions(warehouse), WAREHOUSE_CATEGORIES
    )
    return warehouse_codes.unionByName(
        fit_codes(warehouse.read(LEDGER), LEDGER_CATEGORIES)
    )


@job
def warehouse_feature_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Build the 15 model features and the label for every analysable transaction."""
    return build_warehouse_matrix(Store(spark, location)).rows.select(
        "transaction_id", *WAREHOUSE_FEATURES, "label"
    )


@job
def ledger_feature_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Build the 13 balance and timing features and the label for every ledger row."""
    return build_ledger_matrix(read_table(spark, location, LEDGER)).rows.select(
        *LEDGER_FEATURES, "label"
    )
