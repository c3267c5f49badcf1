"""Synthetic categories and labels for stored transactions, used to test reports and models. No shuffle is needed."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from walletwatch.functions.arithmetic import holds
from walletwatch.functions.draws import DEFAULT_SEED, KeyedRandom
from walletwatch.registry import job
from walletwatch.sources.schemas import TRANSACTIONS
from walletwatch.sources.store import read_table


class FraudRisk(NamedTuple):
    """The fraud rate and possible fraud types for a transaction type."""

    rate: float
    fraud_types: Sequence[str]


NO_FRAUD = "none"
# Market channel shares, and fraud rates and fraud types by transaction type.
CHANNEL_SHARES = {"USSD": 0.55, "app": 0.30, "agent": 0.15}
FRAUD_RISKS = {
    "send_money": FraudRisk(0.03, ("wrong_number_scam", "account_takeover")),
    "cash_out": FraudRisk(0.04, ("sim_swap", "account_takeover", "pin_phishing")),
    "cash_in": FraudRisk(0.01, ("agent_fraud",)),
    "bill_payment": FraudRisk(0.005, ("pin_phishing", "account_takeover")),
    "merchant_payment": FraudRisk(0.008, ("account_takeover", "pin_phishing")),
}


def with_random_labels(
    df: DataFrame, rng: KeyedRandom, risks: Mapping[str, FraudRisk] = FRAUD_RISKS
) -> DataFrame:
    """Add is_fraud, sampled at each transaction type's fraud rate, and a fraud_type from that type's list."""

    def map_by_type(value_fn: Callable[[FraudRisk], Column | float]) -> Column:
        return coalesce(
            *(
                when(col("transaction_type") == name, value_fn(risk))
                for name, risk in risks.items()
            )
        )

    is_fraud = holds(rng.uniform("fraud") < map_by_type(lambda risk: risk.rate))
    fraud_type = map_by_type(lambda risk: rng.pick("fraud_type", risk.fraud_types))
    return df.withColumn("is_fraud", is_fraud).withColumn(
        "fraud_type", when(col("is_fraud"), fraud_type).otherwise(NO_FRAUD)
    )


@job
def weighted_assign(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each transaction a reproducible random channel, weighted by market share."""
    channel = KeyedRandom("transaction_id", seed).weighted("channel", CHANNEL_SHARES)
    return read_table(spark, location, TRANSACTIONS).select(
        "transaction_id", channel.alias("assigned_channel")
    )


@job
def inject_labels(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate fraud labels at calibrated rates per transaction type, for experiments on unlabelled data."""
    transactions_df = read_table(spark, location, TRANSACTIONS).select(
        "transaction_id", "transaction_type"
    )
    return with_random_labels(transactions_df, KeyedRandom("transaction_id", seed))
