"""Fraud analysis by device and cash agent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    when,
    zeroifnull,
)

from walletwatch.functions.arithmetic import total_count
from walletwatch.operators.joins import lookup_join
from walletwatch.plans.frames import enrich, flagged_transactions, labelled_transactions
from walletwatch.registry import job
from walletwatch.reports.rates import fraud_counts, fraud_rate
from walletwatch.session import materialize
from walletwatch.sources.schemas import ACCOUNTS, AGENTS, DEVICES, TRANSACTIONS
from walletwatch.sources.store import Store


@job
def shared_devices(spark: SparkSession, location: str) -> DataFrame:
    """Find devices used to send money from multiple customers' accounts, a sign of account takeover.

    `foreign_transactions` counts transactions sent by a customer other than the device's registered owner.
    """
    store = Store(spark, location)
    account_holders_df = (
        store.read(ACCOUNTS)
        .filter(col("customer_id").isNotNull())
        .select(col("account_id").alias("sender_account_id"), "customer_id")
    )
    device_transactions_df = flagged_transactions(store).filter(
        col("device_id").isNotNull()
    )
    usage_df = fraud_counts(
        enrich(device_transactions_df, store, account_holders_df, "sender_account_id"),
        "device_id",
        "customer_id",
        account_count=count_distinct("sender_account_id"),
    )
    owners_df = store.read(DEVICES).select(
        "device_id", col("customer_id").alias("owner_customer_id"), "is_flagged"
    )
    is_non_owner = (col("customer_id") != col("owner_customer_id")).cast("int")
    return (
        lookup_join(
            usage_df,
            owners_df,
            "device_id",
            "left",
            spread_by="customer_id",
            keys_like=store.read(TRANSACTIONS),
        )
        .groupBy("device_id", "owner_customer_id", "is_flagged")
        .agg(
            count("*").alias("customer_count"),
            F.sum("account_count").alias("account_count"),
            F.sum("total_transactions").alias("total_transactions"),
            F.sum(is_non_owner * col("total_transactions")).alias(
                "foreign_transactions"
            ),
            F.sum("fraud_cases").alias("fraud_cases"),
        )
        .filter(col("customer_count") > 1)
    )


@job
def agent_fraud_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank all cash agents by fraud case count; ties share a rank."""
    store = Store(spark, location)
    agent_counts_df = fraud_counts(
        labelled_transactions(store),
        "agent_id",
        victim_count=count_distinct(when(col("is_fraud"), col("sender_account_id"))),
    )
    agents_df = materialize(
        store.read(AGENTS).join(agent_counts_df, "agent_id", "left").fillna(0)
    )

    # Rank the distinct case counts rather than every agent. N total cases yield at most about sqrt(2N)
    # distinct counts, which is small enough for a single-partition window and a broadcast join.
    higher_counts_window = Window.orderBy(desc("fraud_cases")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks_df = (
        agents_df.groupBy("fraud_cases")
        .count()
        .select(
            "fraud_cases",
            (zeroifnull(F.sum("count").over(higher_counts_window)) + 1).alias(
                "fraud_rank"
            ),
        )
    )
    return agents_df.join(broadcast(ranks_df), "fraud_cases").select(
        "agent_id",
        "total_transactions",
        "fraud_cases",
        "victim_count",
        fraud_rate(),
        "fraud_rank",
    )


@job
def cloned_imeis(spark: SparkSession, location: str) -> DataFrame:
    """Find IMEIs registered to multiple customers, with their transaction and fraud counts."""
    store = Store(spark, location)
    device_counts_df = fraud_counts(flagged_transactions(store), "device_id")
    return (
        store.read(DEVICES)
        .filter(col("imei") != "")
        .join(device_counts_df, "device_id", "left")
        .groupBy("imei")
        .agg(
            count("*").alias("device_count"),
            count_distinct("customer_id").alias("customer_count"),
            count_if("is_flagged").alias("flagged_devices"),
            total_count("total_transactions").alias("total_transactions"),
            total_count("fraud_cases").alias("fraud_cases"),
        )
        .filter(col("customer_count") > 1)
    )
