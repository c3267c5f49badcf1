"""Graph analytics on wallet transfers: fraud rings, hop distance from fraud receivers and risk propagation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from walletwatch.functions.arithmetic import total_count, total_money
from walletwatch.operators.graph import (
    connected_components,
    find_nearest_origins,
    personalized_pagerank,
)
from walletwatch.operators.joins import lookup_join
from walletwatch.plans.frames import labelled_transactions
from walletwatch.registry import job
from walletwatch.session import materialize
from walletwatch.sources.schemas import TRANSACTIONS
from walletwatch.sources.store import Store


def _links(transactions_df: DataFrame) -> DataFrame:
    """Build an edge list from transactions, excluding self-transfers and null account IDs."""
    sender = col("sender_account_id")
    receiver = col("receiver_account_id")
    return transactions_df.filter(sender != receiver).select(
        sender.alias("source"), receiver.alias("target"), "amount"
    )


def _get_fraud_transactions(warehouse: Store) -> DataFrame:
    return labelled_transactions(warehouse).filter("is_fraud")


@job
def fraud_rings(spark: SparkSession, location: str) -> DataFrame:
    """Group wallets into rings connected by confirmed fraud transfers, using the lowest account ID as the ring ID."""
    edges_df = materialize(_links(_get_fraud_transactions(Store(spark, location))))
    received_df = edges_df.groupBy(col("target").alias("vertex")).agg(
        count("*").alias("fraud_received"), F.sum("amount").alias("amount")
    )
    members_df = materialize(
        connected_components(edges_df).join(received_df, "vertex", "left")
    )
    rings_df = members_df.groupBy("component").agg(
        F.min("vertex").alias("ring_id"),
        count("*").alias("ring_accounts"),
        total_count("fraud_received").alias("ring_transactions"),
        total_money("amount").alias("ring_amount"),
    )
    return lookup_join(members_df, rings_df, "component", spread_by="vertex").select(
        col("vertex").alias("account_id"),
        "ring_id",
        "ring_accounts",
        "ring_transactions",
        "ring_amount",
        zeroifnull("fraud_received").alias("fraud_received"),
    )


@job
def fraud_exposure_hops(spark: SparkSession, location: str) -> DataFrame:
    """Compute each wallet's downstream hop distance from the nearest receiver of a fraudulent transfer."""
    warehouse = Store(spark, location)
    origins_df = (
        _get_fraud_transactions(warehouse)
        .select(col("receiver_account_id").alias("vertex"))
        .dropna()
    )
    distances_df = find_nearest_origins(
        _links(warehouse.read(TRANSACTIONS)), origins_df
    )
    return distances_df.withColumnsRenamed(
        {"vertex": "account_id", "origin": "origin_account_id"}
    )


@job
def account_risk_rank(spark: SparkSession, location: str) -> DataFrame:
    """Score wallet risk with personalized PageRank seeded from fraud receivers. Scores sum to 1."""
    warehouse = Store(spark, location)
    origins_df = _links(_get_fraud_transactions(warehouse)).select(
        col("target").alias("vertex")
    )
    ranks_df = personalized_pagerank(_links(warehouse.read(TRANSACTIONS)), origins_df)
    return ranks_df.withColumnsRenamed({"vertex": "account_id", "rank": "risk"})
