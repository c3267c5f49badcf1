"""Sender and receiver analytics: wallet profiles, heavy hitters, fraud receivers and network flows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    stack,
    struct,
    when,
    zeroifnull,
)

from walletwatch.functions.arithmetic import MONEY_TOTAL_TYPE, total_money
from walletwatch.plans.frames import (
    enrich,
    flagged_transactions,
    join_labels,
    read_analysable,
)
from walletwatch.registry import job
from walletwatch.session import coalesce_for_aggregation
from walletwatch.sources.schemas import ACCOUNTS, TRANSACTIONS
from walletwatch.sources.store import Store, read_table

SIDES = ("sender", "receiver")
TOP_RECEIVERS = 10

# A frequent-items sketch with this many counters has an error below 0.03% of the row count. A 0.45%
# threshold therefore reports every wallet with at least 0.5% of the rows and none with under 0.4%.
TRACKED_WALLETS = 10_000
HEAVY_HITTER_SHARE = 0.0045
MAX_HEAVY_HITTERS = 250


@job
def account_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per wallet with its activity, counterparty and fraud metrics.

    Transactions are pre-aggregated by sender and receiver. This reduces skew from high-volume
    wallets and turns both distinct counts into regular counts.
    """
    warehouse = Store(spark, location)
    flows_df = (
        flagged_transactions(warehouse)
        .groupBy("sender_account_id", "receiver_account_id")
        .agg(
            count("*").alias("rows"),
            F.sum("amount").alias("amount"),
            count_if("is_fraud").alias("frauds"),
            F.min("transaction_timestamp").alias("first_active"),
            F.max("transaction_timestamp").alias("last_active"),
        )
    )
    sender = col("sender_account_id")
    receiver = col("receiver_account_id")
    unpivoted_sides = stack(
        lit(2), sender, receiver, lit(True), receiver, sender, lit(False)
    )
    is_sent = col("sent")
    is_received = ~col("sent")
    agg_exprs = {
        "sent_count": F.sum(when(is_sent, col("rows"))),
        "received_count": F.sum(when(is_received, col("rows"))),
        "sent_amount": F.sum(when(is_sent, col("amount"))).cast(MONEY_TOTAL_TYPE),
        "received_amount": F.sum(when(is_received, col("amount"))).cast(
            MONEY_TOTAL_TYPE
        ),
        "receiver_count": count(when(is_sent, col("counterparty"))),
        "sender_count": count(when(is_received, col("counterparty"))),
        "fraud_sent": F.sum(when(is_sent, col("frauds"))),
        "fraud_received": F.sum(when(is_received, col("frauds"))),
    }
    activity_df = (
        flows_df.select(
            "*", unpivoted_sides.alias("account_id", "counterparty", "sent")
        )
        .groupBy("account_id")
        .agg(
            *(expr.alias(name) for name, expr in agg_exprs.items()),
            F.min("first_active").alias("first_active"),
            F.max("last_active").alias("last_active"),
        )
    )
    return (
        warehouse.read(ACCOUNTS)
        .select("account_id")
        .join(activity_df, "account_id", "left")
        .withColumns({name: zeroifnull(name) for name in agg_exprs})
    )


@job
def approx_heavy_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Find the wallets that send or receive about 0.5% of all transactions or more, in one scan."""
    top_k_exprs = (
        struct(
            lit(side).alias("side"),
            count(f"{side}_account_id").alias("side_rows"),
            call_function(
                "approx_top_k",
                col(f"{side}_account_id"),
                lit(MAX_HEAVY_HITTERS),
                lit(TRACKED_WALLETS),
            ).alias("busiest"),
        )
        for side in SIDES
    )
    return (
        coalesce_for_aggregation(read_table(spark, location, TRANSACTIONS))
        .agg(array(*top_k_exprs).alias("sides"))
        .select(inline("sides"))
        .select(
            "side",
            "side_rows",
            inline("busiest").alias("account_id", "estimated_count"),
        )
        .filter(
            col("account_id").isNotNull()
            & (col("estimated_count") >= HEAVY_HITTER_SHARE * col("side_rows"))
        )
        .select("side", "account_id", "side_rows", "estimated_count")
    )


@job
def top_fraud_receivers(
    spark: SparkSession, location: str, top: int = TOP_RECEIVERS
) -> DataFrame:
    """List the top receivers of fraudulent transfers for each sender province.

    Spark applies the rank limit in every task before the shuffle, so even a large province shuffles only
    `top` receivers per task.
    """
    rank_window = Window.partitionBy("province").orderBy(
        desc("fraud_cases"), desc("fraud_amount"), "receiver_account_id"
    )
    return (
        read_analysable(spark, location)
        .filter(col("is_fraud") & col("receiver_account_id").isNotNull())
        .groupBy("province", "receiver_account_id")
        .agg(
            count("*").alias("fraud_cases"),
            count_distinct("sender_account_id").alias("victim_count"),
            total_money("amount").alias("fraud_amount"),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .select(
            "province",
            "position",
            "receiver_account_id",
            "fraud_cases",
            "victim_count",
            "fraud_amount",
        )
    )


@job
def network_flow_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate transaction volume and fraud for each pair of mobile networks, by currency."""
    warehouse = Store(spark, location)
    transactions_df = join_labels(warehouse, "left")
    networks_df = warehouse.read(ACCOUNTS).select("account_id", "network")
    for side in SIDES:
        key = f"{side}_account_id"
        transactions_df = enrich(
            transactions_df,
            warehouse,
            networks_df.toDF(key, f"{side}_network"),
            key,
            "left",
        )
    return transactions_df.groupBy(
        "sender_network", "receiver_network", "currency"
    ).agg(
        count("*").alias("total_transactions"),
        count("is_fraud").alias("labelled_transactions"),
        count_if("is_fraud").alias("fraud_cases"),
        total_money("amount").alias("total_amount"),
        total_money(when(col("is_fraud"), col("amount"))).alias("fraud_amount"),
    )
