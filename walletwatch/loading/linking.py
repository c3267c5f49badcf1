"""Convert feed rows to warehouse rows with surrogate keys and random account, device and agent foreign keys.

To sample from a dimension of any size, its rows are given consecutive indexes (slots). Each feed row
draws a random slot, and an equi-join looks up the corresponding key.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from walletwatch.functions.draws import KeyedRandom
from walletwatch.operators.joins import lookup_join
from walletwatch.operators.ranking import NumberedRows, number_rows
from walletwatch.session import materialize, run_concurrently
from walletwatch.sources import schemas
from walletwatch.sources.schemas import ACCOUNTS, AGENTS, DEVICES, TRANSACTIONS
from walletwatch.sources.store import Store

ACTIVE_STATUS = "active"
AGENT_CHANNEL = "agent"
LOADED_STATUS = "completed"
FEED_LABEL_SOURCE = "synthetic"

# Attribute values for generated devices.
DEVICE_MODELS = (
    "Samsung A15",
    "Tecno Spark",
    "Infinix Hot",
    "Samsung A05",
    "iPhone 11",
    "Huawei Y9",
)
IMEI_PREFIX = "35"
IMEI_SERIAL_DIGITS = 15
FIRST_SEEN = date(2023, 1, 1)
LAST_SEEN = date(2024, 12, 31)


class MissingDimensionError(ValueError):
    """Raised when a required dimension has no rows to link feed rows to."""


def next_key(warehouse: Store, *tables: str) -> int:
    """Return the maximum primary key across `tables` plus one, or 1 if they are empty."""
    keys = reduce(
        DataFrame.union,
        (
            warehouse.read(table).select(schemas.get_primary_key(table))
            for table in tables
        ),
    )
    return keys.agg(zeroifnull(F.max(keys.columns[0]))).first()[0] + 1


def active(accounts_df: DataFrame) -> DataFrame:
    """Return the active accounts, which are eligible for linking."""
    return accounts_df.filter(col("account_status") == ACTIVE_STATUS).select(
        "account_id", "network", "currency"
    )


def new_devices(customers_df: DataFrame, first_id: int, seed: int) -> NumberedRows:
    """Generate one or two devices per customer, assigning IDs from `first_id` in customer order."""
    device_count = KeyedRandom("customer_id", seed).between("handsets", 1, 2)
    exploded_df = customers_df.select(
        "customer_id", explode(sequence(lit(1), device_count)).alias("handset")
    )
    numbered = number_rows(
        exploded_df, ["customer_id", "handset"], "device_id", first_id
    )
    rng = KeyedRandom("device_id", seed)
    serial = rng.between(
        "imei", 10 ** (IMEI_SERIAL_DIGITS - 1), 10**IMEI_SERIAL_DIGITS - 1
    )
    devices_df = numbered.rows.withColumns(
        {
            "imei": concat(lit(IMEI_PREFIX), serial.cast("string")),
            "device_model": rng.pick("model", DEVICE_MODELS),
            "first_seen": lit(FIRST_SEEN),
            "last_seen": lit(LAST_SEEN),
            "is_flagged": lit(False),
        }
    )
    return NumberedRows(devices_df.select(*schemas.COLUMNS[DEVICES]), numbered.size)


class PartyPools:
    """The active accounts and the agents of a warehouse, numbered so that rows can pick from them.

    Accounts are numbered in network order. Each network's pool is then one range of slots, and the
    pool of all accounts is the whole range.
    """

    def __init__(self, warehouse: Store):
        accounts_df = active(warehouse.read(ACCOUNTS)).drop("currency")
        self._accounts, self._agents = run_concurrently(
            warehouse.spark,
            lambda: number_rows(
                accounts_df, ["network", "account_id"], "slot", first=0
            ),
            lambda: assign_slots(warehouse.read(AGENTS), "agent_id"),
        )
        if not self._accounts.size:
            raise MissingDimensionError(
                "the warehouse has no active account to link transactions to"
            )
        by_network = self._accounts.rows.groupBy("network")
        self._pools = materialize(
            by_network.agg(
                F.min("slot").alias("pool_start"), count("*").alias("pool_size")
            )
        )

    def link(self, df: DataFrame, rng: KeyedRandom) -> DataFrame:
        """Add sender_account_id, receiver_account_id and agent_id to feed rows.

        Sender and receiver are two different accounts of the row's network, or of any network if that
        one has none; a pool of one gives a self-transfer. Only rows on the agent channel get an agent.
        """
        needs_agent = col("channel") == AGENT_CHANNEL
        if not self._agents.size and not df.filter(needs_agent).isEmpty():
            raise MissingDimensionError(
                "the feed has agent transactions, but the warehouse has no agent"
            )

        pool_start = zeroifnull("pool_start")
        pool_size = coalesce("pool_size", lit(self._accounts.size))
        sender_offset = rng.below("sender", pool_size)
        receiver_offset = (
            sender_offset + 1 + rng.below("receiver", greatest(pool_size - 1, lit(1)))
        ) % pool_size
        agent_slot = rng.below("agent", max(1, self._agents.size))
        lookups = {
            "sender_account_id": (
                self._accounts,
                "account_id",
                pool_start + sender_offset,
            ),
            "receiver_account_id": (
                self._accounts,
                "account_id",
                pool_start + receiver_offset,
            ),
            "agent_id": (self._agents, "agent_id", when(needs_agent, agent_slot)),
        }
        return _lookup_slot_keys(
            lookup_join(df, self._pools, "network", "left", spread_by=rng.key),
            lookups,
            rng.key,
        )


def assign_slots(dimension_df: DataFrame, key_col: str) -> NumberedRows:
    """Return a table's keys with a zero-based `slot` index."""
    return number_rows(dimension_df.select(key_col), [key_col], "slot", first=0)


def with_random_device(
    df: DataFrame, devices: NumberedRows, rng: KeyedRandom
) -> DataFrame:
    """Add a device_id sampled uniformly from `devices`, regardless of owner."""
    if not devices.size:
        raise MissingDimensionError(
            "the warehouse has no device to link transactions to"
        )
    return _lookup_slot_keys(
        df,
        {"device_id": (devices, "device_id", rng.below("device", devices.size))},
        rng.key,
    )


def _lookup_slot_keys(
    df: DataFrame, lookups: dict[str, tuple[NumberedRows, str, Column]], row_key: str
) -> DataFrame:
    """Resolve slots to keys. `lookups` maps each output column to (pool, pool key column, sampled slot)."""
    slots_df = joined_df = df.withColumns(
        {f"{name}_slot": slot for name, (_, _, slot) in lookups.items()}
    )
    for name, (pool, key_col, _) in lookups.items():
        lookup_df = pool.rows.select(
            col("slot").alias(f"{name}_slot"), col(key_col).alias(name)
        )
        joined_df = lookup_join(
            joined_df,
            lookup_df,
            f"{name}_slot",
            "left",
            spread_by=row_key,
            keys_like=slots_df,
        )
    return joined_df


def to_transactions(linked_df: DataFrame) -> DataFrame:
    """Map linked feed rows to the transactions schema. transaction_index is kept in the files for lineage."""
    return linked_df.withColumns(
        {
            "transaction_timestamp": col("timestamp"),
            "status": lit(LOADED_STATUS),
            "created_at": lit(None).cast("timestamp_ntz"),
        }
    ).select(*schemas.COLUMNS[TRANSACTIONS], "transaction_index")


def to_labels(keyed_df: DataFrame) -> DataFrame:
    """Build labels from the keyed feed rows where is_fraud is not null."""
    return keyed_df.filter(col("is_fraud").isNotNull()).select(
        "transaction_id",
        "is_fraud",
        "fraud_type",
        lit(FEED_LABEL_SOURCE).alias("source"),
    )
