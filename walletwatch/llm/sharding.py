"""Sharding through fixed virtual slots.

A record's key hashes to a fixed slot. A small versioned map assigns each slot to a shard, so that shards
are nearly equal in bytes. Rebalancing or changing the number of shards updates only a few map entries;
records in all other slots stay in their current shard.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from walletwatch.functions.literals import array_literal, create_literal_df
from walletwatch.llm.corpus import text_or_empty
from walletwatch.operators.ranking import number_rows
from walletwatch.sources.store import Store

SHARDS, SLOT_MAP = "shards", "slot_map"
VIRTUAL_SLOTS = 8192
KEY_BYTES = 8
# A key is hot if its row count exceeds both HOT_KEY_SLOTS times the mean rows per slot and HOT_KEY_MIN_ROWS.
HOT_KEY_SLOTS = 4
HOT_KEY_MIN_ROWS = 100
SLOT_MAP_COLUMNS = {
    "version": "int",
    "virtual_slot": "int",
    "shard": "int",
    "records": "bigint",
    "bytes": "bigint",
}


class SlotLoad(NamedTuple):
    """Record count and total bytes of one slot."""

    records: int = 0
    bytes: int = 0


def record_bytes() -> Column:
    """Return a record's size in bytes: its UTF-8 text (0 if null) plus its key."""
    return octet_length(text_or_empty()).cast("long") + KEY_BYTES


def write_shards(
    documents: DataFrame, output_path: str, num_shards: int, slots: int = VIRTUAL_SLOTS
) -> None:
    """Write `documents` to `output_path`, partitioned by shard, and commit a new version of the slot map.

    An existing map at `output_path` is updated incrementally rather than rebuilt. Adds the columns `shard`,
    `virtual_slot` and `position` (contiguous from 0 within each shard), replacing input columns with these
    names. Slots are keyed on `doc_id`, so duplicate texts are distributed like any other records.

    No rows are dropped. Rows with the same id share a slot and get consecutive positions; rows with a null id
    are keyed on their text. The exception is a hot key that would overload its slot: its rows are distributed
    round-robin across all slots. An empty input produces a map and no records.
    """
    spark = documents.sparkSession
    store = Store(spark, output_path)
    stored_map = (
        read_slot_map(spark, output_path).collect() if SLOT_MAP in store.tables else []
    )
    previous_assignment = [row.shard for row in sorted(stored_map)]
    if not 0 < num_shards <= slots or len(previous_assignment) not in (0, slots):
        raise ValueError(
            "there must be between 1 and `slots` shards, and a stored map's number of slots is fixed"
        )

    slotted_df = documents.withColumn(
        "virtual_slot", pmod(_key_hash(), lit(slots)).cast("int")
    )
    loads = _compute_slot_loads(slotted_df, slots)
    if hot_keys := _find_hot_keys(slotted_df, loads):
        slotted_df = _salt_hot_keys(slotted_df, hot_keys, slots)
        loads = _compute_slot_loads(slotted_df, slots)
    slot_to_shard = assign_slots(
        [load.bytes for load in loads], num_shards, previous_assignment
    )

    sharded_df = _place(slotted_df, slot_to_shard, loads)
    folder = store.fresh_folder(SHARDS)
    sharded_df.write.parquet(folder, partitionBy="shard")
    entries = (
        (store.version + 1, slot, slot_to_shard[slot], *loads[slot])
        for slot in range(slots)
    )
    slot_map = store.write(
        SLOT_MAP, create_literal_df(spark, entries, SLOT_MAP_COLUMNS)
    )
    metadata = {"version": store.version + 1, "schema": sharded_df.schema.jsonValue()}
    store.commit(
        append={SLOT_MAP: slot_map}, marks={SHARDS: metadata}, attach={SHARDS: folder}
    )


def read_shards(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version of the records. A filter on `shard` reads only that shard's partition."""
    store = Store(spark, location)
    if SHARDS not in store.attachments:
        raise FileNotFoundError(f"there are no shards at {store.location}")
    return spark.read.schema(
        StructType.fromJson(store.marks[SHARDS]["schema"])
    ).parquet(store.attachments[SHARDS])


def read_slot_map(
    spark: SparkSession, location: str, version: int | None = None
) -> DataFrame:
    """Return one row per slot with its shard and load, at `version` (the latest by default)."""
    store = Store(spark, location)
    return store.read(SLOT_MAP).filter(
        col("version") == (version or store.marks[SHARDS]["version"])
    )


def assign_slots(
    sizes: Sequence[int], num_shards: int, previous_assignment: Sequence[int] = ()
) -> list[int]:
    """Assign each slot to a shard, changing `previous_assignment` only as much as rebalancing requires.

    Shards above the mean load release slots that fit within their excess. Released and unassigned slots
    are then assigned to the least-loaded shard, largest first.
    """
    slot_to_shard = {
        slot: shard
        for slot, shard in enumerate(previous_assignment)
        if shard < num_shards
    }
    loads = [0] * num_shards
    mean_load = sum(sizes) / num_shards
    for slot, shard in slot_to_shard.items():
        loads[shard] += sizes[slot]

    largest_first = sorted(range(len(sizes)), key=lambda slot: -sizes[slot])
    for slot in largest_first:
        if (
            slot in slot_to_shard
            and 0 < sizes[slot] <= loads[slot_to_shard[slot]] - mean_load
        ):
            loads[slot_to_shard.pop(slot)] -= sizes[slot]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in largest_first:
        if slot not in slot_to_shard and sizes[slot]:
            load, slot_to_shard[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + sizes[slot], slot_to_shard[slot]))
    return [slot_to_shard.get(slot, slot % num_shards) for slot in range(len(sizes))]


def _key_hash() -> Column:
    return when(col("doc_id").isNull(), xxhash64(text_or_empty())).otherwise(
        xxhash64("doc_id")
    )


def _compute_slot_loads(slotted_df: DataFrame, slots: int) -> list[SlotLoad]:
    loads = [SlotLoad()] * slots
    for slot, *load in (
        slotted_df.groupBy("virtual_slot")
        .agg(count("*"), F.sum(record_bytes()))
        .collect()
    ):
        loads[slot] = SlotLoad(*load)
    return loads


def _find_hot_keys(slotted_df: DataFrame, loads: Sequence[SlotLoad]) -> list[int]:
    """Return the hot key hashes, always fewer than the number of slots. Only keys in overloaded slots are counted."""
    threshold = max(
        HOT_KEY_MIN_ROWS,
        HOT_KEY_SLOTS * sum(load.records for load in loads) / len(loads),
    )
    overloaded_slots = [
        slot for slot, load in enumerate(loads) if load.records > threshold
    ]
    if not overloaded_slots:
        return []
    counts_df = (
        slotted_df.filter(col("virtual_slot").isin(overloaded_slots))
        .groupBy(_key_hash().alias("key"))
        .count()
    )
    return [row.key for row in counts_df.filter(col("count") > threshold).collect()]


def _salt_hot_keys(
    slotted_df: DataFrame, hot_keys: Sequence[int], slots: int
) -> DataFrame:
    """Distribute the rows of `hot_keys` round-robin across slots. Salting by row number spreads even identical rows."""
    is_hot = _key_hash().isin(*hot_keys)
    hot_df = slotted_df.filter(is_hot).select(
        _key_hash().alias("key"),
        xxhash64("text").alias("content"),
        struct("*").alias("record"),
    )
    numbered_df = number_rows(hot_df, ["key", "content"], "turn").rows
    salted_record = col("record").withField(
        "virtual_slot", (col("turn") % slots).cast("int")
    )
    return slotted_df.filter(~is_hot).union(
        numbered_df.select(salted_record.alias("record")).select("record.*")
    )


def _place(
    slotted_df: DataFrame, slot_to_shard: Sequence[int], loads: Sequence[SlotLoad]
) -> DataFrame:
    """Add `shard` and `position`, numbering records per slot so that no task has to sort a whole shard."""
    shard_counts = dict.fromkeys(slot_to_shard, 0)
    slot_offsets = []
    for shard, load in zip(slot_to_shard, loads, strict=True):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += load.records
    index_in_slot = (
        row_number().over(
            Window.partitionBy("shard", "virtual_slot").orderBy("doc_id", "text")
        )
        - 1
    )
    return (
        slotted_df.withColumn(
            "shard", get(array_literal(slot_to_shard, "int"), "virtual_slot")
        )
        .repartitionByRange("shard", "virtual_slot")
        .withColumn(
            "position",
            get(array_literal(slot_offsets, "bigint"), "virtual_slot") + index_in_slot,
        )
    )
