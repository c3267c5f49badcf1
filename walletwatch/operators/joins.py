"""Many-to-one joins that handle key skew by broadcasting or salting."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from walletwatch.functions.literals import array_literal
from walletwatch.session import shuffle_partitions

SALT = "_salt"
SAMPLE_FRACTION = 0.01
# A hot key is split into salt buckets of at most a quarter of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4
# Keys with no more sampled rows than this are too small to cause skew, whatever their share of the sample.
MIN_SAMPLED_ROWS = 5
MAX_HOT_KEYS = 5_000
MAX_CACHED_SAMPLES = 64
MAX_LISTED_KEYS = 1_000
# Estimated size of a row in a broadcast hash table, even if only its key is read.
HASHED_ROW_BYTES = 50

_salt_bucket_cache: dict[tuple[int, int, int], dict[int, int]] = {}


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the source files of `rows`."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def fits_broadcast(dimension: DataFrame) -> bool:
    """Return whether the total source file size of `dimension` is within the session's broadcast threshold.

    Spark estimates a join's size as the product of its inputs, so it never broadcasts a dimension built
    from several tables. Joins on unique keys do not multiply rows, so the sum is a better estimate.
    """
    return (
        input_bytes(dimension)
        <= dimension.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_small_table(table: DataFrame) -> bool:
    """Return whether a stored `table` is small enough to broadcast, by both file size and row count.

    Spark estimates a scan from the compressed size of the selected columns. Millions of sequential keys can
    pass that check and still take hundreds of megabytes as a hash table.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return fits_broadcast(table) and table.count() * HASHED_ROW_BYTES <= threshold


def hint_merge_if_large(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a stored `table` unless it is small enough to broadcast."""
    return table if is_small_table(table) else table.hint("merge")


def broadcast_if_small(dimension: DataFrame, rows_of: DataFrame) -> DataFrame:
    """Choose a join hint for `dimension` by size. The stored table `rows_of` gives an upper bound on its row count."""
    if not is_small_table(rows_of):
        return dimension.hint("merge")
    return broadcast(dimension) if fits_broadcast(dimension) else dimension


class HotKeys:
    """Detects and salts the keys that would skew a shuffle.

    Hot keys are detected lazily from a sample of `rows`. The sample only affects partitioning: rows of a
    key that it misses are still processed in full. The result is cached while the size of the source files
    is unchanged, so each version of a table is sampled once per key.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self._rows = rows
        self._key_hash = xxhash64(*keys)

    def __bool__(self) -> bool:
        return bool(self._pieces_by_hash)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row has a hot key."""
        return self._key_hash.isin(list(self._pieces_by_hash))

    def spread(self, facts: DataFrame, by: str) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across buckets by hashing the column `by`."""
        return facts.withColumn(SALT, pmod(F.hash(by), self._pieces))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each hot key's dimension row once per salt value."""
        return dimension.withColumn(SALT, explode(sequence(lit(0), self._pieces - 1)))

    @cached_property
    def _pieces_by_hash(self) -> dict[int, int]:
        if self._rows.isStreaming:
            return {}
        hashes = self._rows.select(self._key_hash.alias("key_hash"))
        num_partitions = shuffle_partitions(hashes.sparkSession)
        cache_key = hashes.semanticHash(), input_bytes(hashes), num_partitions
        if (bucket_counts := _salt_bucket_cache.get(cache_key)) is None:
            if len(_salt_bucket_cache) >= MAX_CACHED_SAMPLES:
                _salt_bucket_cache.clear()
            bucket_counts = _salt_bucket_cache[cache_key] = _sample_pieces(
                hashes, num_partitions
            )
        return bucket_counts

    @cached_property
    def _pieces(self) -> Column:
        hashes = array_literal(self._pieces_by_hash.keys(), "bigint")
        bucket_counts = array_literal(self._pieces_by_hash.values(), "int")
        return when(
            self.is_hot, map_from_arrays(hashes, bucket_counts)[self._key_hash]
        ).otherwise(1)


def _sample_pieces(hashes: DataFrame, num_partitions: int) -> dict[int, int]:
    # PySpark ignores the seed unless the fraction is also passed as a keyword argument.
    sample = hashes.sample(fraction=SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample.rollup("key_hash").count().orderBy(desc("count")).take(MAX_HOT_KEYS + 1)
    )
    bucket_size = counts.pop(None, 0) / (SALT_BUCKETS_PER_PARTITION * num_partitions)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in counts.items()
        if count > max(bucket_size, MIN_SAMPLED_ROWS)
    }


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
    rows_of: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` that has one row per join key.

    A small dimension is broadcast. A larger one is shuffled, and fact rows with hot keys are salted by
    `spread_by`, which can be any column that varies within a key. Hot keys are sampled from `keys_like`
    if given, which helps when `facts` is streaming or expensive to compute.

    Small files can hold many rows. If the dimension has one row per row of a stored table, pass that
    table as `rows_of` to also check its row count before broadcasting.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if rows_of is not None and not is_small_table(rows_of):
        dimension = dimension.hint("merge")
    elif fits_broadcast(dimension):
        return facts.join(broadcast(dimension), join_keys, how)
    hot_keys = HotKeys(facts if keys_like is None else keys_like, *join_keys)
    if not hot_keys:
        return facts.join(dimension, join_keys, how)
    return (
        hot_keys.spread(facts, spread_by)
        .join(hot_keys.replicate(dimension), [*join_keys, SALT], how)
        .drop(SALT)
    )


def prefilter(facts: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Semi-join `facts` to the keys in `keys_df` if they can be broadcast; otherwise return `facts` unchanged.

    Use this before a join to avoid shuffling a whole large table to match a small one.
    """
    distinct_keys = keys_df.select(on).distinct()
    return (
        facts.join(broadcast(distinct_keys), on, "left_semi")
        if fits_broadcast(distinct_keys)
        else facts
    )


def in_key_range(rows: DataFrame, key: str) -> Column:
    """Return a predicate that bounds `key` by its minimum and maximum in `rows`, so that scans can skip files."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    return col(key).between(lit(min_key), lit(max_key))


def filter_by_keys(table: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Filter a stored `table` to the keys in `keys_df`, pushing an IN list or range predicate down to the scan."""
    distinct_keys = keys_df.select(on).dropna().distinct()
    key_values = [key for (key,) in distinct_keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return table.filter(col(on).isin(key_values))
    return (
        table.filter(in_key_range(keys_df, on))
        .join(distinct_keys, on, "left_semi")
        .select(*table.columns)
    )
