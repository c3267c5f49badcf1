"""Compute link counts and connected components from shared blocking keys, without materializing all pairs.

Records are bucketed by the minimum id that has each key. Near duplicates share many keys but few minimum ids, so
each is shuffled to only a few buckets. Equivalent records are collapsed into one representative. Buckets of any
size are split into bounded tiles, and comparing a pair of tiles returns at most one row per member.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from walletwatch.llm.exchange import Arrays, reduce_over_groups, find_duplicate_key_rows
from walletwatch.llm.id_filter import IdBloomFilter
from walletwatch.llm.tasks import materialize_and_free_shuffles
from walletwatch.llm.words import to_list_array, distinct_rows, find_runs
from walletwatch.operators.graph import connected_components
from walletwatch.operators.joins import lookup_join

TILE_MEMBERS = 512
TILE_VALUES = 2**18
PAIR_WORDS_PER_BATCH = 2**20
TILE_PAIR_KEY = ("bucket", "low_tile", "high_tile")
RECORD_SCHEMA = (
    "id long, size long, digest binary, links_its_like boolean, buckets array<long>"
)

# Takes record contents and two arrays of row indices, and returns the matching pairs with one row from each array.
PairFinder = Callable[
    [pa.ListArray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]
ContentTransform = Callable[[DataFrame], DataFrame]


def first_holders(_: int, requests: Arrays) -> Arrays:
    """Aggregate (key, count, min id) requests across blocks; return the rows, counts and min ids of shared keys."""
    keys, record_counts, min_ids = requests
    duplicate_rows, group_sizes = find_duplicate_key_rows(keys)
    record_counts[duplicate_rows] = reduce_over_groups(
        np.add, record_counts[duplicate_rows], group_sizes
    )
    min_ids[duplicate_rows] = reduce_over_groups(
        np.minimum, min_ids[duplicate_rows], group_sizes
    )
    shared_rows = np.flatnonzero(record_counts > 1)
    return shared_rows, record_counts[shared_rows], min_ids[shared_rows]


def build_records_table(
    ids: np.ndarray,
    sizes: np.ndarray,
    digests: np.ndarray,
    links_its_like: np.ndarray,
    rows_and_buckets: Arrays,
) -> pa.Table:
    """Build an Arrow table with `RECORD_SCHEMA` from two digest integers per record and (row, bucket) pairs."""
    rows, buckets = distinct_rows(*rows_and_buckets)
    bucket_lists = to_list_array(
        np.searchsorted(rows, np.arange(len(ids) + 1)), buckets
    )
    binary_digests = pa.Array.from_buffers(
        pa.binary(16), len(ids), [None, pa.py_buffer(digests)]
    ).cast(pa.binary())
    return pa.table(
        {
            "id": ids,
            "size": sizes,
            "digest": binary_digests,
            "links_its_like": links_its_like,
            "buckets": bucket_lists,
        }
    )


def build_shared_value_bitmaps(lists: pa.ListArray) -> np.ndarray:
    """Build a bitmap of 64-bit words for each set, with one bit per value that occurs in multiple sets."""
    duplicate_indices, counts = find_duplicate_key_rows(lists.flatten().to_numpy())
    rows = lists.value_parent_indices().to_numpy()[duplicate_indices]
    bits = np.repeat(np.arange(len(counts)), counts)
    bitmaps = np.zeros((len(lists), len(counts) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.reshape(-1),
        rows * bitmaps.shape[1] + (bits >> 6),
        np.uint64(1) << (bits & 63).view(np.uint64),
    )
    return bitmaps


def link_records(
    records: DataFrame,
    sources: DataFrame,
    find_pairs: PairFinder,
    tile_members: int = TILE_MEMBERS,
    to_content: ContentTransform = lambda members: members,
) -> DataFrame:
    """Return each record's id, size, component_id (the minimum id in its connected component) and n_links.

    Records with the same digest form an equivalence class: they link to the same records, and to each other if
    `links_its_like` is set. Only the one with the minimum id is joined on `id` to `sources`, which must have an array
    column `content` or columns that `to_content` derives it from. `find_pairs` finds the matches within a bucket.
    """
    records = materialize_and_free_shuffles(records)
    classes = materialize_and_free_shuffles(_get_class_representatives(records))
    matches = _compare_candidates(
        _seats(classes, tile_members), sources, find_pairs, to_content
    )
    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    intra_class_links = when(col("links_its_like"), col("copies") - 1).otherwise(0)
    classes_with_counts = classes.join(link_counts, "id", "left").withColumn(
        "n_links", zeroifnull("links") + intra_class_links
    )
    return _propagate_to_records(
        records, classes_with_counts, _assign_component_ids(matches), "n_links"
    ).fillna(0, "n_links")


def group_records(
    records: DataFrame,
    sources: DataFrame,
    find_pairs: PairFinder,
    tile_members: int = TILE_MEMBERS,
    to_content: ContentTransform = lambda members: members,
) -> DataFrame:
    """Return the result of `link_records` without n_links, at a cost linear in the size of a dense component.

    The first pass compares each tile only with itself and its two neighbours, which is enough to connect a dense
    component. The second pass skips pairs within a bucket's largest component and compares all other pairs.
    """
    compare = partial(
        _compare_candidates,
        sources=sources,
        find_pairs=find_pairs,
        to_content=to_content,
    )
    records = materialize_and_free_shuffles(records)
    classes = materialize_and_free_shuffles(_get_class_representatives(records))
    assignments = materialize_and_free_shuffles(_seats(classes, tile_members))
    neighbour_range = {
        "first": greatest("first", col("tile") - 1),
        "last": least("last", col("tile") + 1),
    }
    components = _assign_component_ids(
        compare(assignments.withColumns(neighbour_range))
    )

    partially_compared = assignments.filter("tiles > 2")
    if not partially_compared.isEmpty():
        components = materialize_and_free_shuffles(components)
        remaining = materialize_and_free_shuffles(
            _assign_tiles_for_unmerged(partially_compared, components, tile_members)
        )
        if not remaining.isEmpty():
            components = _apply_component_merges(
                components,
                materialize_and_free_shuffles(
                    _assign_component_ids(compare(remaining))
                ),
            )
    return _propagate_to_records(records, classes, components)


def _get_class_representatives(records: DataFrame) -> DataFrame:
    """Deduplicate the records that have buckets by digest, keeping the minimum id and the row count as `copies`."""
    representative_columns = (
        min_by(name, "id").alias(name)
        for name in ("id", "size", "links_its_like", "buckets")
    )
    return (
        records.filter(F.size("buckets") > 0)
        .groupBy("digest")
        .agg(*representative_columns, count("*").alias("copies"))
    )


def _count_tiles(
    member_count: Column, value_count: Column, tile_members: int
) -> Column:
    return least(
        ceil(greatest(member_count / tile_members, value_count / TILE_VALUES)),
        member_count,
    )


def _assign_tile(tile_count: Column) -> Column:
    return pmod(xxhash64("id"), tile_count)


def _seats(classes: DataFrame, tile_members: int) -> DataFrame:
    """Per class and shared `bucket`, assign a `tile`, the tiles to compare (`first` to `last`) and a label (`name`)."""
    memberships = classes.select(
        "id", "copies", "size", explode("buckets").alias("bucket")
    )
    tile_count = _count_tiles(count("*"), F.sum("size"), tile_members).alias("tiles")
    bucket_stats = (
        memberships.groupBy("bucket")
        .agg(count("*").alias("members"), tile_count)
        .filter("members > 1")
        .drop("members")
    )
    return lookup_join(memberships, bucket_stats, "bucket", spread_by="id").withColumns(
        {
            "tile": _assign_tile(col("tiles")),
            "first": lit(0),
            "last": col("tiles") - 1,
            "name": col("id"),
        }
    )


def _assign_tiles_for_unmerged(
    seats: DataFrame, components: DataFrame, tile_members: int
) -> DataFrame:
    """Label members by component and reassign tiles to cover all pairs except within a bucket's largest component."""
    labelled = materialize_and_free_shuffles(
        seats.join(components, "id", "left").withColumn(
            "name", coalesce("component_id", "id")
        )
    )
    component_stats = labelled.groupBy("bucket", "name").agg(
        count("*").alias("members"), F.sum("size").alias("values")
    )
    largest = F.max(struct("members", "name", "values"))
    unmerged_totals = (
        F.sum(metric) - largest[metric] for metric in ("members", "values")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        largest["name"].alias("largest"),
        _count_tiles(*unmerged_totals, tile_members).alias("stray_tiles"),
    )
    is_unmerged = col("name") != col("largest")
    unmerged_tiles = col("stray_tiles")
    return lookup_join(
        labelled, bucket_stats.filter(unmerged_tiles > 0), "bucket", spread_by="id"
    ).withColumns(
        {
            "tile": when(is_unmerged, _assign_tile(unmerged_tiles)).otherwise(
                unmerged_tiles + col("tile")
            ),
            "last": unmerged_tiles + when(is_unmerged, col("last")).otherwise(-1),
        }
    )


def _compare_candidates(
    seats: DataFrame,
    sources: DataFrame,
    find_pairs: PairFinder,
    to_content: ContentTransform,
) -> DataFrame:
    """Compare tile pairs and return each matched member's label (as `id`), link count and local component `root`."""
    sorted_assignments = sort_array(
        collect_list(struct("bucket", "tile", "first", "last"))
    )
    candidates = materialize_and_free_shuffles(
        seats.groupBy("id", "name", "copies").agg(sorted_assignments.alias("seats"))
    )
    members = to_content(
        candidates.join(IdBloomFilter(candidates, "id").passing(sources), "id")
    )
    tile_pairs = (
        _explode_tile_pairs(members)
        .repartition(*TILE_PAIR_KEY)
        .sortWithinPartitions(*TILE_PAIR_KEY)
    )
    return materialize_and_free_shuffles(
        tile_pairs.mapInArrow(
            partial(_compare_tile_pairs, find_pairs), "id long, links long, root long"
        )
    )


def _explode_tile_pairs(members: DataFrame) -> DataFrame:
    """Explode each member into one row per tile that its own tile must be compared with."""
    exploded = members.select("*", posexplode("seats").alias("place", "seat")).select(
        col("name").alias("id"),
        "copies",
        "content",
        "seat.bucket",
        F.slice("seats.bucket", 1, col("place")).alias("earlier_buckets"),
        "seat.tile",
        explode(sequence("seat.first", "seat.last")).alias("other"),
    )
    pair_columns = {
        "low_tile": least("tile", "other"),
        "high_tile": greatest("tile", "other"),
    }
    return exploded.withColumns(pair_columns).drop("other")


def _assign_component_ids(matches: DataFrame) -> DataFrame:
    """Map each linked `id` to its `component_id`, the minimum id in its connected component."""
    components = materialize_and_free_shuffles(
        connected_components(
            matches.select(col("id").alias("source"), col("root").alias("target"))
        )
    )
    min_ids = components.groupBy("component").agg(F.min("vertex").alias("component_id"))
    labelled = lookup_join(components, min_ids, "component", spread_by="vertex")
    return labelled.select(col("vertex").alias("id"), "component_id")


def _apply_component_merges(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel `components` according to `merges`, and add the newly linked classes."""
    remapped = lookup_join(
        components,
        merges.toDF("component_id", "final"),
        "component_id",
        "left",
        spread_by="id",
    )
    return (
        remapped.select("id", coalesce("final", "component_id").alias("component_id"))
        .union(merges)
        .distinct()
    )


def _propagate_to_records(
    records: DataFrame, classes: DataFrame, components: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each class's component id and `extra_columns` back to all of its records."""
    component_id = coalesce(
        "component_id", when(col("links_its_like"), col("id"))
    ).alias("component_id")
    by_digest = classes.join(components, "id", "left").select(
        "digest", component_id, *extra_columns
    )
    return lookup_join(
        records.select("id", "size", "digest"),
        by_digest,
        "digest",
        "left",
        spread_by="id",
    ).select(
        "id",
        "size",
        coalesce("component_id", "id").alias("component_id"),
        *extra_columns
    )


def _compare_tile_pairs(
    find_pairs: PairFinder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs sliced from sorted batches; most have two or three members, too few to send individually."""
    for batch in _align_batches_to_tile_pairs(batches):
        ids, copies, tiles, *key_columns = (
            batch[name].to_numpy() for name in ("id", "copies", "tile", *TILE_PAIR_KEY)
        )
        contents = batch["content"]
        earlier_buckets = batch["earlier_buckets"]
        link_counts = np.zeros(len(ids), np.int64)
        roots = ids.copy()
        for start, size in zip(*find_runs(*key_columns), strict=True):
            members, (_, low_tile, high_tile) = slice(start, start + size), (
                column[start] for column in key_columns
            )
            sides = np.flatnonzero(tiles[members] == low_tile), np.flatnonzero(
                tiles[members] == high_tile
            )
            if not all(map(len, sides)):
                continue
            left, right = find_pairs(contents[members], *sides)
            if low_tile == high_tile:
                left, right = left[left < right], right[left < right]
            if len(left):
                is_new = ~_share_earlier_bucket(earlier_buckets[members], left, right)
                link_counts[members], local_roots = _compute_links_and_roots(
                    left[is_new], right[is_new], copies[members]
                )
                roots[members] = ids[members][local_roots]
        yield pa.record_batch({"id": ids, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )


def _align_batches_to_tile_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign batches by buffering the last tile pair of each, since it may continue in the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_start = find_runs(*(batch[name].to_numpy() for name in TILE_PAIR_KEY))[0][
            -1
        ]
        pending = [batch[last_start:]]
        yield batch[:last_start]
    yield from pending


def _compute_links_and_roots(
    left: np.ndarray, right: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's number of linked records and the minimum member index in its connected component."""
    vertices = np.concatenate([left, right])
    neighbours = np.concatenate([right, left])
    link_counts = np.zeros(len(copies), np.int64)
    roots = np.arange(len(copies))
    np.add.at(link_counts, vertices, copies[neighbours])
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, vertices, roots[neighbours])
        roots = roots[roots]
    return link_counts, roots


def _share_earlier_bucket(
    earlier_buckets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that share an earlier bucket and were therefore already counted."""
    bitmaps = build_shared_value_bitmaps(earlier_buckets)
    chunk_size = max(1, PAIR_WORDS_PER_BATCH // bitmaps.shape[1])
    chunks = (
        slice(start, start + chunk_size) for start in range(0, len(left), chunk_size)
    )
    return np.concatenate(
        [(bitmaps[left[chunk]] & bitmaps[right[chunk]]).any(axis=1) for chunk in chunks]
    )
