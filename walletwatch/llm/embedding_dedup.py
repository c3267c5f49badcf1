"""Near-duplicate embedding detection with E8 lattice locality-sensitive hashing (LSH).

Vectors that share a cell in any hash table are candidates, which are verified by exact cosine similarity.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from walletwatch.llm import linking
from walletwatch.llm.corpus import deduplicate_by_key
from walletwatch.llm.exchange import (
    MESSAGE_SCHEMA,
    Arrays,
    Exchange,
    hashes_to_keys,
    enumerate_blocks,
)
from walletwatch.llm.lattice import LatticeHash
from walletwatch.llm.tasks import prepare_workers
from walletwatch.llm.words import find_runs

CELLS_PER_BLOCK = 2**19
CELLS_PER_SHARD = 2**20
# Three lattices per cell keep random collisions rare up to this many vectors; each extra lattice supports 40x more.
VECTORS_FOR_THREE_LATTICES = 250_000
GAIN_PER_LATTICE = 40


def group_similar_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    n_lattices: int | None = None,
    seed: int = 0,
    tile_size: int = linking.TILE_MEMBERS,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per vector: vec_id, n_links, component_id (the smallest ID in the component) and kept.

    A candidate pair is linked if its double-precision cosine similarity is at least `threshold`. Every
    vector is indexed, and a pair exactly at the threshold is found with probability `recall` regardless of
    input size. A higher `n_lattices` gives finer cells, which need more hash tables for the same recall.

    An `embedding` that is null, empty or all zeros, or contains a null or non-finite value, is never linked.
    Shorter vectors are zero-padded. Null and duplicate IDs are handled by `deduplicate_by_key`.
    Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    spark = embeddings_df.sparkSession
    prepare_workers(spark)
    renamed_df = embeddings_df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("content")
    )
    vectors_df = deduplicate_by_key(renamed_df, "id")
    n_vectors = vectors_df.count()
    n_lattices = n_lattices or 3 + math.ceil(
        math.log(max(1, n_vectors / VECTORS_FOR_THREE_LATTICES), GAIN_PER_LATTICE)
    )
    lsh = LatticeHash.calibrated(threshold, recall, n_lattices, seed)

    def find_similar_pairs(
        vectors: pa.ListArray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        normalized = _normalize_vectors(vectors)
        left_matches, right_matches = np.nonzero(
            normalized[left] @ normalized[right].T >= threshold
        )
        return left[left_matches], right[right_matches]

    exchange = Exchange.sized(spark, n_vectors * lsh.cells_per_vector, CELLS_PER_SHARD)
    bucketed_df = _assign_buckets(vectors_df, lsh, exchange)
    linked_df = linking.link_records(
        bucketed_df, vectors_df, find_similar_pairs, tile_size
    )
    is_canonical = (col("id") == col("component_id")).alias("kept")
    return linked_df.select(
        col("id").alias("vec_id"), "n_links", "component_id", is_canonical
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors in double precision. Null, empty, zero and non-finite vectors become all zeros."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        vectors.flatten().cast(pa.float64()).to_numpy(False)
    )
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _compute_digests(vectors: np.ndarray, dims: np.ndarray) -> np.ndarray:
    """Compute a 128-bit content hash of each vector, returned as two int64 values per vector."""
    digests = (
        hashlib.blake2b(vec[:dim], digest_size=16).digest()
        for vec, dim in zip(vectors, dims, strict=True)
    )
    return np.frombuffer(b"".join(digests), np.int64)


def _assign_buckets(
    vectors_df: DataFrame, lsh: LatticeHash, exchange: Exchange
) -> DataFrame:
    """Assign vectors to candidate buckets by shared LSH cell. Only cell hashes are shuffled, not the vectors."""
    block_size = max(1, CELLS_PER_BLOCK // lsh.cells_per_vector)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[start : start + block_size]
            for batch in batches
            for start in range(0, len(batch), block_size)
        )
        for block_id, block in enumerate_blocks(blocks):
            ids = block["id"].to_numpy()
            vectors = _normalize_vectors(block["content"])
            dims = block["content"].value_lengths().fill_null(0).to_numpy()
            valid = np.flatnonzero(vectors.any(axis=1))
            cell_keys = hashes_to_keys(lsh.cells(vectors[valid]).ravel())
            order = np.argsort(cell_keys)
            row_indices, (starts, cell_sizes) = valid[
                order // lsh.cells_per_vector
            ], find_runs(cell_keys[order])
            unique_keys = cell_keys[order[starts]]
            min_ids = np.minimum.reduceat(ids[row_indices], starts)
            yield exchange.note(
                block_id,
                (ids, dims, _compute_digests(vectors, dims), cell_sizes, row_indices),
            )
            yield exchange.ask(
                block_id,
                exchange.shard_of(unique_keys),
                (unique_keys, cell_sizes, min_ids),
            )

    def build_records(_: int, block_state: Arrays, responses: Arrays) -> pa.Table:
        ids, dims, digests, cell_sizes, row_indices = block_state
        is_shared = np.zeros(len(cell_sizes), bool)
        min_ids = np.zeros(len(cell_sizes), np.int64)
        if responses:
            is_shared[responses[0]], min_ids[responses[0]] = True, responses[2]
        shared_mask = np.repeat(is_shared, cell_sizes)
        rows_and_buckets = (
            row_indices[shared_mask],
            np.repeat(min_ids, cell_sizes)[shared_mask],
        )
        return linking.build_records_table(
            ids, dims, digests, np.ones(len(ids), bool), rows_and_buckets
        )

    requests_df = vectors_df.sortWithinPartitions("id").mapInArrow(
        emit_requests, MESSAGE_SCHEMA
    )
    return exchange.finish(
        exchange.answer(requests_df, linking.first_holders),
        build_records,
        linking.RECORD_SCHEMA,
    )
