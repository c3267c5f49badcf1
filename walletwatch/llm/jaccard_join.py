"""An exact self-join of documents by the Jaccard similarity of their word shingles, using signature trees.

A single tree over the whole corpus would have every bit set near its root and prune nothing. The corpus is
therefore bucketed first by prefix filtering, which loses no pairs: two similar sets must share one of the few
rarest shingles of each. Trees are then built and traversed per bucket to find the matching pairs.

Sets of equal size that differ only in shingles found in no other set are equivalent. Only one representative
is indexed, so millions of pages generated from one template cost no more than millions of exact duplicates.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletwatch.llm import linking
from walletwatch.llm.corpus import corpus_size, select_id_and_text, deduplicate_by_key
from walletwatch.llm.exchange import (
    MESSAGE_SCHEMA,
    Arrays,
    Exchange,
    hashes_to_keys,
    enumerate_blocks,
)
from walletwatch.llm.id_filter import IdBloomFilter
from walletwatch.llm.signature_tree import SignatureJoin, is_similar
from walletwatch.llm.tasks import (
    prepare_workers,
    materialize_and_free_shuffles,
    iter_text_blocks,
)
from walletwatch.llm.words import (
    GOLDEN_RATIO,
    Words,
    to_list_array,
    hash_ngrams,
    counts_to_offsets,
    positions_in_groups,
    find_runs,
    mix64,
)

# Hash bits used to count shingles within a shard. A rare collision only adds an extra candidate to a bucket.
COUNTED_BITS = 40


def group_by_jaccard(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_members: int = linking.TILE_MEMBERS,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest id in the connected component) and n_links per document.

    A document's shingle set is its distinct n-grams of `shingle_words` words after ASCII lowercasing; a shorter
    text is a single shingle. Two documents are linked if their Jaccard similarity is at least `threshold`.
    Shingles are compared by hash.

    A null or blank text has an empty set and matches nothing, including other empty sets. Null and duplicate
    ids are handled by `deduplicate_by_key`. Other columns are ignored.
    """
    texts = deduplicate_by_key(select_id_and_text(documents), "doc_id")
    return _compute_groups(
        texts, shingle_words, threshold, tile_members, linking.link_records
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_members: int = linking.TILE_MEMBERS,
) -> DataFrame:
    """Keep the document with the smallest id in each `group_by_jaccard` group, with its columns unchanged.

    The groups are identical, but links are not counted, which avoids most comparisons within a large group.
    """
    documents = deduplicate_by_key(documents, "doc_id")
    groups = _compute_groups(
        select_id_and_text(documents),
        shingle_words,
        threshold,
        tile_members,
        linking.group_records,
    )
    duplicates = materialize_and_free_shuffles(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    bloom_filter = IdBloomFilter(duplicates, "doc_id")
    false_positives = bloom_filter.passing(documents).join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return bloom_filter.others(documents).union(false_positives)


def _compute_groups(
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_members: int,
    link_fn: Callable[..., DataFrame],
) -> DataFrame:
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < exact_threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    prepare_workers(texts.sparkSession)

    def add_shingle_sets(members: DataFrame) -> DataFrame:
        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                shingle_sets = Shingles.of(block["text"], shingle_words).sets()
                yield block.drop_columns("text").append_column("content", shingle_sets)

        return members.mapInArrow(
            shingle_batches,
            f"{members.drop('text').schema.toNullable().toDDL()}, content array<long>",
        )

    components = link_fn(
        _assign_buckets(texts, shingle_words, exact_threshold),
        texts.withColumnRenamed("doc_id", "id"),
        lambda shingle_sets, left, right: SignatureJoin(
            shingle_sets, exact_threshold
        ).pairs(left, right),
        tile_members,
        add_shingle_sets,
    )
    return components.withColumnsRenamed({"id": "doc_id", "size": "n_shingles"})


class Shingles(NamedTuple):
    """An inverted index of a batch of texts: sorted distinct shingles, their document frequencies and row indices."""

    keys: np.ndarray
    holders: np.ndarray
    rows: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        words = Words.of(pc.ascii_lower(texts))
        # Pad short texts so that each yields exactly one shingle.
        padding = np.where(
            words.counts > 0, np.maximum(0, shingle_words - words.counts), 0
        )
        hashes = np.insert(
            words.hashes(), np.repeat(np.cumsum(words.counts), padding), 0
        )
        lengths = words.counts + padding
        counts = np.maximum(0, lengths - shingle_words + 1)
        rows = np.repeat(np.arange(len(texts)), counts)
        starts = counts_to_offsets(lengths)[rows] + positions_in_groups(counts)

        keys, ranks = np.unique(
            hashes_to_keys(hash_ngrams(hashes, starts, shingle_words)),
            return_inverse=True,
        )
        # Sorting shingle rank and row packed into one integer is several times faster than sorting two columns.
        postings = np.sort(ranks << 32 | rows)
        postings = postings[find_runs(postings)[0]]
        return cls(
            keys, find_runs(postings >> 32)[1], postings & 0xFFFFFFFF, len(texts)
        )

    def sets(self) -> pa.ListArray:
        """Return the shingle set of each text."""
        keys_by_row = np.repeat(self.keys, self.holders)[np.argsort(self.rows)]
        return to_list_array(
            counts_to_offsets(np.bincount(self.rows, minlength=self.texts)), keys_by_row
        )


def _assign_buckets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each shingle's document frequency, and assign documents to buckets by their rarest shingles."""
    exchange = Exchange.sized(texts.sparkSession, corpus_size(texts)[1])

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate_blocks(iter_text_blocks(batches)):
            ids = block["doc_id"].to_numpy()
            shingles = Shingles.of(block["text"], shingle_words)
            min_doc_ids = ids[shingles.rows[counts_to_offsets(shingles.holders)[:-1]]]
            request = (
                exchange.shortened(shingles.keys, COUNTED_BITS),
                shingles.holders,
                min_doc_ids,
            )
            yield exchange.note(block_id, (ids, shingles.holders, shingles.rows))
            yield exchange.ask(block_id, exchange.shard_of(shingles.keys), request)

    def find_shared_shingles(shard: int, requests: Arrays) -> Arrays:
        shared_indices, *stats = linking.first_holders(shard, requests)
        return shared_indices, *stats, requests[0][shared_indices]

    def build_records(_: int, state: Arrays, responses: Arrays) -> pa.Table:
        ids, block_freqs, rows = state
        shared_indices, *stats = responses or [np.zeros(0, np.int64)] * 4
        key_order = np.argsort(shared_indices)
        counts = block_freqs[shared_indices[key_order]]
        doc_freqs, bucket_ids, keys = (
            np.repeat(column[key_order], counts) for column in stats
        )
        shared_rows = rows[
            np.repeat(counts_to_offsets(block_freqs)[shared_indices[key_order]], counts)
            + positions_in_groups(counts)
        ]

        sizes, shared_sizes = (
            np.bincount(postings, minlength=len(ids))
            for postings in (rows, shared_rows)
        )
        prefix_indices = _select_prefix_shingles(
            shared_rows, doc_freqs, sizes, shared_sizes, threshold
        )
        digests = _compute_digests(shared_rows, keys, sizes)
        matches_same_digest = is_similar(shared_sizes, 2 * sizes, threshold)
        return linking.build_records_table(
            ids,
            sizes,
            digests,
            matches_same_digest,
            (shared_rows[prefix_indices], bucket_ids[prefix_indices]),
        )

    requests = texts.sortWithinPartitions("doc_id").mapInArrow(
        build_requests, MESSAGE_SCHEMA
    )
    return exchange.finish(
        exchange.answer(requests, find_shared_shingles),
        build_records,
        linking.RECORD_SCHEMA,
    )


def _select_prefix_shingles(
    rows: np.ndarray,
    doc_freqs: np.ndarray,
    sizes: np.ndarray,
    shared_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return the indices of the shared shingles in each set's prefix. The input must be sorted by shingle key.

    The prefix is one longer than the maximum number of shingles a similar set can be missing. All sets use
    the same ordering: rarest first, then by key. Shingles unique to a set take up the first prefix positions.
    """
    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    remaining_slots = prefix_lengths - (sizes - shared_sizes)
    order = np.lexsort((doc_freqs, rows))
    return order[positions_in_groups(shared_sizes) < remaining_slots[rows[order]]]


def _compute_digests(
    rows: np.ndarray, shared_keys: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute a digest of two 64-bit integers per set that depends only on its size and shared shingles."""
    digests = np.tile(sizes.view(np.uint64), (2, 1))
    hashes = shared_keys.view(np.uint64)
    for digest_half in digests:
        hashes = mix64(hashes + GOLDEN_RATIO)
        np.add.at(digest_half, rows, hashes)
    return digests.T.ravel().view(np.int64)
