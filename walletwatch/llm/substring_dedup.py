"""Substring deduplication by streaming documents through suffix automata of reference shards.

Matching every document against automata of the whole corpus would be quadratic. Texts are therefore split
into overlapping sections, and fingerprints pair each section with earlier ones that share content with it.
Those earlier sections make up the reference shards. Each shard's automaton is built once and broadcast
to its candidate sections, where matching statistics on the actual words give the duplicate spans.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from walletwatch.llm.corpus import (
    WORD_PATTERN,
    corpus_size,
    bind_once,
    select_id_and_text,
    deduplicate_by_key,
)
from walletwatch.llm.exchange import (
    MESSAGE_SCHEMA,
    Arrays,
    Exchange,
    hashes_to_keys,
    enumerate_blocks,
    reduce_over_groups,
    find_duplicate_key_rows,
)
from walletwatch.llm.id_filter import IdBloomFilter
from walletwatch.llm.suffix_automaton import SuffixAutomaton, build_automaton
from walletwatch.llm.tasks import (
    prepare_workers,
    materialize_and_free_shuffles,
    materialize_and_drop_intermediates,
    iter_text_blocks,
)
from walletwatch.llm.words import (
    Words,
    distinct_rows,
    hash_ngrams,
    counts_to_offsets,
    positions_in_groups,
    pack_sort_keys,
)
from walletwatch.operators.joins import lookup_join

SECTION_WINDOWS = 128
# Adjacent sections go to the same shard, so that matching a long duplicate passage needs few automata.
NEIGHBOURING_SECTIONS = 16
SHARD_WORDS = 60_000
SHARDS_PER_TASK = 8
SECTIONS_PER_BATCH = 4_000
FINGERPRINT_BITS = 54
ROUTE_COLUMNS = ("doc_id", "section", "earlier_id", "earlier_section")
AUTOMATON_SCHEMA = "shard long, vocabulary binary, states binary"
DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 20, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove from each `text` every sequence of at least `min_words` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one, so the first occurrence
    is kept. Duplicates are detected on the original input, words are compared without normalization, and the
    remaining text keeps its whitespace. Adds n_words, n_removed and removed_spans (0-based word positions,
    end exclusive), replacing input columns of those names; all other columns pass through.

    A null text stays null and has no words. A fully duplicated text becomes empty. Null and
    duplicate ids are handled as described in `deduplicate_by_key`.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    prepare_workers(documents.sparkSession)
    documents = deduplicate_by_key(documents, "doc_id")
    find_spans = partial(
        _find_repeated_spans, select_id_and_text(documents), min_words, shard_words
    )
    spans_df = materialize_and_drop_intermediates(documents.sparkSession, find_spans)

    added_columns = ("n_words", "n_removed", "removed_spans")
    id_filter = IdBloomFilter(spans_df, "doc_id")
    records_df = documents.drop(*added_columns).select(
        "doc_id", struct("*").alias("record")
    )
    joined_df = (
        id_filter.passing(records_df)
        .join(spans_df, "doc_id", "left")
        .unionByName(id_filter.others(records_df), True)
    )
    dedup_result = arrow_udf(_remove_spans, DEDUP_RESULT_SCHEMA)(
        col("record.text").cast("string"), "spans"
    )
    result_df = joined_df.select("record", inline(array(dedup_result)))
    updated_record = col("record").withField("text", col("text")).alias("record")
    return result_df.select(updated_record, *added_columns).select(
        "record.*", *added_columns
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Return sorted, possibly overlapping word `spans` covering the duplicate passages of each affected `doc_id`."""
    pairs_df = materialize_and_free_shuffles(
        _find_candidate_section_pairs(texts, min_words)
    )
    num_reference_words = pairs_df.select(
        "earlier_id", "earlier_section"
    ).distinct().count() * (SECTION_WINDOWS + min_words)
    num_shards = max(1, math.ceil(num_reference_words / shard_words))
    sections_df = materialize_and_free_shuffles(
        _with_words(_assign_sections_to_shards(pairs_df, num_shards), texts, min_words)
    )

    # Automata are slow to build relative to their input size, so stop Spark from coalescing these partitions by size.
    references = sections_df.filter("batch IS NULL").repartition(
        math.ceil(num_shards / SHARDS_PER_TASK), "shard"
    )
    automata_df = materialize_and_free_shuffles(
        references.groupBy("shard").applyInArrow(_build_shard, AUTOMATON_SCHEMA)
    )
    section_list = collect_list(struct("doc_id", "section", "words")).alias("sections")
    batches = (
        sections_df.filter("batch IS NOT NULL")
        .groupBy("shard", "batch")
        .agg(section_list)
    )
    # Broadcast all automata if their total size is small enough; otherwise replicate each to its own batches.
    joined_df = lookup_join(batches, automata_df, "shard", spread_by="batch")
    spans = joined_df.mapInArrow(
        partial(_match_against_automata, min_words), "doc_id long, start long, end long"
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )


def _build_shard(references: pa.Table) -> pa.Table:
    ordered = references.sort_by(
        [("doc_id", "ascending"), ("section", "ascending")]
    ).to_pydict()
    vocabulary, states = build_automaton(
        list(zip(ordered["doc_id"], ordered["section"])), ordered["words"]
    )
    return pa.table(
        {"shard": ordered["shard"][:1], "vocabulary": [vocabulary], "states": [states]}
    )


def _match_against_automata(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for record in (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        automaton = SuffixAutomaton(record["vocabulary"], record["states"])
        matches = []
        for doc_id, section, words in map(dict.values, record["sections"]):
            spans, offset = (
                automaton.repeated_spans((doc_id, section), words, min_words),
                section * SECTION_WINDOWS,
            )
            matches += [(doc_id, offset + start, offset + end) for start, end in spans]
        yield pa.record_batch(
            list(np.array(matches, np.int64).reshape(-1, 3).T),
            ["doc_id", "start", "end"],
        )


def _find_candidate_section_pairs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return section pairs that link every duplicate window to a section containing an earlier occurrence."""
    exchange = Exchange.sized(texts.sparkSession, corpus_size(texts)[1])

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate_blocks(iter_text_blocks(batches)):
            words = Words.of(block["text"])
            window_counts = np.maximum(0, words.counts - min_words + 1)
            starts = positions_in_groups(window_counts)
            doc_offsets = np.repeat(counts_to_offsets(words.counts)[:-1], window_counts)
            keys = hashes_to_keys(
                hash_ngrams(words.hashes(), doc_offsets + starts, min_words)
            )
            ids = np.repeat(block["doc_id"].to_numpy(), window_counts)
            sections = starts // SECTION_WINDOWS

            # Any earlier occurrence is enough, so only each window's first occurrence in the block needs a request.
            dup_rows, first_rows = _match_to_first_occurrence(keys, ids, sections)
            yield exchange.note(
                block_id,
                distinct_rows(
                    ids[dup_rows],
                    sections[dup_rows],
                    ids[first_rows],
                    sections[first_rows],
                ),
            )
            unique_rows = np.delete(np.arange(len(keys)), dup_rows)
            unique_rows = unique_rows[np.argsort(keys[unique_rows])]
            keys = keys[unique_rows]
            request = (
                exchange.shortened(keys, FINGERPRINT_BITS),
                ids[unique_rows],
                sections[unique_rows],
            )
            yield exchange.ask(block_id, exchange.shard_of(keys), request)

    def handle_requests(_: int, requests: Arrays) -> Arrays:
        keys, ids, sections = requests
        dup_rows, first_rows = _match_to_first_occurrence(keys, ids, sections)
        pairs = (
            ids[dup_rows],
            sections[dup_rows],
            ids[first_rows],
            sections[first_rows],
        )
        unique_indices = np.unique(pack_sort_keys(*pairs), return_index=True)[1]
        unique_indices = unique_indices[np.argsort(dup_rows[unique_indices])]
        return [column[unique_indices] for column in (dup_rows, *pairs)]

    def merge_responses(_: int, local_pairs: Arrays, responses: Arrays) -> pa.Table:
        pairs = (
            map(np.concatenate, zip(local_pairs, responses[1:], strict=True))
            if responses
            else local_pairs
        )
        return pa.table(distinct_rows(*pairs), ROUTE_COLUMNS)

    requests = texts.sortWithinPartitions("doc_id").mapInArrow(
        build_requests, MESSAGE_SCHEMA
    )
    schema = ", ".join(f"{name} long" for name in ROUTE_COLUMNS)
    return exchange.finish(
        exchange.answer(requests, handle_requests), merge_responses, schema
    )


def _match_to_first_occurrence(
    keys: np.ndarray, ids: np.ndarray, sections: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows that repeat an earlier key and, for each, the index of the first occurrence."""
    repeated_rows, counts = find_duplicate_key_rows(keys)
    corpus_order = np.argsort(
        pack_sort_keys(ids[repeated_rows], sections[repeated_rows], repeated_rows)
    )
    ranks = np.empty_like(corpus_order)
    ranks[corpus_order] = np.arange(len(corpus_order))
    first_rows = repeated_rows[
        corpus_order[reduce_over_groups(np.minimum, ranks, counts)]
    ]
    return (
        repeated_rows[repeated_rows != first_rows],
        first_rows[repeated_rows != first_rows],
    )


def _assign_sections_to_shards(pairs_df: DataFrame, num_shards: int) -> DataFrame:
    """Map each section to the shards it is indexed in (null `batch`) or matched against (in a bounded batch)."""
    locality_hash = xxhash64(
        "earlier_id", floor(col("earlier_section") / NEIGHBOURING_SECTIONS)
    )
    sharded_df = pairs_df.withColumn("shard", pmod(locality_hash, lit(num_shards)))
    queries_df = sharded_df.select("doc_id", "section", "shard")
    batch_counts_df = queries_df.groupBy("shard").agg(
        ceil(count("*") / SECTIONS_PER_BATCH).alias("batches")
    )
    batch = pmod(xxhash64("doc_id", "section"), col("batches")).alias("batch")
    batched_df = lookup_join(
        queries_df, batch_counts_df, "shard", spread_by="doc_id"
    ).select("doc_id", "section", "shard", batch)
    return batched_df.union(
        sharded_df.select("earlier_id", "earlier_section", "shard", lit(None))
    )


def _with_words(
    assignments_df: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Add a `words` column covering every window that starts in the section."""

    def extract_sections(words: Column) -> Column:
        def add_words(assignment: Column) -> Column:
            section_words = F.slice(
                words,
                (assignment["section"] * SECTION_WINDOWS + 1).cast("int"),
                SECTION_WINDOWS + min_words - 1,
            )
            return assignment.withField(
                "words", array_join(section_words, " ").cast("binary")
            )

        return transform("roles", add_words)

    grouped_df = materialize_and_free_shuffles(
        assignments_df.groupBy("doc_id").agg(
            collect_set(struct("section", "shard", "batch")).alias("roles")
        )
    )
    sections = bind_once(
        regexp_extract_all("text", lit(WORD_PATTERN), 0), extract_sections
    )
    return (
        IdBloomFilter(grouped_df, "doc_id")
        .passing(texts)
        .join(grouped_df, "doc_id")
        .select("doc_id", inline(sections))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the sorted `spans` from each text and return structs matching `DEDUP_RESULT_SCHEMA`."""
    words = Words.of(texts.fill_null(""))
    word_offsets = counts_to_offsets(words.counts)
    byte_offsets = words.offsets
    results = texts.cast(pa.binary()).to_pylist()
    removed = [_merge_spans(row_spans or []) for row_spans in spans.to_pylist()]
    for row, merged in enumerate(removed):
        if not merged:
            continue
        starts, ends = (
            bounds[word_offsets[row] : word_offsets[row + 1]]
            for bounds in (words.starts, words.ends)
        )
        parts, cursor = [], byte_offsets[row]
        for start, end in merged:
            if end < len(starts):
                parts.append(words.content[cursor : starts[start]])
                cursor = starts[end]
            else:
                parts.append(
                    words.content[cursor : ends[start - 1] if start else cursor]
                )
                cursor = byte_offsets[row + 1]
        results[row] = b"".join([*parts, words.content[cursor : byte_offsets[row + 1]]])

    columns = {
        "text": pa.array(results, pa.binary()).view(pa.string()),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(
            [sum(end - start for start, end in merged) for merged in removed],
            pa.int64(),
        ),
        "removed_spans": pa.array(
            removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in map(dict.values, spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
