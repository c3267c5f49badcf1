"""Train an n-gram language model on a full corpus, store it in sharded Elias-Fano tries, and score documents.

Each text is tokenized into ASCII-lowercased words followed by one end token. Smoothing is interpolated
absolute discounting over an add-one unigram model:

    P(word | context) = (count(context, word) - discount) / count(context)
                        + discount * distinct_successors(context) / count(context) * P(word | shorter context)

Nothing is pruned, so the model grows with the corpus and is never broadcast or collected. Blocks of documents
send their distinct n-grams to the task that memory-maps the matching shard, and receive two bytes per n-gram.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletwatch.llm import ngram_trie
from walletwatch.llm.corpus import corpus_size, select_id_and_text
from walletwatch.llm.exchange import (
    MESSAGE_SCHEMA,
    Arrays,
    Exchange,
    hashes_to_keys,
    enumerate_blocks,
)
from walletwatch.llm.ngram_trie import PROBABILITY_OF_CODE
from walletwatch.llm.packing import unpack
from walletwatch.llm.tasks import (
    prepare_workers,
    materialize_and_free_shuffles,
    iter_text_blocks,
)
from walletwatch.llm.words import (
    GOLDEN_RATIO,
    Words,
    counts_to_offsets,
    find_runs,
    mix64,
    pack_sort_keys,
    argsort_keys,
)
from walletwatch.session import discarding_intermediates, intermediate_location
from walletwatch.sources import files

BEGIN_ID, UNKNOWN_ID, FIRST_WORD_ID = 0, 1, 2
END_KEY = 0
MANIFEST = "model.json"
SHARD_BYTES = 7 * 2**20
# A context that occurs shard_bytes / HOT_CONTEXT_DIVISOR times would fill about a fifth of a shard.
HOT_CONTEXT_DIVISOR = 32
MAX_HOT_CONTEXTS = 2**22
# Shard summaries for one order: frequent n-grams with their counts, and hot contexts with their successor counts.
SUMMARY_SCHEMA = "is_ngram boolean, key long, amount long"
TOKENS, DISTINCT_TOKENS = 0, 1


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model: its location, shard layout and token totals.

    N-grams are partitioned by context. To avoid skew, the n-grams of a hot context (one that occurs at least
    `spread_from` times) are distributed across all shards.
    """

    location: str
    order: int
    discount: float
    shards: int
    shard_bytes: int
    spread_from: int
    tokens: int = 0
    distinct_tokens: int = 0

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LanguageModel":
        """Load a model that `train_language_model` has finished writing to `location`."""
        manifest = json.loads(files.read_text(spark, files.join(location, MANIFEST)))
        return cls(**manifest | {"location": files.qualify_path(spark, location)})

    def file(self, order: int, name: int | str) -> str:
        return files.join(self.location, f"order-{order}", f"{name}.arrow")

    def word_ids(self, ranks: np.ndarray, shard: int) -> np.ndarray:
        """Assign word ids by interleaving per-shard ranks, so frequent words get small ids without a global sort."""
        return FIRST_WORD_ID + ranks * self.shards + shard


def train_language_model(
    documents: DataFrame,
    output: str | None = None,
    order: int = 3,
    discount: float = 0.9,
    shard_bytes: int = SHARD_BYTES,
) -> LanguageModel:
    """Count all n-grams in the corpus and write the model to the new directory `output` or to shared scratch space.

    All rows are counted, including duplicates. A null text is treated as empty and yields only the end token.
    An empty table produces a model in which every token is out of vocabulary.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 1, and the discount between 0 and 1"
        )
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    prepare_workers(spark)
    location = files.qualify_path(spark, output or intermediate_location(spark))
    if files.list_names(spark, location, MANIFEST):
        raise FileExistsError(f"{location} holds a model already")
    num_rows, text_bytes = corpus_size(texts)
    exchange = Exchange.sized(spark, text_bytes + num_rows, shard_bytes)
    # The token count is at most text_bytes + num_rows, which bounds the number of hot contexts.
    hot_threshold = max(
        shard_bytes // HOT_CONTEXT_DIVISOR,
        math.ceil((text_bytes + num_rows) / MAX_HOT_CONTEXTS),
    )
    model = LanguageModel(
        location, order, discount, exchange.shards, shard_bytes, hot_threshold
    )

    with discarding_intermediates(spark):
        word_counts = _sort_deterministically(texts).mapInArrow(
            partial(_count_words, exchange), MESSAGE_SCHEMA
        )
        hot_contexts, totals = _merge_summaries(
            exchange.gather(
                word_counts, partial(_build_vocabulary, model), SUMMARY_SCHEMA
            )
        )
        model = replace(
            model, tokens=totals[TOKENS], distinct_tokens=totals[DISTINCT_TOKENS]
        )
        blocks = _build_token_blocks(texts, model, exchange)
        for size in range(2, order + 1):
            begin_key = _hash_ngrams([np.array([BEGIN_ID])] * (size - 1)).item()
            hot_contexts = _train_order(
                blocks,
                model,
                exchange,
                size,
                hot_contexts | ({begin_key: num_rows} if num_rows else {}),
            )
    files.create_text(spark, files.join(location, MANIFEST), json.dumps(asdict(model)))
    return model


def _train_order(
    blocks: DataFrame,
    model: LanguageModel,
    exchange: Exchange,
    size: int,
    hot_contexts: dict[int, int],
) -> dict[int, int]:
    """Write the tries for one order, given its hot context counts. Return the hot context counts for the next order."""
    keys, counts = (
        np.array(sorted(hot_contexts.items()), np.int64).reshape(-1, 2).T.copy()
    )
    ngram_trie.write_arrays(model.file(size, "spread"), [keys, counts])
    ngrams = blocks.mapInArrow(
        partial(_send_ngrams, model, exchange, size, counted=True), MESSAGE_SCHEMA
    )
    hot_ngrams, successor_counts = _merge_summaries(
        exchange.gather(ngrams, partial(_build_trie, model, size), SUMMARY_SCHEMA)
    )
    # No single shard sees all successors of a hot context. A context that ends a text has none and is never looked up.
    backoffs = (
        model.discount
        * np.array([successor_counts.get(key, 1) for key in keys.tolist()])
        / counts
    )
    ngram_trie.write_arrays(
        model.file(size, "spread-backoffs"), [ngram_trie.quantise(backoffs)]
    )
    return hot_ngrams


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, and the log10 probabilities unigram_score and score for each input row.

    Rows are scored independently, including those with null or duplicate ids. A null text is treated as empty
    and gets the score of the end token. Other columns are ignored.
    """
    texts = select_id_and_text(documents)
    prepare_workers(texts.sparkSession)
    # Split each shard's requests into several groups when the corpus is larger than the training set.
    splits_per_shard = round(
        sum(corpus_size(texts)) / (model.shards * model.shard_bytes)
    )
    exchange = Exchange(model.shards, max(1, splits_per_shard))
    messages = blocks = _build_token_blocks(texts, model, exchange)
    for size in range(2, model.order + 1):
        requests = blocks.mapInArrow(
            partial(_send_ngrams, model, exchange, size, counted=False), MESSAGE_SCHEMA
        )
        messages = messages.union(
            materialize_and_free_shuffles(
                exchange.answer(requests, partial(_look_up_ngrams, model, size))
            )
        )
    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    return exchange.finish(messages, partial(_score_block, model, exchange), schema)


class _TokenBlock(NamedTuple):
    """Dictionary-encoded documents: `tokens` index into the block's sorted word `ids` and their training `counts`."""

    doc_ids: np.ndarray
    has_id: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    def before(self, lag: int) -> np.ndarray:
        """Return the tokens shifted by `lag` positions within each document, padded at the start with `BEGIN_ID`."""
        lagged = np.roll(self.tokens, lag)
        starts = counts_to_offsets(self.lengths)[:-1]
        for offset in range(lag):
            lagged[starts[self.lengths > offset] + offset] = BEGIN_ID
        return lagged


class _Ngrams(NamedTuple):
    """The sorted distinct n-grams of a block, stored as columns of `tokens`, with their `counts`.

    `ends` holds each occurrence's end position, grouped by n-gram. `by_shard` sorts the n-grams to align with `shards`.
    """

    tokens: list[np.ndarray]
    counts: np.ndarray
    ends: np.ndarray
    by_shard: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(
        cls, block: _TokenBlock, size: int, model: LanguageModel, exchange: Exchange
    ) -> "_Ngrams":
        columns = [
            *(block.before(lag) for lag in reversed(range(1, size))),
            block.tokens,
        ]
        keys = pack_sort_keys(*columns)
        ends = argsort_keys(keys)
        starts, counts = find_runs(keys[ends])
        distinct_ends = ends[starts]
        tokens = [column[distinct_ends] for column in columns]

        context_starts, successor_counts = find_runs(*tokens[:-1])
        context_keys = _hash_ngrams(
            [block.ids[column[context_starts]] for column in tokens[:-1]]
        )
        shard_ids = exchange.shard_of(context_keys)
        shard_ids[_find_hot_contexts(model, size, context_keys)[0]] = -1
        shard_ids = np.repeat(shard_ids, successor_counts)
        hot_rows = np.flatnonzero(shard_ids < 0)
        shard_ids[hot_rows] = exchange.shard_of(
            _hash_ngrams([block.ids[column[hot_rows]] for column in tokens])
        )
        packed = np.sort(shard_ids << 32 | np.arange(len(shard_ids)))
        return cls(tokens, counts, ends, packed & 0xFFFFFFFF, packed >> 32)

    def at_tokens(self, values: np.ndarray) -> np.ndarray:
        """Map per-n-gram `values`, given in shard order, to the token positions where each n-gram ends."""
        per_ngram = np.empty_like(values, shape=len(self.counts))
        per_token = np.empty_like(values, shape=len(self.ends))
        per_ngram[self.by_shard] = values[: len(per_ngram)]
        per_token[self.ends] = np.repeat(per_ngram, self.counts)
        return per_token


def _hash_ngrams(words: Arrays) -> np.ndarray:
    hashes = np.zeros(len(words[0]), np.uint64)
    for column in words:
        hashes = mix64(hashes + GOLDEN_RATIO + column.view(np.uint64))
    return hashes_to_keys(hashes)


def _find_hot_contexts(
    model: LanguageModel, size: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the hot contexts in `keys`, and their positions in the model's hot context list."""
    hot_keys = ngram_trie.map_arrays(model.file(size, "spread"))[0]
    positions = pc.index_in(keys, value_set=pa.array(hot_keys)).fill_null(-1).to_numpy()
    rows = np.flatnonzero(positions >= 0)
    return rows, positions[rows]


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    return texts.sortWithinPartitions("doc_id", "text")


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return (
        np.insert(hashes_to_keys(words.hashes()), np.cumsum(words.counts), END_KEY),
        words.counts + 1,
    )


def _count_words(
    exchange: Exchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, block in enumerate_blocks(iter_text_blocks(batches)):
        keys, counts = np.unique(_hash_tokens(block["text"])[0], return_counts=True)
        yield exchange.ask(block_id, exchange.shard_of(keys), (keys, counts))


def _sum_by_key(
    requests: Arrays, num_key_columns: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Group by the first `num_key_columns` columns and sum the last column. The result is sorted by key."""
    *columns, counts = requests or [np.zeros(0, np.int64)] * (num_key_columns + 1)
    keys = pack_sort_keys(*columns)
    order = argsort_keys(keys)
    starts = find_runs(keys[order])[0]
    return [column[order[starts]] for column in columns], np.add.reduceat(
        counts[order], starts
    )


def _build_shard_summary(
    words: Arrays,
    counts: np.ndarray,
    hot_threshold: int,
    keys: np.ndarray,
    amounts: np.ndarray,
) -> pa.Table:
    hot_rows = np.flatnonzero(counts >= hot_threshold)
    return pa.table(
        {
            "is_ngram": np.arange(len(hot_rows) + len(keys)) < len(hot_rows),
            "key": np.concatenate(
                [_hash_ngrams([column[hot_rows] for column in words]), keys]
            ),
            "amount": np.concatenate([counts[hot_rows], amounts]),
        }
    )


def _merge_summaries(summaries: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Collect frequent n-gram counts and other totals, summed across shards; at most `MAX_HOT_CONTEXTS` of each."""
    rows = materialize_and_free_shuffles(
        summaries.groupBy("is_ngram", "key").agg(F.sum("amount").alias("amount"))
    ).collect()
    return tuple(
        {row.key: row.amount for row in rows if row.is_ngram == is_ngram}
        for is_ngram in (True, False)
    )


def _build_vocabulary(model: LanguageModel, shard: int, requests: Arrays) -> pa.Table:
    (keys,), counts = _sum_by_key(requests, 1)
    ids = model.word_ids(
        ngram_trie.write_vocabulary(model.file(1, shard), keys, counts), shard
    )
    totals = np.array([counts.sum(), len(keys)])
    return _build_shard_summary(
        [ids], counts, model.spread_from, np.array([TOKENS, DISTINCT_TOKENS]), totals
    )


def _build_token_blocks(
    texts: DataFrame, model: LanguageModel, exchange: Exchange
) -> DataFrame:
    """Encode the texts as word ids and materialize one `_TokenBlock` state message per block."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate_blocks(iter_text_blocks(batches)):
            keys, lengths = _hash_tokens(block["text"])
            keys, tokens = np.unique(keys, return_inverse=True)
            doc_ids = block["doc_id"].fill_null(0).to_numpy()
            has_id = block["doc_id"].is_valid().to_numpy(False)
            yield exchange.note(block_id, (doc_ids, has_id, lengths, tokens))
            yield exchange.ask(block_id, exchange.shard_of(keys), (keys,))

    def look_up_word_ids(shard: int, requests: Arrays) -> Arrays:
        rows, ranks, counts = ngram_trie.look_up_words(
            model.file(1, shard), requests[0]
        )
        return rows, model.word_ids(ranks, shard), counts

    def encode_block(block_id: int, note: Arrays, answers: Arrays) -> pa.Table:
        *doc_columns, tokens = note
        rows, ids, counts = answers or [np.zeros(0, np.int64)] * 3
        id_order = np.argsort(ids)
        token_map = np.full(tokens.max() + 1, UNKNOWN_ID)
        token_map[rows[id_order]] = FIRST_WORD_ID + np.arange(len(rows))
        ids = np.r_[BEGIN_ID, UNKNOWN_ID, ids[id_order]]
        counts = np.r_[0, 0, counts[id_order]]
        return pa.Table.from_batches(
            [
                exchange.note(
                    block_id, _TokenBlock(*doc_columns, token_map[tokens], ids, counts)
                )
            ]
        )

    requests = _sort_deterministically(texts).mapInArrow(build_requests, MESSAGE_SCHEMA)
    return materialize_and_free_shuffles(
        exchange.finish(
            exchange.answer(requests, look_up_word_ids), encode_block, MESSAGE_SCHEMA
        )
    )


def _send_ngrams(
    model: LanguageModel,
    exchange: Exchange,
    size: int,
    batches: Iterator[pa.RecordBatch],
    counted: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, payload in zip(
            batch["sender"].to_pylist(), batch["payload"], strict=True
        ):
            block = _TokenBlock(*unpack(payload.as_buffer()))
            ngrams = _Ngrams.of(block, size, model, exchange)
            words = [block.ids[column[ngrams.by_shard]] for column in ngrams.tokens]
            columns = [*words, ngrams.counts[ngrams.by_shard]] if counted else words
            # Give each order its own range of row indices so that all responses can be read together.
            yield exchange.ask(
                block_id, ngrams.shards, columns, first=(size - 2) * len(block.tokens)
            )


def _build_trie(
    model: LanguageModel, size: int, shard: int, requests: Arrays
) -> pa.Table:
    words, counts = _sum_by_key(requests, size)
    starts, successor_counts = find_runs(*words[:-1])
    totals = np.add.reduceat(counts, starts)
    context_keys = _hash_ngrams([column[starts] for column in words[:-1]])
    hot_rows, hot_positions = _find_hot_contexts(model, size, context_keys)
    totals[hot_rows] = ngram_trie.map_arrays(model.file(size, "spread"))[1][
        hot_positions
    ]
    probabilities = (counts - model.discount) / np.repeat(totals, successor_counts)
    ngram_trie.write_trie(
        model.file(size, shard),
        words,
        probabilities,
        model.discount * successor_counts / totals,
    )
    return _build_shard_summary(
        words,
        counts,
        model.spread_from,
        context_keys[hot_rows],
        successor_counts[hot_rows],
    )


def _look_up_ngrams(
    model: LanguageModel, size: int, shard: int, words: Arrays
) -> Arrays:
    probabilities, backoffs = ngram_trie.look_up_ngrams(model.file(size, shard), words)
    hot_rows, hot_positions = _find_hot_contexts(model, size, _hash_ngrams(words[:-1]))
    backoffs[hot_rows] = ngram_trie.map_arrays(model.file(size, "spread-backoffs"))[0][
        hot_positions
    ]
    return np.arange(len(backoffs)), probabilities, backoffs


def _score_block(
    model: LanguageModel, exchange: Exchange, _: int, note: Arrays, answers: Arrays
) -> pa.Table:
    block = _TokenBlock(*note)
    counts = block.counts[block.tokens]
    starts = counts_to_offsets(block.lengths)[:-1]
    prob_codes, backoff_codes = np.zeros((2, (model.order - 1) * len(counts)), np.uint8)
    if answers:
        prob_codes[answers[0]], backoff_codes[answers[0]] = answers[1:]

    probabilities = unigram_probs = (counts + 1) / (
        model.tokens + model.distinct_tokens + 1
    )
    for size in range(2, model.order + 1):
        ngrams, offset = _Ngrams.of(block, size, model, exchange), (size - 2) * len(
            counts
        )
        discounted_probs, backoffs = (
            PROBABILITY_OF_CODE[ngrams.at_tokens(codes[offset:])]
            for codes in (prob_codes, backoff_codes)
        )
        probabilities = discounted_probs + backoffs * probabilities
    return pa.table(
        {
            "doc_id": pa.array(block.doc_ids, mask=block.has_id == 0),
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(np.log10(probabilities), starts),
        }
    )
