import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    lower_words,
    generate_prose,
    load_texts_with_edge_cases,
    write_documents,
)
from tests.support.compare import index_by_key
from walletwatch.llm import elias_fano, ngram_trie
from walletwatch.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from walletwatch.llm.ngram_trie import PROBABILITY_OF_CODE, quantise
from walletwatch.llm.queries import language_model_scores
from walletwatch.llm.words import argsort_keys


class ReferenceLanguageModel:
    """Dictionary-based n-gram model with the same smoothing as `LanguageModel`."""

    def __init__(self, texts, order=3, discount=0.9):
        self.order, self.discount = order, discount
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(order)
        )
        self.totals, self.followers = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1

    def grams(self, text):
        tokens = ["begin"] * (self.order - 1) + lower_words(text) + ["end"]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def scores(self, text):
        ngrams = self.grams(text)
        unigram_counts = np.array([self.counts[ngram[-1:]] for ngram in ngrams])
        interpolated_probs = unigram_probs = (unigram_counts + 1) / (
            self.totals[()] + self.followers[()] + 1
        )
        for n in range(2, self.order + 1):
            ngram_counts = np.array([self.counts[ngram[-n:]] for ngram in ngrams])
            context_counts = np.array([self.totals[ngram[-n:-1]] for ngram in ngrams])
            n_successors = np.array([self.followers[ngram[-n:-1]] for ngram in ngrams])
            discounted_probs = stored(
                np.maximum(ngram_counts - self.discount, 1e-9)
                / np.maximum(context_counts, 1)
            ) * (ngram_counts > 0)
            interpolated_probs = (
                discounted_probs
                + stored(
                    np.where(
                        context_counts,
                        self.discount * n_successors / np.maximum(context_counts, 1),
                        1,
                    )
                )
                * interpolated_probs
            )
        return (
            len(ngrams),
            (unigram_counts > 0).sum(),
            np.log10(unigram_probs).sum(),
            np.log10(interpolated_probs).sum(),
        )


def stored(probabilities):
    return PROBABILITY_OF_CODE[quantise(probabilities)]


@settings(deadline=None, database=None)
@given(
    *[
        st.lists(st.integers(0, 40) | st.integers(0, 2**62 - 1))
        | st.lists(st.integers(0, 300))
    ]
    * 2
)
def test_elias_fano_round_trip_and_successor_lookup(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    positions, found = encoded.successor(targets)
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert found.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_uses_about_two_bits_per_value_above_log2_mean_gap():
    values = np.sort(np.random.default_rng(0).integers(0, 10**7, 10**4))
    assert 8 * elias_fano.encode(values).nbytes / len(values) < math.log2(1000) + 2.1


def test_trie_matches_only_stored_ngrams_with_zero_copy_reads(tmp_path):
    rng = np.random.default_rng(0)
    uri = f"file:{tmp_path}/trie"
    ngrams = np.unique(rng.integers(0, 30, (600, 3)) ** 2, axis=0)
    contexts = np.unique(ngrams[:, :2], axis=0)
    probs = rng.uniform(0.001, 1, len(ngrams))
    backoffs = rng.uniform(0.001, 0.9, len(contexts))
    ngram_trie.write_trie(uri, list(ngrams.T), probs, backoffs)

    queries = np.vstack([ngrams, rng.integers(0, 32, (20_000, 3)) ** 2])
    expected_codes = dict(
        zip(map(tuple, [*ngrams, *contexts]), quantise(np.r_[probs, backoffs]))
    )
    prob_codes, backoff_codes = ngram_trie.look_up_ngrams(uri, list(queries.T))
    assert list(prob_codes) == [
        expected_codes.get(tuple(ngram), ngram_trie.CODE_OF_ZERO) for ngram in queries
    ]
    assert list(backoff_codes) == [
        expected_codes.get(tuple(ngram[:2]), ngram_trie.CODE_OF_ONE)
        for ngram in queries
    ]
    assert stored(probs) == pytest.approx(probs, rel=0.07)
    assert not any(array.flags.owndata for array in ngram_trie.map_arrays(uri))


def test_scores_match_reference_model(spark, small_dir, tmp_path):
    texts = load_texts_with_edge_cases(small_dir)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceLanguageModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = index_by_key(
        language_model_scores(spark, write_documents(tmp_path, texts)), "doc_id"
    )
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id in held_out_ids,
            reference.totals[()],
        )
        scores = row["n_tokens"], row["n_known"], row["base_score"], row["score"]
        assert scores == pytest.approx(reference.scores(texts[doc_id]))
    assert (
        sum(
            rows[doc_id]["score"] - rows[doc_id]["base_score"]
            for doc_id in held_out_ids
        )
        > 0
    )


def test_saved_model_with_contexts_split_across_shards_scores_larger_corpus(
    spark, output
):
    train_rows = [
        (seed % 9 or None, generate_prose(seed % 20, 150, vocabulary=40))
        for seed in range(25)
    ] + [(1, None)]
    train_language_model(
        documents(spark, train_rows), output, order=4, discount=0.5, shard_bytes=1500
    )
    model = LanguageModel.load(spark, output)
    reference = ReferenceLanguageModel([text for _, text in train_rows], 4, 0.5)
    assert len(ngram_trie.map_arrays(model.file(2, "spread"))[0]) > 3

    eval_rows = train_rows + [
        (seed, generate_prose(seed, 200, vocabulary=50)) for seed in range(100, 120)
    ]
    results = score_documents(documents(spark, eval_rows), model).collect(), [
        (doc_id, *reference.scores(text)) for doc_id, text in eval_rows
    ]
    actual, expected = (
        sorted(map(tuple, result), key=lambda row: (row[0] or 0, row[-1]))
        for result in results
    )
    assert actual == [pytest.approx(row) for row in expected]
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, train_rows), output)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []), order=2)
    assert score_documents(documents(spark, []), model).collect() == []
    assert tuple(
        score_documents(documents(spark, {7: "never seen"}), model).first()
    ) == (7, 3, 0, 0.0, 0.0)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**63 - 1)), st.integers(0, 63))
def test_argsort_keys_sorts_with_and_without_packed_row_indices(values, shift):
    keys = np.array(values, np.int64) >> shift
    order = argsort_keys(keys)
    assert sorted(order) == list(range(len(keys))) and list(keys[order]) == sorted(keys)


def test_elias_fano_lookup_does_not_use_searchsorted(monkeypatch):
    values = np.arange(5_000) ** 2
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    monkeypatch.delattr(np, "searchsorted")
    positions, found = encoded.successor(values)
    assert found.all() and list(encoded[positions]) == list(values)
