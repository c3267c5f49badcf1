import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from tests.llm.corpora import documents, load_texts_with_edge_cases, write_documents
from walletwatch.llm.queries import BYTE_TOKENIZER, token_file_round_trip
from walletwatch.llm.range_coder import MAX_VOCABULARY, decode_ids, encode_ids
from walletwatch.llm.tasks import get_tokenizer_path
from walletwatch.llm.text_encoder import TextEncoder
from walletwatch.llm.token_files import (
    BLOCK_INDEX,
    decode_block,
    encode_block,
    read_token_files,
    write_token_files,
)
from walletwatch.sources.store import Store

FRAGMENTS = [
    *"ab1.'é漢🙂à \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text("utf-8"))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(library, encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("count", [0, 1, 2, 1025, 150_001])
@pytest.mark.parametrize("vocabulary", [1, 256, 65_536, MAX_VOCABULARY])
def test_range_coder_round_trips_token_ids(count, vocabulary):
    rng = np.random.default_rng(count)
    uniform = rng.integers(0, vocabulary, count)
    skewed = -rng.zipf(1.5, count) % vocabulary
    ids = np.where(rng.random(count) < 0.5, uniform, skewed)
    assert np.array_equal(
        decode_ids(*encode_ids(ids, vocabulary), count, vocabulary), ids
    )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 32, (2, 60_000))

    def bits_per_triple(third):
        return (
            8
            * encode_ids(
                np.column_stack([first, 32 + second, 64 + third]).ravel(), 1000
            )[1].nbytes
            / len(third)
        )

    baseline_bits = bits_per_triple(rng.integers(0, 32, len(first)))
    assert baseline_bits < 3 * np.log2(96) + 1
    assert (
        max(bits_per_triple(second), bits_per_triple(first ^ second))
        < baseline_bits - 5
    )


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        encode_ids(np.array([5]), 5)


def test_detects_corrupted_block():
    block = encode_block(
        pa.array([1, None]), np.array([300, 700]), np.arange(1000), 1000
    )
    assert decode_block(block)[0].to_pylist() == [1, None]
    # Simulate corruption with bit flips and truncation.
    flipped = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in (0, 4, 8, 30, 40, len(block) - 1)
    ]
    for corrupted in (*flipped, block[:-4], block[:9]):
        with pytest.raises(ValueError, match="damaged"):
            decode_block(corrupted)


def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, small_dir, tmp_path, output, library
):
    texts = load_texts_with_edge_cases(small_dir)
    location = write_documents(tmp_path, list(texts.items())[::-1])
    encodings = (
        library.encode(texts[doc_id] or "", add_special_tokens=False)
        for doc_id in sorted(texts)
    )
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    expected = zip(
        sorted(texts),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted(
        map(tuple, token_file_round_trip(spark, location, output).collect())
    ) == list(expected)
    assert (
        0
        < sum(path.stat().st_size for path in Path(output).rglob("*.tok"))
        < 1.3 * sum(map(len, ids))
    )


def test_writes_null_and_duplicate_doc_ids_with_custom_tokenizer(spark, output):
    path = get_tokenizer_path("word_bpe_49k.json")
    rows = [(None, "No id"), (-4, None), (3, "Alike"), (3, "Alike"), (3, "Other")]
    write_token_files(documents(spark, rows[::-1]), output, path, end_id=60_000)
    rows = (
        documents(spark, rows)
        .select("doc_id", "text")
        .orderBy("doc_id", xxhash64("text"))
        .collect()
    )
    tokenizer = Tokenizer.from_file(path)
    actual = read_token_files(spark, output).orderBy("start").collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 60_000])
        for doc_id, text in rows
    ]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected


def test_skewed_doc_ids_are_balanced_across_files(spark, output, library, as_if_large):
    rows = [(None, f"text {index}") for index in range(600)] + [(7, "same text")] * 600
    write_token_files(
        documents(spark, rows).repartition(12),
        output,
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    actual = read_token_files(spark, output).orderBy("start").collect()
    expected = [
        (doc_id, (*library.encode(text, add_special_tokens=False).ids, 2))
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in actual
    ) == Counter(expected)
    start_offsets = accumulate((row.n_tokens for row in actual), initial=0)
    assert [(row.doc_id, row.start) for row in actual] == [
        (doc_id, start) for (doc_id, _), start in zip(rows, start_offsets)
    ]
    tokens_per_file = dict(
        Store(spark, output).read(BLOCK_INDEX).groupBy("file").sum("n_tokens").collect()
    )
    assert max(tokens_per_file.values()) < sum(tokens_per_file.values()) / 4


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert token_file_round_trip(spark, write_documents(tmp_path, [])).collect() == []
