from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import documents, load_texts_with_edge_cases, write_documents
from tests.support.compare import get_physical_plan
from walletwatch.llm.piece_model import PieceModel
from walletwatch.llm.queries import PIECE_MODEL, sentence_piece_round_trip
from walletwatch.llm.sentence_pieces import (
    BacktrackingEncoder,
    PieceDecoder,
    decode_pieces,
    encode_pieces,
)
from walletwatch.llm.tasks import get_tokenizer_path

FRAGMENTS = [
    *"aeinrst1.-=*é漢🙂▁ \n\r;",
    "    ",
    "the",
    "ing",
    "tion",
    "====",
    "----",
    "...",
    "<s>",
]
# Token IDs covering special tokens, byte pieces, the full vocabulary, and the single-space piece.
IDS = st.integers(0, 2) | st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel.parse(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def encoder(model):
    return BacktrackingEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return PieceDecoder(model)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_backtracking_encoder_matches_sentencepiece(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_bos=True, add_eos=True
    )


def test_encoder_handles_tied_merges_and_concatenated_pieces(library, model, encoder):
    texts = [
        f"{padding}{char * count}{padding}"
        for char in " =a"
        for count in range(70)
        for padding in ("x", "")
    ]
    sampled_ids = np.random.default_rng(0).integers(300, len(model.pieces), (3000, 3))
    texts += [
        "".join(model.pieces[piece_id].text.strip() for piece_id in row)
        for row in sampled_ids
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_bos=True, add_eos=True
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(IDS), max_size=4))
def test_decoder_matches_sentencepiece_on_arbitrary_ids(library, decoder, id_lists):
    assert decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_control_token_terminates_multibyte_sequence(library, decoder):
    lead_id, continuation_id = (
        library.piece_to_id(f"<0x{byte:02X}>") for byte in "é".encode()
    )
    id_lists = [
        [lead_id, library.bos_id(), continuation_id],
        [],
        [library.bos_id(), lead_id, continuation_id, library.eos_id()],
    ]
    assert (
        decoder.decode(pa.array(id_lists)).to_pylist()
        == ["\ufffd\ufffd", "", "é"]
        == list(map(library.decode, id_lists))
    )


def test_decoder_skips_null_ids_and_rejects_out_of_range_ids(library, decoder):
    id_lists = pa.array([None, [None, 272]], pa.list_(pa.int32()))
    assert decoder.decode(id_lists).to_pylist() == ["", library.decode([272])]
    with pytest.raises(ValueError, match="between"):
        decoder.decode(pa.array([[32_000]]))


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.parse(b"")


def test_round_trip_digests_match_sentencepiece(spark, small_dir, tmp_path, library):
    texts = load_texts_with_edge_cases(small_dir)
    result_df = sentence_piece_round_trip(spark, write_documents(tmp_path, texts))
    encoded = {
        doc_id: library.encode(text or "", add_bos=True, add_eos=True)
        for doc_id, text in texts.items()
    }
    assert sorted(map(tuple, result_df.collect())) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in sorted(encoded.items())
    ]
    assert get_physical_plan(result_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, "twice"), (1, "twice"), (None, "no id"), (2, None)]]
)
def test_round_trip_preserves_all_rows_and_extra_columns(spark, rows):
    model_path = get_tokenizer_path(PIECE_MODEL)
    result = decode_pieces(
        encode_pieces(documents(spark, rows), model_path), model_path
    ).collect()
    assert sorted((row.decoded, row["a.b"]) for row in result) == sorted(
        (text or "", "extra") for _, text in rows
    )
