"""Backtracking SentencePiece encoder and a decoder, with the same results as the sentencepiece library.

A sequence of pieces is the BPE encoding of a text if and only if re-encoding each adjacent pair from its
characters yields the same pair. The encoder therefore scans left to right, tries the longest piece first,
and backtracks when no piece is compatible with the previous one. No priority queue of merges is needed.
"""

import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline, make_valid_utf8

from walletwatch.llm.corpus import text_or_empty
from walletwatch.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_MARK, PieceModel
from walletwatch.llm.tasks import prepare_workers, iter_text_blocks
from walletwatch.llm.word_cache import WordCache
from walletwatch.llm.words import (
    to_list_array,
    pack_token_ids,
    counts_to_offsets,
    get_utf8_buffers,
)

MAX_CACHED_PAIRS = 250_000
MAX_CACHE_BYTES = 32 * 2**20
ENCODE_BATCH_BYTES = 2 * 2**20
DECODE_BATCH_SIZE = 128
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Add an `ids` column with the piece ids of each full `text`, wrapped in the BOS and EOS ids.

    Every row is encoded independently, including duplicates. A null text is treated as empty and gets only BOS and EOS.
    Invalid UTF-8 bytes are read as U+FFFD. An existing `ids` column is replaced; all other columns pass through.
    """
    model = _broadcast_model(documents.sparkSession, model_path)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _get_encoder(model.value).encode(texts)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each downstream use of the ids.
    return documents.withColumn(
        "ids", encode.asNondeterministic()(make_valid_utf8(text_or_empty()))
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column, replacing any column of that name.

    Control ids and nulls produce no output, so null `ids` decode to an empty string. Each byte piece that is not
    part of a valid character becomes U+FFFD. An out-of-vocabulary id raises an error.
    """
    model = _broadcast_model(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_decoder(model.value).decode(ids)

    return df.withColumn("decoded", decode("ids"))


def encode_and_decode(documents: DataFrame, model_path: str) -> DataFrame:
    """Run the equivalent of `encode_pieces` then `decode_pieces`, in one Python process per task instead of two.

    Also adds `packed_ids`, the same ids as little-endian unsigned 32-bit integers.
    """
    model = _broadcast_model(documents.sparkSession, model_path)
    output_columns = ["ids", "packed_ids", "decoded"]

    @arrow_udf("ids array<int>, packed_ids binary, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(model.value).encode(texts)
        packed = pack_token_ids(ids.offsets.to_numpy(), ids.values.to_numpy())
        return pa.StructArray.from_arrays(
            [ids, packed, _get_decoder(model.value).decode(ids)], output_columns
        )

    return documents.drop(*output_columns).select(
        "*", inline(array(round_trip(make_valid_utf8(text_or_empty()))))
    )


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    model_bytes = Path(model_path).read_bytes()
    PieceModel.parse(model_bytes)
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model_bytes)


class BacktrackingEncoder:
    """Encodes texts word by word, since no piece spans a word and the spaces that follow it."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        indexed_pieces = list(enumerate(model.pieces))
        self._byte_ids = {
            model.surface(piece)[0]: piece_id
            for piece_id, piece in indexed_pieces
            if piece.kind == BYTE
        }
        # Skip pieces that cannot be reached by merging their own characters; they never occur in an encoding.
        self._ids = {
            piece.text: piece_id
            for piece_id, piece in indexed_pieces
            if piece.kind == NORMAL and self._merge(piece.text) == [piece.text]
        }
        self._matcher = ahocorasick.Automaton()
        self._shorter: dict[str, str] = {}
        for text in self._ids:
            self._matcher.add_word(text, (len(text) - 1, text))
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._shorter[text] = next(
                (
                    prefix
                    for prefix in prefixes
                    if len(prefix) == 1 or prefix in self._ids
                ),
                "",
            )
        self._matcher.make_automaton()
        self._are_compatible = lru_cache(MAX_CACHED_PAIRS)(
            lambda left, right: self._merge(left + right) == [left, right]
        )
        self._words = WordCache(self._encode_words, MAX_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text, including the BOS and EOS ids."""
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for block in iter_text_blocks(
            [pa.record_batch({"text": texts.cast(pa.string())})], ENCODE_BATCH_BYTES
        ):
            chunks.append(self._encode_part(block["text"]))
            # Arrow's allocator would otherwise retain the temporary arrays, which are many times the size of the text.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    def _encode_part(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._model.leading_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        content, offsets = get_utf8_buffers(texts)
        is_space = content == ord(" ")
        encoded = self._words.encode(
            content, offsets, cut_after=is_space[1:] > is_space[:-1]
        )
        id_offsets = encoded.offsets.to_numpy()
        special_ids = np.tile([self._model.begin_id, self._model.end_id], len(texts))
        ids = np.insert(
            encoded.values.to_numpy(), np.repeat(id_offsets, 2)[1:-1], special_ids
        )
        return to_list_array(id_offsets + 2 * np.arange(len(id_offsets)), ids)

    def split(self, word: str) -> list[str]:
        """Split a word into pieces. An out-of-vocabulary character becomes its own piece."""
        length, longest_match = len(word), [*word, ""]
        for last_index, (last_offset, piece) in self._matcher.iter(word):
            longest_match[last_index - last_offset] = piece

        are_compatible = self._are_compatible
        longest_prefix = self._shorter
        # Bitset of failed positions. Only one valid sequence ends at each position, so a failed one is never retried.
        failed = bytearray(length // 8 + 1)
        pieces, pos, piece = [], 0, longest_match[0]
        while pos < length:
            if piece:
                end = pos + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (
                    not pos or are_compatible(pieces[-1], piece)
                ):
                    pieces.append(piece)
                    pos, piece = end, longest_match[end]
                    continue
            else:
                failed[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
            piece = longest_prefix.get(piece, "")
        return pieces

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, offsets, piece_to_id = [], [0], self._ids
        for word in words.to_numpy(False):
            for piece in self.split(word.decode()):
                if piece in piece_to_id:
                    ids.append(piece_to_id[piece])
                else:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
            offsets.append(len(ids))
        return to_list_array(np.array(offsets), np.array(ids, np.int32))

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges by highest score, leftmost first on ties. Only called on one or two pieces."""
        symbols, scores = list(text), self._scores
        while True:
            best_index, best_score = 0, float("-inf")
            for i in range(1, len(symbols)):
                if (
                    score := scores.get(symbols[i - 1] + symbols[i], best_score)
                ) > best_score:
                    best_index, best_score = i, score
            if not best_index:
                return symbols
            symbols[best_index - 1 : best_index + 1] = [
                symbols[best_index - 1] + symbols[best_index]
            ]


class PieceDecoder:
    """Decodes lists of piece ids into texts."""

    def __init__(self, model: PieceModel):
        surfaces = [model.surface(piece) for piece in model.pieces]
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if model.leading_space and piece.kind == NORMAL
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces, strict=True)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_shown = np.array([piece.kind != CONTROL for piece in model.pieces])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded text for each list of ids."""
        batches = (
            id_lists[start : start + DECODE_BATCH_SIZE]
            for start in range(0, len(id_lists) + 1, DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays(list(map(self._decode_part, batches)))

    def _decode_part(self, id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten()
        vocab_size = len(self._is_shown)
        ids = flat_ids.fill_null(0).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"piece ids must lie between 0 and {vocab_size - 1}")
        is_not_null = flat_ids.is_valid().to_numpy(False)
        is_visible = self._is_shown[ids]
        visible = np.flatnonzero(is_not_null & is_visible)
        control_positions = np.searchsorted(
            visible, np.flatnonzero(is_not_null & ~is_visible)
        )
        ids = ids[visible]
        id_offsets = np.searchsorted(
            visible, counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        ids[id_offsets[:-1][np.diff(id_offsets) > 0]] += vocab_size

        content, offsets = get_utf8_buffers(self._surfaces.take(ids))
        # Byte pieces on either side of a control id must not combine into one character.
        split_points = np.union1d(id_offsets, control_positions)
        segments = [
            _decode_utf8(content[start:end].tobytes())
            for start, end in pairwise(offsets[split_points].tolist())
        ]
        segment_ranges = pairwise(np.searchsorted(split_points, id_offsets).tolist())
        return pa.array(
            ["".join(segments[first:last]) for first, last in segment_ranges],
            pa.string(),
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return INVALID_BYTE_PATTERN.sub(
            "\ufffd", content.decode(errors="surrogateescape")
        )


@lru_cache(maxsize=1)
def _get_encoder(model_file: bytes) -> BacktrackingEncoder:
    return BacktrackingEncoder(PieceModel.parse(model_file))


@lru_cache(maxsize=1)
def _get_decoder(model_file: bytes) -> PieceDecoder:
    return PieceDecoder(PieceModel.parse(model_file))
