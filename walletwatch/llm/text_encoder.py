"""Text encoding with a `tokenizers` file, caching token ids per word when that gives identical results."""

import json
import os
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from walletwatch.llm.word_cache import WordCache
from walletwatch.llm.words import (
    to_list_array,
    is_space,
    counts_to_offsets,
    get_utf8_buffers,
)

WORDS_PER_CALL = 256
MAX_CACHE_BYTES = 64 * 2**20


class TextEncoder:
    """Encodes full texts, matching `tokenizers` output without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._words = (
            WordCache(self._encode_words, MAX_CACHE_BYTES)
            if _is_word_local(json.loads(definition))
            else None
        )
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._words:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.int32())
            )
        content, offsets = get_utf8_buffers(texts)
        return self._words.encode(content, offsets, _find_word_ends(content))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in chunks joined only at safe word boundaries, then split the ids per word by byte offset."""
        content, offsets = get_utf8_buffers(words)
        can_join = _find_word_ends(content)[offsets[1:-1] - 1]
        can_join[::WORDS_PER_CALL] = False
        chunk_offsets = [0, *offsets[1:-1][~can_join].tolist(), len(content)]
        encoded_chunks = (
            self._ids(content[start:end].tobytes().decode())
            for start, end in pairwise(chunk_offsets)
        )
        token_ids = np.fromiter(chain.from_iterable(encoded_chunks), np.int32)
        return to_list_array(
            np.searchsorted(counts_to_offsets(self._token_bytes[token_ids]), offsets),
            token_ids,
        )


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> TextEncoder:
    """Return an encoder cached per process, so that its word cache is reused across tasks."""
    return TextEncoder(definition)


def _is_word_local(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where no token spans a word and its trailing whitespace."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in definition["added_tokens"]
        )
    )


def _find_word_ends(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that end a known non-whitespace character and precede ASCII whitespace."""
    is_non_space = (content > 0x20) & (content < 0x7F)
    # Include two-byte characters from U+00C0 onward: accented Latin, Greek, Cyrillic, Hebrew and Arabic.
    is_non_space[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    return is_non_space[:-1] & is_space(content[1:])
