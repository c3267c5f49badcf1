"""Word-level tokenization cache, so that repeated words only need a lookup."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from walletwatch.llm.words import Words, get_utf8_buffers


class WordCache:
    """Caches the output of `tokenize` per word, evicting the newest half of the entries once over `max_bytes`."""

    def __init__(self, tokenize: Callable[[pa.Array], pa.ListArray], max_bytes: int):
        self._tokenize = tokenize
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        # Word hashes in ascending order, and the cache entry index for each hash.
        self._hashes = np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int32)

    def encode(
        self, content: np.ndarray, offsets: np.ndarray, cut_after: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text. `cut_after` marks the bytes followed by a guaranteed token boundary."""
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = cut_after
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(word_offsets, offsets)),
            token_ids.values,
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_later_half()
        content, offsets = get_utf8_buffers(unique_words)
        hashes = Words(
            content,
            offsets,
            offsets[:-1],
            offsets[1:],
            np.ones(len(unique_words), np.int64),
        ).hashes()
        sort_order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[sort_order])
        entries = np.full(len(unique_words), -1, np.int32)
        if len(self._words):
            entries[sort_order] = self._entries.take(positions, mode="clip")
            entries[
                pc.not_equal(self._words.take(entries), unique_words).to_numpy(False)
            ] = -1

        if len(miss_indices := np.flatnonzero(entries < 0)):
            is_new = entries[sort_order] < 0
            new_words = unique_words.take(miss_indices)
            self._ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
            entries[miss_indices] = len(self._words) + np.arange(len(miss_indices))
            self._hashes = np.insert(
                self._hashes, positions[is_new], hashes[sort_order[is_new]]
            )
            self._entries = np.insert(
                self._entries, positions[is_new], entries[sort_order[is_new]]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(entries)

    def _forget_later_half(self) -> None:
        """Evict the newest half of the cache, since the words seen first tend to be the most frequent."""
        half = len(self._words) // 2
        self._words, self._ids = self._words[:half], self._ids[:half]
        self._hashes, self._entries = (
            self._hashes[self._entries < half],
            self._entries[self._entries < half],
        )
