"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups directly on the encoded data.

The low bits of each value are stored verbatim. The high bits are unary-coded in a bit vector, as the number
of zeros before the value's set bit. This takes about 2 + log2(max_value / count) bits per value.
"""

from functools import cached_property

import numpy as np

HEADER_WORDS = 3
# With at most this many low bits, one unaligned eight-byte read always holds them all.
MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-decreasing, non-negative `values` as 64-bit words: a header, the low bits, then the high bits."""
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = min(MAX_LOW_BITS, max(0, (max_value // max(count, 1)).bit_length() - 1))
    low = np.zeros(count * low_bits // 64 + 2, np.uint64)
    bit_offsets = np.arange(count) * low_bits
    low_values = (values & ((1 << low_bits) - 1)).view(np.uint64)
    word_indices = bit_offsets >> 6
    shifts = (bit_offsets & 63).view(np.uint64)
    np.add.at(low, word_indices, low_values << shifts)
    np.add.at(low, word_indices + 1, low_values >> 1 >> (63 - shifts))

    high = np.zeros(((count + (max_value >> low_bits) + 1) // 64 + 1) * 64, bool)
    high[(values >> low_bits) + np.arange(count)] = True
    header = np.array([count, low_bits, len(low)], np.uint64)
    return np.concatenate(
        [header, low, np.packbits(high, bitorder="little").view(np.uint64)]
    )


class EliasFano:
    """Zero-copy view of the words returned by `encode`, which may be memory-mapped."""

    def __init__(self, words: np.ndarray):
        self._count, self._low_bits, num_low_words = map(int, words[:HEADER_WORDS])
        self._eight_low_bytes_at = np.ndarray(
            8 * num_low_words - 7, "<i8", words, 8 * HEADER_WORDS, strides=1
        )
        self._high = words[HEADER_WORDS + num_low_words :].view(np.uint8)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices) << self._low_bits | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        last_bucket = 8 * len(self._high) - self._count - 1
        buckets = np.minimum(targets >> self._low_bits, last_bucket)
        target_low = targets & ((1 << self._low_bits) - 1)
        bucket_ends = self._zeros[buckets] - buckets
        indices = (self._zeros[np.maximum(buckets - 1, 0)] - buckets + 1) * (
            buckets > 0
        )

        active = np.flatnonzero(indices < bucket_ends)
        lower = indices[active]
        upper = bucket_ends[active]
        while len(active):
            mid = (lower + upper) >> 1
            is_below = self._low(mid) < target_low[active]
            lower = lower + (mid + 1 - lower) * is_below
            upper = mid + (upper - mid) * is_below
            indices[active] = lower
            unresolved = np.flatnonzero(lower < upper)
            active = active[unresolved]
            lower = lower[unresolved]
            upper = upper[unresolved]
        return indices, (indices < bucket_ends) & (self._low(indices) == target_low)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return self._eight_low_bytes_at[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._low_bits) - 1
        )

    @cached_property
    def _ones(self) -> np.ndarray:
        return _find_set_bits(self._high)

    @cached_property
    def _zeros(self) -> np.ndarray:
        return _find_set_bits(~self._high)


def _find_set_bits(bit_vector: np.ndarray) -> np.ndarray:
    """Return the positions of all set bits. For large query batches, this is faster than a search per query."""
    return np.flatnonzero(np.unpackbits(bit_vector, bitorder="little").view(bool))
