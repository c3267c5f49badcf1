"""Vectorized extraction and hashing of words and word n-grams in a block of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects all output bits."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given consecutive group sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all `columns`."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def pack_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Pack `columns` into one order-preserving integer key per row, which sorts much faster than the columns."""
    keys, key_bits = _compress_range(columns[0], 63)
    for column in columns[1:]:
        values, value_bits = _compress_range(column, 31)
        if key_bits + value_bits > 63:
            keys, key_bits = _compress_range(keys, 63 - value_bits)
        keys = keys << value_bits | values
        key_bits = key_bits + value_bits
    return keys


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the non-negative `keys` in ascending order.

    If the key and row index fit in 63 bits, they are packed and sorted as one value, which is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys)
    indices = keys << index_bits
    indices |= np.arange(len(keys))
    indices.sort()
    indices &= (1 << index_bits) - 1
    return indices


def _compress_range(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, int]:
    """Return offsets from the minimum, or dense ranks if those exceed `max_bits`, along with their bit width."""
    min_value = int(values.min()) if len(values) else 0
    bit_width = (int(values.max(initial=min_value)) - min_value).bit_length()
    if bit_width <= max_bits:
        return values - min_value, bit_width
    unique_values, ranks = np.unique(values, return_inverse=True)
    return ranks, len(unique_values).bit_length()


def distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """Return `columns` with their rows deduplicated and sorted in ascending order."""
    keys = pack_sort_keys(*columns)
    sort_order = np.argsort(keys)
    unique_indices = sort_order[find_runs(keys[sort_order])[0]]
    return [column[unique_indices] for column in columns]


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by slicing `values` between consecutive `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_token_ids(offsets: np.ndarray, token_ids: np.ndarray) -> pa.Array:
    """Serialize the `token_ids` between consecutive `offsets` as little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the byte offsets that delimit each text."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (content == 0x20) | (content - np.uint8(0x09) <= 0x0D - 0x09)


class Words(NamedTuple):
    """The bytes and offsets of a block of texts, the byte range of each word, and the word count per text."""

    content: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        content, offsets = get_utf8_buffers(texts)
        in_word = ~is_space(content)
        continues_word = np.zeros(len(content) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(
            content, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in eight-byte chunks."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.content) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO

        long_word_idx = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, chunk_counts)
        offsets = 8 * (positions_in_groups(chunk_counts) + 1)
        chunks = (
            uint64_view[self.starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        chunk_hashes = mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_RATIO)
        hashes[long_word_idx] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(chunk_counts)[:-1]
        )
        return mix64(hashes)


def hash_ngrams(
    word_hashes: np.ndarray, start_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Compute a 64-bit hash of the word n-gram that begins at each of `start_indices`."""
    hashes, window_size = word_hashes, 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO + hashes[step:])
        window_size = window_size + step
    return hashes[start_indices]
