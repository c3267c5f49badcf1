"""Language model storage: vocabulary shards and n-gram tries, both Elias-Fano encoded and memory-mapped.

A trie has one level per word position. Each level stores its nodes grouped by parent, with monotone pointers to each
parent's first child. A child is stored as its word id plus the last value before its parent's children,
so the whole level is sorted, and a word is found with one successor search relative to its context.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from walletwatch.llm import elias_fano
from walletwatch.llm.elias_fano import EliasFano
from walletwatch.llm.tasks import creating_shared_file, open_shared_file
from walletwatch.llm.words import (
    counts_to_offsets,
    find_runs,
    pack_sort_keys,
    argsort_keys,
)

# One byte per probability. Steps are finest near 1 and span 16 orders of magnitude; the last code represents 0.
DECADES = 16
CODE_OF_ONE, CODE_OF_ZERO = 0, 255
PROBABILITY_OF_CODE = np.append(
    10.0 ** (-DECADES * np.linspace(0, 1, CODE_OF_ZERO) ** 2), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to the nearest one-byte codes."""
    return np.rint(
        np.sqrt(np.clip(-np.log10(probabilities) / DECADES, 0, 1)) * (CODE_OF_ZERO - 1)
    ).astype(np.uint8)


def write_arrays(uri: str, arrays: Sequence[np.ndarray]) -> None:
    """Write arrays to an uncompressed Arrow IPC file."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(columns, [str(index) for index in range(len(columns))])
    with creating_shared_file(uri) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)


def map_arrays(uri: str) -> list[np.ndarray]:
    """Memory-map a file written by `write_arrays` and return its arrays as zero-copy views."""
    with open_shared_file(uri) as source:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(source).get_batch(0).columns
        ]


def write_vocabulary(uri: str, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Write sorted word keys with their exact counts, and return their ranks by descending frequency."""
    ranks = np.empty(len(keys), np.int32)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(keys))
    write_arrays(
        uri,
        [
            elias_fano.encode(keys - keys[:1]),
            keys[:1],
            elias_fano.encode(counts_to_offsets(counts)),
            ranks,
        ],
    )
    return ranks.astype(np.int64)


def look_up_words(
    uri: str, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, ranks and counts of the `keys` found in the vocabulary."""
    encoded_keys, min_key, encoded_counts, ranks = map_arrays(uri)
    unique_keys, inverse = np.unique(keys - min_key.sum(), return_inverse=True)
    positions, found = EliasFano(encoded_keys).successor(np.maximum(unique_keys, 0))
    found &= unique_keys >= 0
    cumulative_counts = EliasFano(encoded_counts)
    counts = np.zeros(len(unique_keys), np.int64)
    counts[found] = (
        cumulative_counts[positions[found] + 1] - cumulative_counts[positions[found]]
    )
    rows = np.flatnonzero(found[inverse])
    return rows, ranks[positions[inverse[rows]]].astype(np.int64), counts[inverse[rows]]


def write_trie(
    uri: str,
    words: Sequence[np.ndarray],
    probabilities: np.ndarray,
    backoffs: np.ndarray,
) -> None:
    """Write distinct sorted n-grams, one array per word position, with a probability each and a backoff per context."""
    levels = []
    parents = np.zeros(min(1, len(words[0])), np.int64)
    for depth in range(len(words)):
        nodes = find_runs(*words[: depth + 1])[0]
        pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
        ids = words[depth][nodes] + 1
        bases = counts_to_offsets(ids[pointers[1:] - 1])[:-1]
        values = np.concatenate([[0], ids + np.repeat(bases, np.diff(pointers))])
        levels += [elias_fano.encode(pointers), elias_fano.encode(values)]
        parents = nodes
    write_arrays(uri, [quantise(probabilities), quantise(backoffs), *levels])


def look_up_ngrams(
    uri: str, words: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return codes for each n-gram's probability and context backoff; if unseen, these decode to 0 and 1."""
    probabilities, backoffs, *levels = map_arrays(uri)
    probability_codes, backoff_codes = (
        np.full(len(words[0]), code, np.uint8) for code in (CODE_OF_ZERO, CODE_OF_ONE)
    )
    if not len(probabilities):
        return probability_codes, backoff_codes

    rows = argsort_keys(pack_sort_keys(*words))
    nodes = np.zeros(len(rows), np.int64)
    for depth, (pointers, values) in enumerate(
        zip(levels[::2], levels[1::2], strict=True)
    ):
        if depth == len(words) - 1:
            backoff_codes[rows] = backoffs[nodes]
        ids = words[depth][rows]
        run_starts, run_lengths = find_runs(nodes, ids)
        children = np.repeat(
            _find_children(
                EliasFano(pointers),
                EliasFano(values),
                nodes[run_starts],
                ids[run_starts],
            ),
            run_lengths,
        )
        rows = rows[children >= 0]
        nodes = children[children >= 0]
    probability_codes[rows] = probabilities[nodes]
    return probability_codes, backoff_codes


def _find_children(
    pointers: EliasFano, values: EliasFano, parents: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the child node for each parent and word id, or -1. Lookups are batched to fit the CPU cache."""
    children = np.empty(len(ids), np.int64)
    for batch in (slice(start, start + 2**14) for start in range(0, len(ids), 2**14)):
        run_starts, run_lengths = find_runs(parents[batch])
        child_starts = pointers[parents[batch][run_starts]]
        child_ends = pointers[parents[batch][run_starts] + 1]
        positions, found = values.successor(
            np.repeat(values[child_starts], run_lengths) + ids[batch] + 1
        )
        children[batch] = (
            positions * (found & (positions <= np.repeat(child_ends, run_lengths))) - 1
        )
    return children
