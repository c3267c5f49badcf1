"""Signature trees: an exact Jaccard similarity join of two bounded lists of sets.

Each node stores the bitwise OR of the token bitmaps in its subtree and the range of their set sizes. Two trees
are traversed together, and a pair of nodes is pruned when the upper bound on their overlap is too small.
Each shared token has its own bit, so at the leaves the same bitmaps give the exact overlap.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from walletwatch.llm.linking import build_shared_value_bitmaps

SETS_PER_LEAF = 16
BRANCHING_FACTOR = 4


def is_similar(
    overlap: int | np.ndarray, size_sum: int | np.ndarray, threshold: Fraction
) -> bool | np.ndarray:
    """Return whether two sets with this `overlap` and `size_sum` meet the Jaccard `threshold`, in exact arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class Node(NamedTuple):
    """Tree node holding the row indices of its sets, their combined signature and their size range."""

    rows: np.ndarray
    signature: np.ndarray
    smallest: int
    largest: int
    children: tuple["Node", ...]


class SignatureJoin:
    """Finds the pairs among non-empty `sets` whose Jaccard similarity is at least `threshold`."""

    def __init__(self, sets: pa.ListArray, threshold: Fraction):
        self._threshold = threshold
        self._bitmaps = build_shared_value_bitmaps(sets)
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._least_tokens = np.minimum.reduceat(
            sets.flatten().to_numpy(), np.cumsum(self._sizes) - self._sizes
        )

    def pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the similar row pairs between `left` and `right`. In a self-join, the smaller row index is first."""
        is_self_join = np.array_equal(left, right)
        left_tree = self.tree(left)
        leaf_pairs = self.leaves_to_compare(
            left_tree, left_tree if is_self_join else self.tree(right)
        )
        matches = np.hstack(
            [np.empty((2, 0), np.int64), *(self._similar(*pair) for pair in leaf_pairs)]
        )
        return tuple(np.sort(matches, axis=0) if is_self_join else matches)

    def tree(self, rows: np.ndarray) -> Node:
        """Build a signature tree over `rows`.

        Similar sets tend to share their minimum token, so sorting by it keeps signatures sparse.
        """
        return self._node(
            rows[np.lexsort((self._sizes[rows], self._least_tokens[rows]))]
        )

    def leaves_to_compare(self, left: Node, right: Node) -> Iterator[tuple[Node, Node]]:
        """Yield the candidate leaf pairs that the dual-tree traversal cannot prune."""
        max_overlap = min(
            int(np.bitwise_count(left.signature & right.signature).sum()),
            left.largest,
            right.largest,
        )
        if not is_similar(max_overlap, left.smallest + right.smallest, self._threshold):
            return
        if not (left.children or right.children):
            yield left, right
            return
        self_join_pairs = combinations_with_replacement(left.children, 2)
        for pair in (
            self_join_pairs
            if left is right
            else product(left.children or [left], right.children or [right])
        ):
            yield from self.leaves_to_compare(*pair)

    def _node(self, rows: np.ndarray) -> Node:
        num_splits = min(BRANCHING_FACTOR, -(-len(rows) // SETS_PER_LEAF))
        children = (
            tuple(map(self._node, np.array_split(rows, num_splits)))
            if num_splits > 1
            else ()
        )
        signature = reduce(
            np.bitwise_or,
            [child.signature for child in children] or self._bitmaps[rows],
        )
        return Node(
            rows,
            signature,
            int(self._sizes[rows].min()),
            int(self._sizes[rows].max()),
            children,
        )

    def _similar(self, left: Node, right: Node) -> np.ndarray:
        word_indices = np.flatnonzero(left.signature & right.signature)
        shared_bits = (
            self._bitmaps[left.rows][:, None, word_indices]
            & self._bitmaps[right.rows][None, :, word_indices]
        )
        overlaps = np.bitwise_count(shared_bits).sum(axis=2, dtype=np.int64)
        is_match = is_similar(
            overlaps,
            self._sizes[left.rows, None] + self._sizes[right.rows],
            self._threshold,
        )
        left_indices, right_indices = np.nonzero(
            np.triu(is_match, 1) if left is right else is_match
        )
        return np.stack([left.rows[left_indices], right.rows[right_indices]])
