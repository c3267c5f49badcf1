"""A word-level suffix automaton over a reference shard that tracks where each substring's first occurrence ends."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import chain

import numpy as np
import zstandard

from walletwatch.llm.packing import pack, unpack
from walletwatch.llm.words import counts_to_offsets

# (document id, section index). These keys sort in corpus order.
SectionKey = tuple[int, int]
SEPARATOR = 0


def build_automaton(
    section_keys: Sequence[SectionKey], sections: Sequence[bytes]
) -> tuple[bytes, bytes]:
    """Return the serialized vocabulary and states of the automaton for `sections`. `section_keys` must be ascending."""
    word_to_id: dict[bytes, int] = {}
    encoded = [
        [
            *(
                word_to_id.setdefault(word, len(word_to_id) + 1)
                for word in text.split()
            ),
            SEPARATOR,
        ]
        for text in sections
    ]

    transitions: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    first_ends = [-1]
    last = 0
    for position, word_id in enumerate(chain.from_iterable(encoded)):
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(position + 1)
        first_ends.append(position)
        while (
            state >= 0
            and (target := transitions[state].setdefault(word_id, last)) == last
        ):
            state = suffix_links[state]
        if state < 0:
            continue
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        first_ends.append(first_ends[target])
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][word_id] == target:
            transitions[state][word_id] = clone
            state = suffix_links[state]

    flat_transitions = (
        map(len, transitions),
        chain.from_iterable(transitions),
        chain.from_iterable(map(dict.values, transitions)),
    )
    layout = (
        *zip(*section_keys, strict=True),
        counts_to_offsets([len(section) for section in encoded]),
    )
    states = pack(
        *layout,
        suffix_links,
        max_lengths,
        first_ends,
        *(np.fromiter(values, np.int64) for values in flat_transitions),
    )
    return zstandard.compress(b" ".join(word_to_id), 1), states


class SuffixAutomaton:
    """The output of `build_automaton`, deserialized for matching."""

    def __init__(self, vocabulary: bytes, states: bytes):
        (
            doc_ids,
            sections,
            starts,
            suffix_links,
            max_lengths,
            first_ends,
            transition_counts,
            word_ids,
            targets,
        ) = unpack(states)
        self._places = list(zip(doc_ids.tolist(), sections.tolist(), strict=True))
        self._starts = starts.tolist()
        self._links = suffix_links.tolist()
        self._longest = max_lengths.tolist()
        self._first_ends = first_ends.tolist()
        # Transitions are keyed by word id * number of states + source state.
        words = zstandard.decompress(vocabulary).split()
        self._codes = {
            word: word_id * len(suffix_links)
            for word_id, word in enumerate(words, SEPARATOR + 1)
        }
        sources = np.repeat(np.arange(len(suffix_links)), transition_counts)
        self._moves = dict(
            zip(
                (word_ids * len(suffix_links) + sources).tolist(),
                targets.tolist(),
                strict=True,
            )
        )

    def matching_statistics(self, section_key: SectionKey, text: bytes) -> list[int]:
        """Return, for each word in the section, the longest match length ending there that occurs earlier in the shard."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        first_ends = self._first_ends
        index = bisect_left(self._places, section_key)
        # Only matches ending before the cutoff count as earlier. If the section is in this shard, the cutoff advances per word.
        cutoff = self._starts[index]
        is_in_shard = self._places[index : index + 1] == [section_key]
        lengths, state, length = [], 0, 0
        for word_key in map(self._codes.get, text.split()):
            if word_key is None:
                state = length = 0
            else:
                while (target := transitions.get(word_key + state)) is None:
                    state = suffix_links[state]
                    length = max_lengths[state]
                state, length = target, length + 1
                while first_ends[state] >= cutoff:
                    state = suffix_links[state]
                    length = max_lengths[state]
            lengths.append(length)
            cutoff += is_in_shard
        return lengths

    def repeated_spans(
        self, section_key: SectionKey, text: bytes, min_words: int
    ) -> list[tuple[int, int]]:
        """Return (start, end) for each maximal match of at least `min_words` words that occurs earlier in the shard."""
        lengths = self.matching_statistics(section_key, text)
        return [
            (end - length, end)
            for end, (length, next_length) in enumerate(
                zip(lengths, [*lengths[1:], 0]), 1
            )
            if next_length <= length >= min_words
        ]
