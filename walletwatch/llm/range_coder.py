"""An adaptive context-mixing range coder for one block of token ids.

Three predictions are mixed: order 2 (the id predicted by the previous two ids), order 1 (the id predicted by
the previous id), and order 0 (id frequencies). Their weights are learned from each one's hit rate in the same
confidence state. The model is reset for each block, so no table is stored and blocks decode independently.

A block is split into lanes that advance in lockstep. Each lane has its own coder and all share the model, so
one vectorized operation can encode thousands of ids.
"""

import numpy as np

MAX_VOCABULARY = 2**19
MAX_LANES = 4096
MIN_LANE_IDS = 512
WEIGHT_BITS, FREQUENCY_BITS = 12, 20
WORD_BITS = WEIGHT_BITS + FREQUENCY_BITS
WORD_MASK = 2**WORD_BITS - 1
PAIR_SLOTS = 2**18
PAIR_MULTIPLIER = 0x9E3779B1
CONFIDENCE_BITS = 3
TOP_CONFIDENCE = 2**CONFIDENCE_BITS - 1
REFRESH_INTERVAL_STEPS = 128
# A state encodes both confidences and whether the predictions agree. Its outcome is the highest order that was correct.
STATES, OUTCOMES = 2 << 2 * CONFIDENCE_BITS, 4
ORDER_1_RIGHT, ORDER_2_RIGHT = 1, 2


class _MixtureModel:
    """Adaptive model kept in sync by the encoder and decoder. Calls to `predict` and `learn` must alternate."""

    def __init__(self, vocabulary: int, num_lanes: int):
        self._vocabulary = vocabulary
        # Each entry packs a predicted id above its confidence bits. Order-2 entries come first, then one per id for order 1.
        self._table = np.zeros(PAIR_SLOTS + vocabulary, np.int32)
        self._slots = np.repeat([[PAIR_SLOTS], [0]], num_lanes, axis=1)
        self._entries = self._guesses = self._confidences = self._table[self._slots]
        self._event_counts = np.zeros(STATES * OUTCOMES, np.int64)
        self._id_counts = np.zeros(vocabulary + 1, np.int64)
        self._unlearnt: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each lane's order-1 prediction, order-2 prediction and base event index.

        The base event means that both predictions missed; add an outcome to index the other events.
        """
        self._entries = self._table[self._slots]
        self._guesses, self._confidences = (
            self._entries >> CONFIDENCE_BITS,
            self._entries & TOP_CONFIDENCE,
        )
        (pred_1, pred_2), (confidence_1, confidence_2) = (
            self._guesses,
            self._confidences,
        )
        states = (confidence_1 << CONFIDENCE_BITS | confidence_2) << 1 | (
            pred_1 == pred_2
        )
        return pred_1, pred_2, (states * OUTCOMES).astype(np.intp)

    def learn(self, ids: np.ndarray, events: np.ndarray, symbols: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss. A miss at zero confidence stores the actual id instead."""
        new_entries = ids << CONFIDENCE_BITS
        miss_delta = (self._entries - (new_entries + 1)) * (self._confidences > 0)
        hit_delta = np.minimum(self._confidences + 2, TOP_CONFIDENCE)
        self._table[self._slots] = (
            new_entries + miss_delta + (hit_delta - miss_delta) * (self._guesses == ids)
        )
        self._slots[1] = (self._slots[0] * PAIR_MULTIPLIER >> 12 ^ ids) & (
            PAIR_SLOTS - 1
        )
        self._slots[0] = PAIR_SLOTS + ids

        self._unlearnt.append((events, symbols))
        self._steps += 1
        if self._steps % REFRESH_INTERVAL_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()

    def symbol_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol whose order-0 interval contains each position, or an arbitrary one if out of range."""
        if self._symbols is None:
            symbols = np.arange(
                1, self._vocabulary + 1, dtype=np.min_scalar_type(self._vocabulary)
            )
            self._symbols = np.repeat(symbols, self.symbol_sizes[1:].view(np.int64))
        return self._symbols.take(positions.view(np.int64), mode="clip")

    def _refresh(self) -> None:
        """Rebuild the intervals from the counts. Symbol 0 marks a hit and spans the full range; id n is symbol n + 1."""
        for counts, observed in zip(
            (self._event_counts, self._id_counts), zip(*self._unlearnt)
        ):
            counts += np.bincount(np.concatenate(observed), minlength=len(counts))
        self._unlearnt, self._symbols = [], None

        sizes = np.zeros((STATES, OUTCOMES), np.uint64)
        sizes[:, :-1] = _normalize_frequencies(
            2 * self._event_counts.reshape(STATES, OUTCOMES)[:, :-1] + 1, WEIGHT_BITS
        )
        self.event_starts, self.event_sizes = (
            np.cumsum(sizes, axis=1) - sizes
        ).ravel(), sizes.ravel()
        sizes = _normalize_frequencies(64 * self._id_counts[1:] + 1, FREQUENCY_BITS)
        self.symbol_starts = np.insert(np.cumsum(sizes) - sizes, 0, 0)
        self.symbol_sizes = np.insert(sizes, 0, 2**FREQUENCY_BITS)


def _normalize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale `counts` to integer frequencies of at least 1 that sum to at most 2 ** bits."""
    return (
        counts * (2**bits - counts.shape[-1]) // counts.sum(axis=-1, keepdims=True) + 1
    ).astype(np.uint64)


def _count_lanes_and_steps(num_ids: int) -> tuple[int, int]:
    num_lanes = min(MAX_LANES, max(1, num_ids // MIN_LANE_IDS))
    return num_lanes, -(-num_ids // num_lanes)


def encode_ids(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode `ids` in [0, `vocabulary`). Return the number of 32-bit words per lane and the interleaved words."""
    if (
        vocabulary > MAX_VOCABULARY
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocabulary
    ):
        raise ValueError(
            f"ids must lie between 0 and the size of the vocabulary, which is at most {MAX_VOCABULARY}"
        )
    num_lanes, num_steps = _count_lanes_and_steps(len(ids))
    ids_by_step = (
        np.pad(ids.astype(np.int32), (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = _MixtureModel(vocabulary, num_lanes)
    words = np.zeros((num_steps + 1) * num_lanes, np.uint64)
    cursors = np.arange(num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, 2**64 - 1, np.uint64)

    def add_with_carry(amount: np.ndarray | int) -> None:
        np.add(low, amount, out=low)
        words[cursors[np.flatnonzero(low < amount)] - num_lanes] += 1

    for step_ids in ids_by_step:
        pred_1, pred_2, events = model.predict()
        outcomes = np.maximum(
            (pred_1 == step_ids).view(np.int8),
            (pred_2 == step_ids).view(np.int8) * ORDER_2_RIGHT,
        )
        events += outcomes
        symbols = ((step_ids + 1) * (outcomes == 0)).astype(np.intp)
        event_scale = width >> WEIGHT_BITS
        symbol_scale = event_scale * model.event_sizes[events] >> FREQUENCY_BITS
        add_with_carry(
            event_scale * model.event_starts[events]
            + symbol_scale * model.symbol_starts[symbols]
        )
        width = symbol_scale * model.symbol_sizes[symbols]

        renorm_lanes = np.flatnonzero(width <= WORD_MASK)
        pos = cursors[renorm_lanes]
        old_low = low[renorm_lanes]
        words[pos], low[renorm_lanes], cursors[renorm_lanes] = (
            old_low >> WORD_BITS,
            old_low << WORD_BITS,
            pos + num_lanes,
        )
        width[renorm_lanes] <<= WORD_BITS
        model.learn(step_ids, events, symbols)

    # Rounding up to a whole word stays inside the interval, and the decoder supplies the trailing zeros.
    add_with_carry(WORD_MASK)
    words[cursors] = low >> WORD_BITS
    lengths = cursors // num_lanes + 1
    rows = words.reshape(-1, num_lanes)[: lengths.max()]
    for row in range(len(rows) - 1, 0, -1):
        rows[row - 1] += rows[row] >> WORD_BITS
    return lengths, rows[np.arange(len(rows))[:, None] < lengths].astype("<u4")


def decode_ids(
    lengths: np.ndarray, encoded: np.ndarray, num_ids: int, vocabulary: int
) -> np.ndarray:
    """Decode `num_ids` ids from the `lengths` and `encoded` words returned by `encode_ids`."""
    num_lanes, num_steps = _count_lanes_and_steps(num_ids)
    rows = np.zeros((lengths.max() + 1, num_lanes), np.uint64)
    rows[np.arange(len(rows))[:, None] < lengths] = encoded
    model = _MixtureModel(vocabulary, num_lanes)
    words = rows.ravel()
    cursors = np.arange(num_lanes) + 2 * num_lanes
    offset = rows[0] << WORD_BITS | rows[1]
    width = np.full(num_lanes, 2**64 - 1, np.uint64)

    ids_by_step = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in ids_by_step:
        pred_1, pred_2, events = model.predict()
        event_scale = width >> WEIGHT_BITS
        is_hit = offset >= event_scale * model.event_starts[ORDER_1_RIGHT:][events]
        is_order_2 = offset >= event_scale * model.event_starts[ORDER_2_RIGHT:][events]
        events += is_hit.view(np.int8) + is_order_2.view(np.int8)
        offset -= event_scale * model.event_starts[events]
        symbol_scale = event_scale * model.event_sizes[events] >> FREQUENCY_BITS
        decoded_symbols = model.symbol_at(offset // symbol_scale) * ~is_hit
        symbols = decoded_symbols.astype(np.intp)
        offset -= symbol_scale * model.symbol_starts[symbols]
        width = symbol_scale * model.symbol_sizes[symbols]
        step_ids[:] = (
            (pred_1 + 1) * is_hit + (pred_2 - pred_1) * is_order_2 + decoded_symbols - 1
        )

        renorm_lanes = np.flatnonzero(width <= WORD_MASK)
        pos = cursors[renorm_lanes]
        offset[renorm_lanes], cursors[renorm_lanes] = (
            offset[renorm_lanes] << WORD_BITS | words[pos],
            pos + num_lanes,
        )
        width[renorm_lanes] <<= WORD_BITS
        model.learn(step_ids, events, symbols)
    return ids_by_step.T.ravel()[:num_ids]
