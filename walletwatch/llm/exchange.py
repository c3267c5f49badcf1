"""Batched shuffle joins for word-level keys, with thousands of keys packed into each shuffled row.

One Spark row per n-gram would make the shuffle many times larger than the corpus. Instead, each block of
documents sorts its distinct keys and sends one packed request to each shard. A shard processes all requests
for its keys together, and responses return along the same route. Keys are deduplicated within each block,
so a hot key that occurs in most documents does not skew its shard.

With very many shards, requests would shrink to single keys again. They are then routed through relays,
which merge the requests of many blocks for a range of shards before partitioning them further.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from walletwatch.llm.packing import pack, unpack
from walletwatch.llm.words import counts_to_offsets, find_runs
from walletwatch.session import shuffle_partitions

T = TypeVar("T")
Arrays = Sequence[np.ndarray]

KEY_BITS = 62
FAN_OUT = 512
# Target bytes of input text per shard, assuming one key per word.
SHARD_BYTES = 10 * 2**20
MIN_SHARD_SHARE = 1 / 40
BLOCK_STATE = -1
# `span` is the number of shards per `address`; `first` is the offset of a request's first row at its sender.
MESSAGE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("span", "sender", "address", "first"), pa.int64())
    | {"payload": pa.binary()}
)
MESSAGE_SCHEMA = "span long, sender long, address long, first long, payload binary"


def hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    """Convert unsigned 64-bit hashes to non-negative keys of `KEY_BITS` bits."""
    return (hashes >> (64 - KEY_BITS)).view(np.int64)


def enumerate_blocks(blocks: Iterable[T]) -> Iterator[tuple[int, T]]:
    """Assign block ids that are unique within the stage. Sort the partition first so retries produce the same blocks."""
    return enumerate(blocks, start=TaskContext.get().partitionId() << 32)


@dataclass(frozen=True)
class Exchange:
    """Routes requests to `shards` shards. Each shard's requests are salted into `pieces` groups."""

    shards: int
    pieces: int = 1
    fan_out: int = FAN_OUT

    @classmethod
    def sized(
        cls, spark: SparkSession, total_size: int, shard_size: int = SHARD_BYTES
    ) -> "Exchange":
        """Use enough shards to bound per-shard memory and, given enough data, to fill the session's shuffle partitions."""
        min_shards = max(total_size, 1) / shard_size
        return cls(
            math.ceil(
                max(
                    min_shards,
                    min(shuffle_partitions(spark), min_shards / MIN_SHARD_SHARE),
                )
            )
        )

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key. Keys are range-partitioned, so sorted keys give sorted shard ids."""
        return (keys >> (KEY_BITS - 32)) * self.shards >> 32

    def shortened(self, keys: np.ndarray, bits: int) -> np.ndarray:
        """Drop the low bits of `keys`, keeping about `bits` bits that vary within a shard."""
        return keys >> max(0, KEY_BITS - self.shards.bit_length() - bits)

    def ask(
        self, block_id: int, shard_ids: np.ndarray, columns: Arrays, first: int = 0
    ) -> pa.RecordBatch:
        """Build the requests for a block whose rows are sorted by `shard_ids`. Response row indices start at `first`."""
        return _build_requests(self._spans[0], block_id, shard_ids, columns, first)

    def note(self, block_id: int, state: Arrays) -> pa.RecordBatch:
        """Build a message holding the state that a block needs to process its responses."""
        return _build_message_batch(
            [(self._spans[0], block_id, BLOCK_STATE, 0, pack(*state))]
        )

    def gather(
        self,
        messages: DataFrame,
        handler: Callable[[int, Arrays], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `handler` with each shard id and its concatenated request columns (an empty list if it has no requests)."""

        def process_shard(key: tuple, requests: pa.Table) -> pa.Table:
            return handler(key[0].as_py(), _concat_payloads(requests.drop_null())[0])

        all_shards = messages.sparkSession.range(self.shards, numPartitions=1).toDF(
            "address"
        )
        routed = (
            self._relay(messages)
            .filter(col("address") != BLOCK_STATE)
            .unionByName(all_shards, True)
        )
        return (
            routed.repartition(self._tasks, "address")
            .groupBy("address")
            .applyInArrow(process_shard, schema)
        )

    def answer(
        self, messages: DataFrame, handler: Callable[[int, Arrays], Arrays]
    ) -> DataFrame:
        """Replace requests with responses. `handler` returns sorted request row indices, then their result columns."""

        def process_shard(_: int, requests: pa.Table) -> list[pa.RecordBatch]:
            columns, counts = _concat_payloads(requests)
            response = handler(requests["address"][0].as_py(), columns)
            return [
                _build_responses(
                    1,
                    requests["sender"].to_numpy(),
                    requests["first"].to_numpy(),
                    counts,
                    response,
                )
            ]

        responses = self._step(
            self._relay(messages), self._receiver(span=1), process_shard
        )
        for span in reversed(self._spans[1:]):
            responses = self._step(
                responses, when(col("span") == span, col("sender")), self._hand_back
            )
        return responses

    def finish(
        self,
        messages: DataFrame,
        handler: Callable[[int, Arrays, Arrays], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `handler` with each block's id, state and responses (row indices, then columns; an empty list if none)."""

        def process_block(key: tuple, block_messages: pa.Table) -> pa.Table:
            return handler(key[0].as_py(), *_split_state_and_responses(block_messages))

        return (
            messages.repartition(self._tasks, "sender")
            .groupBy("sender")
            .applyInArrow(process_block, schema)
        )

    @property
    def _tasks(self) -> int:
        return self.shards * self.pieces

    @property
    def _spans(self) -> list[int]:
        """Number of shards per address at each hop. The last hop addresses individual shards."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _receiver(self, span: int) -> Column:
        """Build a salted grouping key that splits the requests at `span` into roughly shard-sized groups."""
        num_salts = lit(span * self.pieces)
        is_request = (col("span") == span) & (col("address") != BLOCK_STATE)
        return when(
            is_request, col("address") * num_salts + pmod(xxhash64("sender"), num_salts)
        )

    def _step(
        self, messages: DataFrame, group_key: Column, handler: Callable
    ) -> DataFrame:
        """Group messages by `group_key` and apply `handler` to each group. Messages with a null key pass through."""

        def process_group(key: tuple, table: pa.Table) -> pa.Table:
            group_id = key[0].as_py()
            table = table.select(MESSAGE_ARROW_SCHEMA.names)
            return (
                table
                if group_id < 0
                else pa.Table.from_batches(handler(group_id, table))
            )

        grouped = messages.withColumn("group", coalesce(group_key, -1 - col("sender")))
        return (
            grouped.repartition(self._tasks, "group")
            .groupBy("group")
            .applyInArrow(process_group, MESSAGE_SCHEMA)
        )

    def _relay(self, messages: DataFrame) -> DataFrame:
        for span in self._spans[:-1]:
            messages = self._step(messages, self._receiver(span), self._hand_on)
        return messages

    def _hand_on(self, relay_id: int, requests: pa.Table) -> list[pa.RecordBatch]:
        """Merge and forward several senders' requests. Sorting by sender keeps row indices stable across retries."""
        requests, span = (
            requests.sort_by("sender"),
            requests["span"][0].as_py() // self.fan_out,
        )
        (*columns, shard_ids), counts = _concat_payloads(requests)
        order = np.argsort(shard_ids, kind="stable")
        routing_state = pack(
            requests["sender"].to_numpy(), requests["first"].to_numpy(), counts, order
        )
        forwarded = _build_requests(
            span, relay_id, shard_ids[order], [column[order] for column in columns], 0
        )
        return [
            _build_message_batch([(span, relay_id, BLOCK_STATE, 0, routing_state)]),
            forwarded,
        ]

    def _hand_back(self, _: int, messages: pa.Table) -> list[pa.RecordBatch]:
        """Route a relay's responses back to the original senders."""
        (senders, first_rows, counts, order), response = _split_state_and_responses(
            messages
        )
        if not response:
            return [_build_message_batch([])]
        rows = order[response[0]]
        row_order = np.argsort(rows)
        restored = [column[row_order] for column in (rows, *response[1:])]
        return [
            _build_responses(
                messages["span"][0].as_py() * self.fan_out,
                senders,
                first_rows,
                counts,
                restored,
            )
        ]


def _build_message_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(MESSAGE_ARROW_SCHEMA.names, row, strict=True)) for row in rows],
        MESSAGE_ARROW_SCHEMA,
    )


def _build_requests(
    span: int, sender: int, shard_ids: np.ndarray, columns: Arrays, first: int
) -> pa.RecordBatch:
    """Build one request per address. Requests to a relay also include each row's shard id."""
    addresses, payload = (
        (shard_ids, columns)
        if span == 1
        else (shard_ids // span, [*columns, shard_ids])
    )
    return _build_message_batch(
        [
            (
                span,
                sender,
                addresses[start],
                first + start,
                pack(*(column[start : start + count] for column in payload)),
            )
            for start, count in zip(*find_runs(addresses), strict=True)
        ]
    )


def _build_responses(
    span: int,
    senders: np.ndarray,
    first_rows: np.ndarray,
    counts: Sequence[int],
    response: Arrays,
) -> pa.RecordBatch:
    """Split the `response` to merged requests into one message per sender, given each request's row count."""
    (rows, *columns), offsets = response, counts_to_offsets(counts)
    bounds = np.searchsorted(rows, offsets)
    return _build_message_batch(
        [
            (
                span,
                sender,
                0,
                0,
                pack(
                    rows[start:end] - offset + first,
                    *(column[start:end] for column in columns)
                ),
            )
            for sender, first, offset, start, end in zip(
                senders, first_rows, offsets, bounds, bounds[1:]
            )
            if start < end
        ]
    )


def _concat_payloads(messages: pa.Table) -> tuple[Arrays, list[int]]:
    """Return the concatenated payload columns of `messages` and the row count of each message."""
    payloads = [unpack(payload.as_buffer()) for payload in messages["payload"]]
    return [np.concatenate(parts) for parts in zip(*payloads, strict=True)], [
        len(columns[0]) for columns in payloads
    ]


def _split_state_and_responses(messages: pa.Table) -> tuple[Arrays, Arrays]:
    is_state = messages["address"].to_numpy() == BLOCK_STATE
    return (
        _concat_payloads(messages.filter(is_state))[0],
        _concat_payloads(messages.filter(~is_state))[0],
    )


def find_duplicate_key_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows with duplicate keys, grouped by key, and the size of each group."""
    order = np.argsort(keys)
    _, counts = find_runs(keys[order])
    return order[np.repeat(counts > 1, counts)], counts[counts > 1]


def reduce_over_groups(
    reduction: np.ufunc, values: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Reduce `values` over consecutive groups of sizes `counts`, repeating each result for every row in its group."""
    return np.repeat(reduction.reduceat(values, counts_to_offsets(counts)[:-1]), counts)
