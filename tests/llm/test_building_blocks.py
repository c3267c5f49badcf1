import runpy

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_texts, split_into_words
from walletwatch.llm import id_filter
from walletwatch.llm.corpus import deduplicate_by_key
from walletwatch.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    hashes_to_keys,
    enumerate_blocks,
)
from walletwatch.llm.linking import first_holders
from walletwatch.llm.packing import pack, unpack
from walletwatch.llm.tasks import (
    creating_shared_file,
    open_shared_file,
    prepare_workers,
    iter_text_blocks,
)
from walletwatch.llm.word_cache import WordCache
from walletwatch.llm.words import Words, distinct_rows, mix64, get_utf8_buffers

LONGS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(LONGS | st.integers(0, 9)), max_size=4))
def test_pack_unpack_round_trip(value_lists):
    arrays = [
        np.array(values, np.int64)
        for values in (*value_lists, *map(sorted, value_lists), range(1000))
    ]
    assert [array.tolist() for array in unpack(pack(*arrays))] == [
        array.tolist() for array in arrays
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[LONGS | st.integers(-2, 2)] * 4)))
def test_distinct_rows_deduplicates_and_sorts(rows):
    columns = np.array(rows * 2, np.int64).reshape(-1, 4).T
    assert list(zip(*distinct_rows(*columns))) == sorted(set(rows))


def test_word_splitting_matches_reference_without_hash_collisions():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a" * size + suffix for size in range(26) for suffix in ("", "b", "\0")
    ]
    texts.append("aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb")
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_into_words(text)]
    assert [
        words.content[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_into_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_text_blocks_are_independent_of_input_batch_size():
    table = pa.table({"text": ["x" * (7 * i % 300) for i in range(200)]})
    batched_inputs = (table.to_batches(batch_size) for batch_size in (1, 9, 200))
    blocks = [
        [block["text"].to_pylist() for block in iter_text_blocks(batches, 2000)]
        for batches in batched_inputs
    ]
    assert (
        blocks[0] == blocks[1] == blocks[2]
        and sum(blocks[0], []) == table["text"].to_pylist()
    )
    assert all(sum(map(len, block[:-1])) < 2000 for block in blocks[0])


def test_word_cache_encodes_correctly_after_eviction():
    cache = WordCache(
        lambda misses: pa.array(map(list, misses.to_pylist()), pa.list_(pa.int32())),
        max_bytes=80,
    )
    for text in ("abcdefgh", "hgxyz", "", "azb", "abcdefgh"):
        content, offsets = get_utf8_buffers(pa.array([text]))
        assert cache.encode(content, offsets, content[1:] > 0).to_pylist() == [
            list(text.encode())
        ]


def test_failed_write_preserves_existing_shared_file(tmp_path):
    uri = f"file:{tmp_path}/with space/file"
    with creating_shared_file(uri) as stream:
        stream.write(b"whole")
    with pytest.raises(RuntimeError), creating_shared_file(uri) as stream:
        stream.write(b"ha")
        raise RuntimeError
    assert open_shared_file(uri).read() == b"whole"


def test_deduplicate_by_key_drops_null_and_duplicate_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (2, None), (None, "d"), (3, None)]
    results = [
        sorted(deduplicate_by_key(documents(spark, input_rows), "doc_id").collect())
        for input_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and [row.doc_id for row in results[0]] == [1, 2, 3]


@pytest.mark.parametrize(
    ("saturated_from", "most_passing"), [(10**6, 700), (10, 10_000)]
)
def test_bloom_filter_splits_rows_without_loss_or_false_negatives(
    spark, monkeypatch, saturated_from, most_passing
):
    monkeypatch.setattr(id_filter, "SATURATED_FROM", saturated_from)
    df = spark.range(10_000).selectExpr("int(id) AS id")
    bloom_filter = id_filter.IdBloomFilter(spark.range(0, 10_000, 50), "id")
    matched_ids, unmatched_ids = (
        [row.id for row in filter_fn(df).collect()]
        for filter_fn in (bloom_filter.passing, bloom_filter.others)
    )
    assert (
        set(range(0, 10_000, 50)) <= set(matched_ids)
        and len(matched_ids) <= most_passing
    )
    assert sorted(matched_ids + unmatched_ids) == list(range(10_000))


@pytest.mark.parametrize("fan_out", [512, 2])
def test_exchange_routes_responses_to_requesting_rows_with_and_without_relays(
    spark, fan_out
):
    prepare_workers(spark)
    exchange = Exchange(shards=7, fan_out=fan_out)
    divisors = range(2, 12)

    def emit_requests(batches):
        for block_id, divisor in enumerate_blocks(
            value for batch in batches for value in batch["id"].to_pylist()
        ):
            multiples = np.arange(divisor, 200, divisor)
            keys = hashes_to_keys(mix64(multiples.view(np.uint64)))
            yield exchange.note(block_id, [multiples[np.argsort(keys)]])
            keys.sort()
            yield exchange.ask(
                block_id,
                exchange.shard_of(keys),
                (keys, np.ones_like(keys), np.full_like(keys, divisor)),
            )

    def merge_responses(_, block_state, responses):
        return pa.table(
            [block_state[0][responses[0]], *responses[1:]],
            ["value", "holders", "smallest"],
        )

    requests_df = spark.range(
        divisors.start, divisors.stop, numPartitions=3
    ).mapInArrow(emit_requests, MESSAGE_SCHEMA)
    result_df = exchange.finish(
        exchange.answer(requests_df, first_holders),
        merge_responses,
        "value long, holders long, smallest long",
    )
    factors_by_value = {
        value: [divisor for divisor in divisors if value % divisor == 0]
        for value in range(1, 200)
    }
    expected = [
        (value, len(factors), factors[0])
        for value, factors in factors_by_value.items()
        if len(factors) > 1
        for _ in factors
    ]
    assert sorted(map(tuple, result_df.collect())) == expected

    def count_shard_rows(shard, columns):
        return pa.table({"rows": [int((exchange.shard_of(columns[0]) == shard).sum())]})

    shard_counts = exchange.gather(requests_df, count_shard_rows, "rows long").collect()
    assert sum(row.rows for row in shard_counts) == sum(
        map(len, factors_by_value.values())
    )


def test_job_runs_from_command_line(spark, small_dir, output, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["walletwatch.llm", "quality_verdicts", small_dir, "--save", output]
    )
    runpy.run_module("walletwatch.llm", run_name="__main__")
    assert spark.read.parquet(output).count() == len(read_texts(small_dir))
