import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_texts,
    write_documents,
)
from tests.support.compare import index_by_key
from walletwatch.llm.queries import balanced_shards
from walletwatch.llm.sharding import (
    assign_slots,
    read_shards,
    read_slot_map,
    write_shards,
)


def assert_contiguous_positions(shard_positions):
    row_counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(row_counts)
        for position in range(row_counts[shard])
    ]


def test_shards_contain_all_documents_and_are_balanced_by_size(spark, medium_dir):
    rows = index_by_key(balanced_shards(spark, medium_dir), "doc_id")
    texts = read_texts(medium_dir)
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in rows.items()
    } == expected
    shard_sizes = np.bincount(
        [row["shard"] for row in rows.values()], [row["size"] for row in rows.values()]
    )
    assert len(shard_sizes) == 24 and shard_sizes.max() < 1.01 * shard_sizes.min()
    assert_contiguous_positions([(row["shard"], row["slot"]) for row in rows.values()])


def test_adding_shard_updates_slot_map_and_moves_few_documents(spark, output):
    corpus_df = documents(
        spark,
        {
            doc_id: generate_prose(doc_id * (doc_id % 3 > 0), 30)
            for doc_id in range(900)
        },
    )
    assignments = []
    for n_shards in (4, 5):
        write_shards(corpus_df, output, n_shards, slots=256)
        assignments.append(
            {row.doc_id: row.shard for row in read_shards(spark, output).collect()}
        )
    destination_shards = [
        shard
        for doc_id, shard in assignments[1].items()
        if shard != assignments[0][doc_id]
    ]
    assert set(destination_shards) == {4} and 160 < len(destination_shards) < 200
    assert [
        len({row.shard for row in read_slot_map(spark, output, version).collect()})
        for version in (1, 2)
    ] == [4, 5]
    with pytest.raises(ValueError, match="slots"):
        write_shards(corpus_df, output, 5, slots=128)


@pytest.mark.parametrize("shards", [7, 8])
def test_rebalancing_after_skewed_growth_moves_few_slots(shards):
    slot_sizes = np.random.default_rng(0).integers(1, 100, 2000)
    before = np.array(assign_slots(slot_sizes.tolist(), 8))
    assert assign_slots(slot_sizes.tolist(), 8, before.tolist()) == before.tolist()
    skewed_sizes = slot_sizes * np.where(before == 0, 2, 1)
    after = assign_slots(skewed_sizes.tolist(), shards, before.tolist())
    shard_sizes = np.bincount(after, skewed_sizes)
    assert (
        len(shard_sizes) == shards
        and shard_sizes.max() < 1.02 * shard_sizes.min()
        and (before != after).mean() < 0.2
    )


def test_sharding_preserves_edge_case_rows(spark, output):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        (3, "one"),
        (99, "long " * 200_000),
    ]
    write_shards(documents(spark, rows), output, 3, slots=64)
    output_rows = read_shards(spark, output).collect()
    assert Counter((row.doc_id, row.text) for row in output_rows) == Counter(rows)
    assert {row["a.b"] for row in output_rows} == {"extra"}
    assert_contiguous_positions([(row.shard, row.position) for row in output_rows])


def test_many_null_ids_do_not_skew_shards(spark, output):
    rows = [(i if i % 3 else None, generate_prose(i, 30)) for i in range(900)]
    write_shards(documents(spark, rows), output, 8, slots=256)
    output_rows = read_shards(spark, output).collect()
    shard_sizes = np.bincount(
        [row.shard for row in output_rows], [len(row.text) + 8 for row in output_rows]
    )
    assert (
        len(output_rows) == 900
        and len(shard_sizes) == 8
        and shard_sizes.max() < 1.05 * shard_sizes.min()
    )
    assert_contiguous_positions([(row.shard, row.position) for row in output_rows])


def test_hot_keys_are_distributed_and_other_keys_keep_their_slots(spark, tmp_path):
    baseline_rows = [(i, generate_prose(i, 30)) for i in range(300)]
    skewed_rows = (
        baseline_rows
        + [(-1, generate_prose(i, 30)) for i in range(300)]
        + [(None, generate_prose(0, 30))] * 300
    )
    assignments = []
    for name, input_rows in (("ordinary", baseline_rows), ("hot", skewed_rows)):
        write_shards(documents(spark, input_rows), str(tmp_path / name), 8, slots=256)
        output_rows = read_shards(spark, str(tmp_path / name)).collect()
        assignments.append({(row.doc_id, row.virtual_slot) for row in output_rows})
    assert assignments[0] < assignments[1]
    assert Counter((row.doc_id, row.text) for row in output_rows) == Counter(
        skewed_rows
    )
    assert {(row.record, row["a.b"]) for row in output_rows} == {("extra", "extra")}
    shard_sizes = np.bincount(
        [row.shard for row in output_rows], [len(row.text) + 8 for row in output_rows]
    )
    assert len(shard_sizes) == 8 and shard_sizes.max() < 1.05 * shard_sizes.min()
    assert_contiguous_positions([(row.shard, row.position) for row in output_rows])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert balanced_shards(spark, write_documents(tmp_path, [])).collect() == []
