"""Read and write a tokenized corpus as range-coded binary files.

A file is a sequence of blocks of complete documents. Each block can be validated and decoded independently:

    header   magic, vocabulary size, table and code sizes in bytes, CRC-32 of table + code, CRC-32 of the token ids
    table    packed arrays: document ids, their validity mask, tokens per document, words per coder lane
    code     the range coder's 32-bit words

All numbers are little-endian, and the first CRC-32 is seeded with the vocabulary size. The accompanying
`token_blocks` table indexes every block's location. It is committed last, so readers never see a partial corpus.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, spark_partition_id, xxhash64

from walletwatch.llm.corpus import select_id_and_text
from walletwatch.llm.packing import pack, unpack
from walletwatch.llm.range_coder import decode_ids, encode_ids
from walletwatch.llm.tasks import (
    creating_shared_file,
    open_shared_file,
    prepare_workers,
    materialize_and_free_shuffles,
    iter_text_blocks,
)
from walletwatch.llm.text_encoder import encoder_of
from walletwatch.llm.words import pack_token_ids, counts_to_offsets
from walletwatch.operators.running import with_running_aggregates
from walletwatch.sources import files
from walletwatch.sources.store import Store

TOKEN_FILES = "token_files"
BLOCK_INDEX = "token_blocks"
MAGIC = b"TOK1"
BLOCK_HEADER = struct.Struct("<4sIQQII")
BLOCKS_PER_READER = 4


def write_token_files(
    documents_df: DataFrame, output: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each `text` in full, append `end_id`, and commit the ids to `output` in ascending `doc_id` order.

    Every row is written. Null ids sort first, and ties on `doc_id` are broken by a hash of the text.
    Null text is treated as empty and yields only `end_id`. Invalid UTF-8 bytes are replaced with U+FFFD.
    Empty input produces no files. Other columns are ignored.
    """
    spark = documents_df.sparkSession
    prepare_workers(spark)
    store = Store(spark, output)
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    token_dir = store.fresh_folder(TOKEN_FILES)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches)
        if (first_block := next(blocks, None)) is None:
            return
        encoder = encoder_of(definition.value)
        filename = f"part-{TaskContext.get().partitionId():08d}.tok"
        vocab_size = max(encoder.vocabulary_size, end_id + 1)
        index_entries = []
        offset = 0
        with creating_shared_file(files.join(token_dir, filename)) as stream:
            for block in chain([first_block], blocks):
                token_lists = encoder.encode(block["text"])
                lengths = token_lists.value_lengths().to_numpy()
                token_ids = np.insert(
                    token_lists.flatten().to_numpy(), np.cumsum(lengths), end_id
                )
                size = stream.write(
                    encode_block(block["doc_id"], lengths + 1, token_ids, vocab_size)
                )
                index_entries.append(
                    {
                        "file": filename,
                        "offset": offset,
                        "size": size,
                        "n_tokens": len(token_ids),
                    }
                )
                offset += size
        yield pa.RecordBatch.from_pylist(index_entries)

    sorted_df = _sort_by_doc_id(
        select_id_and_text(documents_df).withColumn("text", make_valid_utf8("text"))
    )
    blocks_df = materialize_and_free_shuffles(
        sorted_df.mapInArrow(
            write_partition, "file string, offset long, size long, n_tokens long"
        )
    )
    index_df = with_running_aggregates(
        blocks_df,
        [],
        ["file", "offset"],
        sums={"start": "n_tokens"},
        include_current=False,
    )
    store.commit(
        replace={BLOCK_INDEX: store.write(BLOCK_INDEX, index_df)},
        attach={TOKEN_FILES: token_dir},
    )


def _sort_by_doc_id(df: DataFrame) -> DataFrame:
    """Sort globally by `doc_id`. Break ties by text hash and input partition so a skewed id can span many files."""
    tiebreakers = {"content": xxhash64("text"), "origin": spark_partition_id()}
    partitioned_df = df.withColumns(tiebreakers).repartitionByRange(
        "doc_id", *tiebreakers
    )
    return partitioned_df.sortWithinPartitions("doc_id", "content").drop(*tiebreakers)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per stored document: doc_id, start (token offset within the corpus), n_tokens and ids.

    `ids` holds little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`. Corrupt blocks raise an error.
    """
    prepare_workers(spark)
    store = Store(spark, location)
    index_df = store.read(BLOCK_INDEX)
    token_dir = store.attachments[TOKEN_FILES]

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_shared_file(files.join(token_dir, entry["file"])) as source:
                doc_ids, lengths, token_ids = decode_block(
                    source.read_at(entry["size"], entry["offset"])
                )
            offsets = counts_to_offsets(lengths)
            starts = entry["start"] + offsets[:-1]
            packed_ids = pack_token_ids(offsets, token_ids)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": packed_ids,
                }
            )

    partitioned_df = index_df.repartitionByRange(
        index_df.count() // BLOCKS_PER_READER + 1, "start"
    )
    return partitioned_df.mapInArrow(
        read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_block(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray, vocab_size: int
) -> bytes:
    """Serialize documents into one block, given their `lengths` and concatenated `token_ids`."""
    lane_word_counts, code = encode_ids(token_ids, vocab_size)
    table = pack(
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(False),
        lengths,
        lane_word_counts,
    )
    body = table + code.tobytes()
    checksums = zlib.crc32(body, vocab_size), zlib.crc32(token_ids.astype("<u4"))
    return (
        BLOCK_HEADER.pack(MAGIC, vocab_size, len(table), code.nbytes, *checksums) + body
    )


def decode_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block into document ids, lengths and token ids. Raise ValueError if it is corrupt."""
    header = block[: BLOCK_HEADER.size].ljust(BLOCK_HEADER.size)
    body = block[BLOCK_HEADER.size :]
    magic, vocab_size, table_bytes, code_bytes, body_checksum, ids_checksum = (
        BLOCK_HEADER.unpack(header)
    )
    if (
        magic != MAGIC
        or len(body) != table_bytes + code_bytes
        or zlib.crc32(body, vocab_size) != body_checksum
    ):
        raise ValueError(
            "a block of token ids is damaged: its stored bytes fail their checksum"
        )
    doc_ids, has_id, lengths, lane_word_counts = unpack(body[:table_bytes])
    token_ids = decode_ids(
        lane_word_counts,
        np.frombuffer(body[table_bytes:], "<u4"),
        int(lengths.sum()),
        vocab_size,
    ).astype("<u4")
    if zlib.crc32(token_ids) != ids_checksum:
        raise ValueError(
            "a block of token ids is damaged: its decoded ids fail their checksum"
        )
    return pa.array(doc_ids, mask=has_id == 0), lengths, token_ids
