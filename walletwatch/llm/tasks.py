"""Utilities for Python code that runs on executors: code distribution, size-bounded batching and result storage."""

import io
import os
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import BinaryIO
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from walletwatch.session import (
    discarding_intermediates,
    intermediate_location,
    materialize,
)
from walletwatch.sources import files

BLOCK_BYTES = 5 * 2**20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 80
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the executors and default the Arrow batch size limit to `BLOCK_BYTES`."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, BLOCK_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files("walletwatch"), "walletwatch")
        path = f"{intermediate_location(spark)}-{uuid.uuid4().hex}.zip"
        files.create_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _prepared_contexts.add(spark.sparkContext)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, archive_path: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{archive_path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_path}/{entry.name}", entry.read_bytes())


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within the context, so Spark deletes each action's shuffle files when it finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def materialize_and_drop_intermediates(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` like `materialize_and_free_shuffles`, then drop its intermediate tables."""
    output_dir = intermediate_location(spark)
    with discarding_intermediates(spark):
        df = compute()
        with freeing_shuffles(spark):
            df.write.parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, ending each at the first row where `text` size plus overhead reaches `max_bytes`."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        row_ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        first_row = consumed_bytes = 0
        while (
            last_row := int(np.searchsorted(row_ends, consumed_bytes + remaining_bytes))
        ) < len(row_ends):
            yield pa.concat_batches([*pending, batch[first_row : last_row + 1]])
            pending = []
            remaining_bytes = max_bytes
            first_row = last_row + 1
            consumed_bytes = row_ends[last_row]
        if first_row < len(row_ends):
            pending.append(batch[first_row:])
            remaining_bytes -= row_ends[-1] - consumed_bytes
    if pending:
        yield pa.concat_batches(pending)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"give the folder that holds {filename}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir) / filename)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def creating_shared_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    file_system, path = _resolve_uri(uri)
    parent_dir, _, filename = path.rpartition("/")
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_shared_file(uri: str) -> pa.NativeFile:
    """Open a file for reading in a task. Mounted file systems use memory mapping; other stores are read on demand."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)
