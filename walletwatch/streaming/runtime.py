"""Streaming file sources and exactly-once writes to a store.

A stream's checkpoint is kept inside its output store, so restarting a job with the same output
resumes where it stopped.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from walletwatch.session import discarding_intermediates
from walletwatch.sources import files, schemas
from walletwatch.sources.store import Store, Table, get_schema_ddl

CHECKPOINT_FOLDER = "_checkpoint"
LAST_BATCH = "last_batch"
PROCESSED_FOLDERS = "followed_folders"
POLL_INTERVAL_SECONDS = 2
ROOT_AND_PATH_PATTERN = re.compile(r"([^/]+:(?://[^/]*)?/)(.*)")
STATE_PROVIDER_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger settings for a stream.

    Without an `interval`, such as '1 minute', the stream processes all available files and then stops.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int = 256 << 30
    interval: str | None = None

    @property
    def source_options(self) -> dict[str, int | str]:
        # By default Spark skips files over a week older than the newest, which could drop those of a late commit.
        base_options = {"maxFileAge": "36500d"}
        if self.files_per_batch:
            return base_options | {"maxFilesPerTrigger": self.files_per_batch}
        return base_options | {"maxBytesPerTrigger": self.bytes_per_batch}

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = Pace()


class ReplacedInputError(RuntimeError):
    """Raised when a source table was rewritten after the stream read it, which would double-count its rows."""


@dataclass(frozen=True)
class StreamSource:
    """A streaming source over `tables` at `location`, transformed by `shape`, which takes one stream per table.

    Rows arrive as new files in a plain `TABLE.parquet` folder, or as folders that jobs commit to the
    table. Uncommitted folders are never read.
    """

    location: str
    tables: Sequence[str]
    pace: Pace
    shape: Callable[..., DataFrame] = lambda df: df

    def folders(self, spark: SparkSession) -> dict[str, list[str]]:
        """Return the current folders of each source table."""
        source_store = Store(spark, self.location)
        return {name: list(source_store.table(name).folders) for name in self.tables}

    def stream(
        self, spark: SparkSession, folders: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Stream the Parquet files in `folders` with their declared schemas and apply `shape`."""
        placeholder_paths = [
            files.join(files.qualify_path(spark, self.location), "_no_rows_yet")
        ]

        def read_table_stream(name: str) -> DataFrame:
            reader = spark.readStream.schema(schemas.ddl(name)).options(
                **self.pace.source_options
            )
            is_single_folder = len(folders[name]) == 1 and not files.is_file(
                spark, folders[name][0]
            )
            return reader.parquet(
                folders[name][0]
                if is_single_folder
                else _build_glob_pattern(folders[name] or placeholder_paths)
            )

        return self.shape(*map(read_table_stream, self.tables))


def _build_glob_pattern(paths: Sequence[str]) -> str:
    """Build a glob for several folders or a single file, since a file source otherwise accepts only one folder."""
    roots, relative_paths = zip(
        *(ROOT_AND_PATH_PATTERN.fullmatch(path).groups() for path in paths)
    )
    if len(set(roots)) > 1:
        raise ValueError(
            f"a stream cannot follow a table that lies on several file systems: {sorted(set(roots))}"
        )
    return (
        roots[0]
        + "{"
        + ",".join(path.replace(",", "\\,") for path in relative_paths)
        + "}"
    )


def append_stream(source: StreamSource, store: Store, name: str) -> DataFrame:
    """Append `source` to the table `name` through Spark's transactional file sink, and return the table."""
    folder = files.join(store.location, name)

    def build_writer(stream: DataFrame) -> DataStreamWriter:
        if name not in store.tables:
            store.commit(replace={name: Table(get_schema_ddl(stream), (folder,))})
        return stream.writeStream.format("parquet").option("path", folder)

    _run_stream(source, store, build_writer, Lock())
    return store.read(name)


def create_tables_if_not_exist(
    store: Store, schemas_by_name: Mapping[str, str]
) -> None:
    """Create an empty table for each of the given tables that does not exist yet."""
    missing = {
        name: Table(schema, ())
        for name, schema in schemas_by_name.items()
        if name not in store.tables
    }
    if missing:
        store.commit(replace=missing)


def process_micro_batches(
    source: StreamSource,
    store: Store,
    batch_fn: Callable[[Store, DataFrame], Mapping[str, Table]],
) -> None:
    """Call `batch_fn` on each micro-batch and atomically commit the updated tables it returns.

    The batch ID is part of the commit, so a batch that Spark replays after a restart is not applied twice.
    """
    write_lock = Lock()

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with write_lock, discarding_intermediates(store.spark):
            if batch_id > store.marks.get(LAST_BATCH, -1):
                store.commit(
                    replace=batch_fn(store, batch), marks={LAST_BATCH: batch_id}
                )
            else:
                # Stateful operators save their state only if the batch is computed.
                batch.write.format("noop").mode("append").save()

    _run_stream(
        source,
        store,
        lambda stream: stream.writeStream.outputMode("update").foreachBatch(
            commit_batch
        ),
        write_lock,
    )


def _run_stream(
    source: StreamSource,
    store: Store,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    write_lock: Lock,
) -> None:
    """Run the stream until it terminates.

    A query's source folders are fixed, so an interval-triggered query is restarted when new ones are committed.
    """
    spark, terminated = store.spark, False
    while not terminated:
        folders = source.folders(spark)
        with write_lock:
            _record_source_folders(store, folders)
        writer = build_writer(source.stream(spark, folders)).trigger(
            **source.pace.trigger
        )
        with _use_rocksdb_state_store(spark):
            query = writer.start(
                checkpointLocation=files.join(store.location, CHECKPOINT_FOLDER)
            )
        try:
            while not (terminated := query.awaitTermination(POLL_INTERVAL_SECONDS)):
                if (
                    source.pace.interval
                    and _is_idle(query)
                    and source.folders(spark) != folders
                ):
                    break
        finally:
            query.stop()


def _is_idle(query: StreamingQuery) -> bool:
    return not query.status["isTriggerActive"]


def _record_source_folders(store: Store, folders: Mapping[str, Sequence[str]]) -> None:
    recorded_folders = store.marks.get(PROCESSED_FOLDERS, {})
    if replaced := [
        name
        for name, previous in recorded_folders.items()
        if not set(previous) <= set(folders.get(name, ()))
    ]:
        raise ReplacedInputError(
            f"{replaced[0]} was replaced after this stream read it; start again with a new output"
        )
    if recorded_folders != folders:
        store.commit(marks={PROCESSED_FOLDERS: folders})


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is already configured."""
    if spark.conf.get(STATE_PROVIDER_CONFIG_KEY, None):
        yield
        return
    spark.conf.set(STATE_PROVIDER_CONFIG_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_PROVIDER_CONFIG_KEY)
