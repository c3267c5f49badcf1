"""Spark session settings, shared scratch space and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from walletwatch.sources import files

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 10

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled hash joins avoid sorting both sides; AQE selects them only if every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, so Spark skips whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_intermediates: ContextVar[list[str] | None] = ContextVar(
    "intermediates_of_block", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("walletwatch").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which also controls how finely skewed keys are split."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="walletwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return files.join(_get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def intermediate_location(spark: SparkSession) -> str:
    """Return a new scratch path, deleted when the `discarding_intermediates` block or the application exits."""
    temp_dir = scratch_location(spark, "intermediate")
    scoped_dirs = _scoped_intermediates.get()
    if scoped_dirs is None:
        files.create_temp_folder(spark, temp_dir)
    else:
        scoped_dirs.append(temp_dir)
    return files.join(temp_dir, "content")


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate data created in the `with` block on exit. All results must be published before then."""
    scoped_dirs: list[str] = []
    token = _scoped_intermediates.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_intermediates.reset(token)
        for temp_dir in scoped_dirs:
            files.remove(spark, temp_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to an intermediate Parquet table and read it back, so it is computed only once.

    The table survives executor loss, supports column pruning in later scans, and gives the optimizer
    accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = intermediate_location(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and collect the row count in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, row_count=count("*"))
    return materialized_df, metrics["row_count"]


def coalesce_for_aggregation(rows: DataFrame) -> DataFrame:
    """Coalesce `rows` to at most twice the default parallelism or shuffle partition count, whichever is larger.

    When each partition produces a large partial aggregate, such as a sketch, the number of aggregates
    to merge should scale with cluster size rather than data volume.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        2 * max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Run one independent Spark action per item in a thread pool, so short jobs can share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
