"""Resumable pipeline that runs the load, backfill, both model jobs and the report in order."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from walletwatch.loading.loads import load_warehouse
from walletwatch.loading.repairs import backfill_created_at
from walletwatch.models.training import ledger_model_job, warehouse_model_job
from walletwatch.plans.frames import join_labels
from walletwatch.registry import job
from walletwatch.reports.statistical import statistical_report
from walletwatch.session import discarding_intermediates
from walletwatch.sources import files
from walletwatch.sources.schemas import FEED, LEDGER
from walletwatch.sources.store import Store, open_output

logger = logging.getLogger(__name__)

RUN_RECORD = "run_record"
WAREHOUSE_FOLDER = "warehouse"


class Stage(NamedTuple):
    """A pipeline stage: its job, its input and output folders, and a function that reads its input labels.

    If `reads` is None, the stage reads the pipeline's input.
    """

    name: str
    job: Callable[[SparkSession, str, str], DataFrame]
    reads: str | None
    writes: str
    verdicts: Callable[[Store], DataFrame]


def _read_feed_labels(tables: Store) -> DataFrame:
    return tables.read(FEED)


def _read_warehouse_labels(tables: Store) -> DataFrame:
    return join_labels(tables, "left")


def _read_ledger_labels(tables: Store) -> DataFrame:
    return tables.read(LEDGER).select(
        when(col("isfraud").isin(0, 1), col("isfraud") == 1).alias("is_fraud")
    )


STAGES = (
    Stage("load_warehouse", load_warehouse, None, WAREHOUSE_FOLDER, _read_feed_labels),
    Stage(
        "backfill_created_at",
        backfill_created_at,
        WAREHOUSE_FOLDER,
        WAREHOUSE_FOLDER,
        _read_warehouse_labels,
    ),
    Stage(
        "warehouse_model_job",
        warehouse_model_job,
        WAREHOUSE_FOLDER,
        "warehouse_models",
        _read_warehouse_labels,
    ),
    Stage(
        "ledger_model_job", ledger_model_job, None, "ledger_models", _read_ledger_labels
    ),
    Stage(
        "statistical_report",
        statistical_report,
        WAREHOUSE_FOLDER,
        "report",
        _read_warehouse_labels,
    ),
)


def run_stages(
    run_store: Store, location: str, stages: tuple[Stage, ...] = STAGES
) -> DataFrame:
    """Run the stages not yet recorded as completed in `run_store`, and return the run record.

    A stage is recorded after it commits its output. An interruption between the two reruns the stage, which is
    idempotent: the load detects an already loaded feed, and the other stages only overwrite their results.
    """
    spark = run_store.spark
    completed_stages = (
        {row.stage for row in run_store.read(RUN_RECORD).collect()}
        if RUN_RECORD in run_store.tables
        else set()
    )
    for stage_no, stage in enumerate(stages, 1):
        if stage.name in completed_stages:
            logger.info("stage %d, %s, is already finished", stage_no, stage.name)
            continue
        logger.info("starting stage %d, %s", stage_no, stage.name)
        input_path = (
            files.join(run_store.location, stage.reads) if stage.reads else location
        )
        stage_metrics = stage.verdicts(Store(spark, input_path)).agg(
            lit(stage.name).alias("stage"),
            lit(stage_no).alias("stage_no"),
            count("*").alias("input_rows"),
            count("is_fraud").alias("labelled_rows"),
            count_if("is_fraud").alias("fraud_rows"),
        )
        with discarding_intermediates(spark):
            stage.job(spark, input_path, files.join(run_store.location, stage.writes))
        run_store.publish(append={RUN_RECORD: stage_metrics})
    return run_store.read(RUN_RECORD).orderBy("stage_no")


@job
def end_to_end_run(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Run the load, backfill, both model jobs and the report. Pass the same `output` again to resume."""
    return run_stages(open_output(spark, output), location)
