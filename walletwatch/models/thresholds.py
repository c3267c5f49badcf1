"""Probability calibration and cumulative gains for the logistic model's held-out scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    try_divide,
)

from walletwatch.functions.draws import DEFAULT_SEED
from walletwatch.models.training import build_warehouse_experiment
from walletwatch.operators.ranking import number_rows
from walletwatch.registry import job
from walletwatch.sources.store import Store

SCORE_BANDS = 10


def calibration_table(scored: DataFrame, num_bins: int = SCORE_BANDS) -> DataFrame:
    """Compare the mean `calibrated` probability with the observed fraud rate in each `probability` bin."""
    bin_index = least(floor(col("probability") * num_bins), lit(num_bins - 1))
    return scored.groupBy((bin_index / num_bins).alias("score_from")).agg(
        count("*").alias("test_rows"),
        F.sum("label").alias("fraud_cases"),
        avg("probability").alias("mean_score"),
        avg("calibrated").alias("expected_fraud_share"),
        avg("label").alias("observed_fraud_share"),
    )


def gains_table(scored: DataFrame) -> DataFrame:
    """Compute cumulative gains: the fraud caught by reviewing the top N% of rows by `score`, for each integer N.

    `scored` must have a unique `row_id` and a `label`. Percentiles that contain no rows are omitted.
    """
    ranked = number_rows(
        scored.select("row_id", "label", "score"), [desc("score"), "row_id"], "place"
    )
    percentile = ceil(col("place") * 100 / ranked.size).cast("int")
    cumulative_window = Window.orderBy("reviewed_pct")
    global_window = Window.partitionBy()
    fraud_caught = F.sum("frauds").over(cumulative_window)
    reviewed_rows = F.sum("rows").over(cumulative_window)
    return (
        ranked.rows.groupBy(percentile.alias("reviewed_pct"))
        .agg(
            count("*").alias("rows"),
            F.sum("label").alias("frauds"),
            F.min("score").alias("lowest_score"),
        )
        .select(
            "reviewed_pct",
            "lowest_score",
            reviewed_rows.alias("reviewed_rows"),
            fraud_caught.alias("fraud_caught"),
            (fraud_caught / reviewed_rows).alias("precision_score"),
            try_divide(fraud_caught, F.sum("frauds").over(global_window)).alias(
                "recall_score"
            ),
        )
    )


@job
def score_calibration(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report the observed fraud rate per score bin on held-out transactions.

    With class weighting, a score of 0.5 means average risk rather than a 50% probability. The expected
    fraud rate corrects for that weighting and should be close to the observed rate.
    """
    experiment = build_warehouse_experiment(Store(spark, location), seed)
    model = experiment.fit_logistic()
    calibrated_model = model.unweighted(experiment.split.train_sizes)
    score_cols = {
        "probability": model.probability(),
        "calibrated": calibrated_model.probability(),
    }
    return calibration_table(experiment.split.test.withColumns(score_cols))


@job
def review_capacity_gains(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report how much held-out fraud is caught by reviewing the top 1%, 2%, ... of model scores."""
    experiment = build_warehouse_experiment(Store(spark, location), seed)
    return gains_table(
        experiment.split.test.withColumn(
            "score", experiment.fit_logistic().probability()
        )
    )
