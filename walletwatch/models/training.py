"""Hold-out training and evaluation of both classifiers, plus random forest scores and feature importances."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from walletwatch.functions.arithmetic import rounded_percentage
from walletwatch.functions.draws import DEFAULT_SEED
from walletwatch.models.classifiers import (
    Forest,
    ForestSettings,
    LogisticModel,
    predicted_fraud,
    require_both_classes,
)
from walletwatch.models.features import (
    FeatureMatrix,
    get_complete_transactions,
    build_ledger_matrix,
    build_warehouse_matrix,
)
from walletwatch.models.serving import SavedModel
from walletwatch.operators.metrics import (
    classification_report,
    confusion_counts,
    roc_auc,
)
from walletwatch.operators.sampling import TrainTestSplit, stratified_train_test_split
from walletwatch.registry import job
from walletwatch.session import materialize, run_concurrently
from walletwatch.sources.csv_files import read_csv
from walletwatch.sources.schemas import LEDGER
from walletwatch.sources.store import Store, Table, open_output, read_table

logger = logging.getLogger(__name__)

# A fully grown forest has about six nodes per training row, so this cap limits the model to roughly 300 MB.
MAX_FIT_ROWS = 250_000
LEDGER_FOREST = ForestSettings(max_depth=10, min_leaf_rows=10)
MODEL_NAMES = LOGISTIC, FOREST = "logistic_regression", "random_forest"
BEST_MODEL = "best_model"
PREVIEW_ROWS = 2

INPUT_SUMMARY = "input_summary"
REJECTED_ROWS = "rejected_rows"
SPLIT = "split"
TEST_SCORES = "test_scores"
COMPARISON = "model_comparison"
CLASS_REPORT = "classification_report"
IMPORTANCES = "feature_importance"


@dataclass(frozen=True)
class Experiment:
    """A feature matrix with its train/test split and random forest hyperparameters."""

    matrix: FeatureMatrix
    split: TrainTestSplit
    forest_settings: ForestSettings
    seed: int

    @classmethod
    def of(
        cls,
        matrix: FeatureMatrix,
        forest_settings: ForestSettings,
        seed: int,
        *passthrough_cols: str,
    ) -> "Experiment":
        split = stratified_train_test_split(
            matrix.examples(*passthrough_cols), "row_id", seed=seed
        )
        # Without a key, duplicate rows share a hash, so use their unique position in the split as the row ID.
        df = split.rows if matrix.key else split.rows.withColumn("row_id", col("place"))
        return cls(matrix, replace(split, rows=df.drop("place")), forest_settings, seed)

    def fit_logistic(self) -> LogisticModel:
        return LogisticModel.fit(
            self.split.train, self.matrix.features, self.split.train_sizes
        )

    def fit_forest(self) -> Forest:
        train = self.split.train
        train_sizes = self.split.train_sizes
        return Forest.fit(
            train, self.matrix.features, train_sizes, self.forest_settings, self.seed
        )

    def fit_both(self) -> tuple[LogisticModel, Forest]:
        """Train both classifiers concurrently. Raises MissingClassError if the training set is missing a class."""
        require_both_classes(self.split.train_sizes)
        return tuple(
            run_concurrently(
                self.split.rows.sparkSession, self.fit_logistic, self.fit_forest
            )
        )

    def forest_scores(self) -> DataFrame:
        """Fit the forest and return all rows of the split, with a probability and prediction for test rows only."""
        scored = (
            self.fit_forest()
            .score(self.split.test)
            .withColumn("prediction", predicted_fraud())
        )
        return scored.unionByName(self.split.train, allowMissingColumns=True)

    def forest_importances(self) -> DataFrame:
        """Fit the forest and return its feature importances with the training set size."""
        importances = self.fit_forest().importances(self.split.rows.sparkSession)
        return importances.withColumn(
            "train_rows", lit(self.split.train_sizes.total).cast("bigint")
        )


def with_model_scores(
    df: DataFrame, logistic: LogisticModel, forest: Forest
) -> DataFrame:
    """Add a fraud probability column for each classifier, named as in MODEL_NAMES."""
    return forest.score(df.withColumn(LOGISTIC, logistic.probability()), FOREST)


def build_warehouse_experiment(
    warehouse: Store,
    seed: int = DEFAULT_SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
    passthrough_cols: Sequence[str] = (),
) -> Experiment:
    """Build the hold-out experiment for warehouse transactions. `max_fit_rows` applies only to forest training."""
    return Experiment.of(
        build_warehouse_matrix(warehouse),
        ForestSettings(max_fit_rows=max_fit_rows),
        seed,
        *passthrough_cols,
    )


def build_ledger_experiment(ledger: DataFrame, seed: int = DEFAULT_SEED) -> Experiment:
    """Build the hold-out experiment for ledger rows."""
    return Experiment.of(build_ledger_matrix(ledger), LEDGER_FOREST, seed)


def compare_models(experiment: Experiment, output_store: Store) -> DataFrame:
    """Train both classifiers, publish their test metrics, and return the comparison.

    A single commit to `output_store` contains the tables input_summary, rejected_rows, test_scores,
    model_comparison, classification_report and feature_importance, along with both models, the name of the one
    with the higher ROC AUC and, if rows have a key, the train/test split.
    """
    spark = output_store.spark
    matrix = experiment.matrix
    split = experiment.split
    inputs = {
        INPUT_SUMMARY: _summarise_input(matrix),
        REJECTED_ROWS: matrix.incomplete(),
    }
    if matrix.key:
        inputs[SPLIT] = split.rows.select(col("row_id").alias(matrix.key), "split")
    (logistic, forest), input_tables = run_concurrently(
        spark, experiment.fit_both, lambda: output_store.write_all(inputs)
    )
    logger.info(
        "loaded %d rows with %d fraud cases (%s%%)",
        *input_tables[INPUT_SUMMARY].read(spark).first(),
    )
    row_counts = {
        "rejected_rows": input_tables[REJECTED_ROWS].row_count,
        "train_rows": split.train_sizes.total,
        "test_rows": split.test_sizes.total,
        "test_fraud": split.test_sizes.fraud,
    }

    def evaluate(saved_forest: Forest) -> dict[str, Table]:
        scored = with_model_scores(split.test, logistic, saved_forest).select(
            "row_id", "label", *MODEL_NAMES
        )
        scores = output_store.write(TEST_SCORES, scored)
        comparison = output_store.write(
            COMPARISON, _build_comparison(scores.read(spark), row_counts)
        )
        report = output_store.write(
            CLASS_REPORT, classification_report(comparison.read(spark), by=["model"])
        )
        return {TEST_SCORES: scores, COMPARISON: comparison, CLASS_REPORT: report}

    saved_model = SavedModel(logistic, matrix.codes, matrix.large_amount)
    forest_dir = output_store.fresh_folder(FOREST)
    eval_tables, model_tables = run_concurrently(
        spark,
        lambda: evaluate(forest.save(spark, forest_dir)),
        lambda: output_store.write_all(
            {IMPORTANCES: forest.importances(spark), **saved_model.tables}
        ),
    )
    aucs = dict(
        eval_tables[COMPARISON].read(spark).select("model", zeroifnull("auc")).collect()
    )
    metadata = {
        **saved_model.marks,
        BEST_MODEL: FOREST if aucs[FOREST] > aucs[LOGISTIC] else LOGISTIC,
    }
    output_store.commit(
        replace=input_tables | eval_tables | model_tables,
        marks=metadata,
        attach={FOREST: forest_dir},
    )
    return output_store.read(COMPARISON)


def load_forest(model_store: Store) -> Forest:
    """Load the random forest that a training job published to `model_store`."""
    if FOREST not in model_store.attachments:
        raise FileNotFoundError(f"there is no saved forest at {model_store.location}")
    return Forest.load(model_store.spark, model_store.attachments[FOREST])


def _summarise_input(matrix: FeatureMatrix) -> DataFrame:
    total = F.count("*")
    frauds = count_if(col("label") == 1)
    return matrix.rows.agg(
        total.alias("loaded_rows"),
        frauds.alias("fraud_cases"),
        rounded_percentage(frauds, total).alias("fraud_rate"),
    )


def _build_comparison(scores: DataFrame, row_counts: dict[str, int]) -> DataFrame:
    unpivoted = scores.unpivot("label", list(MODEL_NAMES), "model", "probability")
    return (
        confusion_counts(unpivoted, predicted_fraud(), by=["model"])
        .join(roc_auc(unpivoted, "probability", by=["model"]), "model")
        .withColumns(
            {name: lit(count).cast("bigint") for name, count in row_counts.items()}
        )
        .select("model", *row_counts, "tp", "fp", "fn", "tn", "auc")
    )


@job
def warehouse_model_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train logistic regression and a random forest on the warehouse, and compare them on held-out rows.

    The forest is trained on at most `max_fit_rows` training rows (0 means no limit). The limit does not apply
    to the split, the logistic model, the counts or the scores.
    """
    return compare_models(
        build_warehouse_experiment(Store(spark, location), seed, max_fit_rows),
        open_output(spark, output),
    )


@job
def ledger_model_job(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    csv_files: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train logistic regression and a random forest on the ledger, and compare them on held-out rows.

    Reads `csv_files` if given (a header row is required), and the ledger table otherwise.
    """
    ledger = (
        materialize(read_csv(spark, csv_files, LEDGER))
        if csv_files
        else read_table(spark, location, LEDGER)
    )
    logger.info(
        "ledger columns: %s; first rows: %s", ledger.columns, ledger.take(PREVIEW_ROWS)
    )
    return compare_models(
        build_ledger_experiment(ledger, seed), open_output(spark, output)
    )


@job
def stratified_split(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build an exactly stratified 80/20 split of the complete transactions, with class weights for training rows."""
    split = stratified_train_test_split(
        materialize(get_complete_transactions(Store(spark, location))),
        "transaction_id",
        seed=seed,
    )
    weight = when(col("split") == "train", split.train_sizes.balancing_weight())
    return split.rows.select("transaction_id", "label", "split", weight.alias("weight"))


@job
def warehouse_forest_scores(
    spark: SparkSession,
    location: str,
    seed: int = DEFAULT_SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Score held-out warehouse transactions with the random forest."""
    scores = build_warehouse_experiment(
        Store(spark, location), seed, max_fit_rows
    ).forest_scores()
    return scores.select(
        col("row_id").alias("transaction_id"),
        "label",
        "split",
        "probability",
        "prediction",
    )


@job
def ledger_forest_scores(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score held-out ledger rows with the depth-limited random forest."""
    return (
        build_ledger_experiment(read_table(spark, location, LEDGER), seed)
        .forest_scores()
        .drop("row_id")
    )


@job
def warehouse_feature_importance(
    spark: SparkSession,
    location: str,
    seed: int = DEFAULT_SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Rank the warehouse features by their importance in the random forest."""
    return build_warehouse_experiment(
        Store(spark, location), seed, max_fit_rows
    ).forest_importances()


@job
def ledger_feature_importance(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank the ledger features by their importance in the random forest."""
    return build_ledger_experiment(
        read_table(spark, location, LEDGER), seed
    ).forest_importances()
