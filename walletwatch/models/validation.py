"""Logistic model validation: out-of-time backtesting, cross-validation and per-network evaluation.

Each job fits several models using shared scans of one materialized feature matrix. It then scores all of
them in a single pass and computes their ROC AUCs in a single grouped computation.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, least, lit, posexplode, when

from walletwatch.functions.clock import moment, period_start
from walletwatch.functions.draws import DEFAULT_SEED
from walletwatch.functions.literals import create_literal_df
from walletwatch.models.classifiers import LogisticModel
from walletwatch.models.features import WAREHOUSE_FEATURES, build_warehouse_matrix
from walletwatch.operators.joins import lookup_join
from walletwatch.operators.logistic_fit import fit_keyed, fit_weighted_models
from walletwatch.operators.metrics import roc_auc
from walletwatch.operators.ranking import NumberedRows, number_rows
from walletwatch.operators.sampling import ClassSizes, with_folds
from walletwatch.registry import job
from walletwatch.session import materialize
from walletwatch.sources.store import Store

FOLDS = 5
PENALTY_GRID = (0.0001, 0.01, 1.0)
NETWORK_TEST_START = "2024-10-01"
MIN_CLASS_ROWS_FOR_OWN_MODEL = 30
MODELS_PER_FIT = 1_000

EMPTY_CLASS_SIZES = ClassSizes(0, 0)
_SIZE_COLUMNS = dict.fromkeys(
    ("train_rows", "train_fraud", "test_rows", "test_fraud"), "bigint"
)


class Trial(NamedTuple):
    """A model to fit and evaluate, defined by `train` and `test` row filters and the training class counts."""

    train: Column
    train_sizes: ClassSizes
    test: Column
    c: float = 1.0

    def weight(self) -> Column:
        """Return the sample weight: `c` times the class weight for training rows, and 0 otherwise."""
        return when(self.train, self.c * self.train_sizes.balancing_weight()).otherwise(
            0.0
        )


def run_trials(
    rows: DataFrame, features: Sequence[str], trials: Mapping[Any, Trial]
) -> dict[Any, float | None]:
    """Fit each trial and return its exact test ROC AUC. Trials whose training set is missing a class are skipped."""
    trial_keys = [key for key, trial in trials.items() if trial.train_sizes.smallest]
    if not trial_keys:
        return {}
    model_params = fit_weighted_models(
        rows, features, [trials[key].weight() for key in trial_keys]
    )
    score_cols = [
        when(
            trials[key].test,
            LogisticModel(intercept, dict(zip(features, coefficients))).log_odds(),
        )
        for key, (intercept, *coefficients) in zip(trial_keys, model_params)
    ]
    scored = rows.select(
        "label", posexplode(array(*score_cols)).alias("trial", "score")
    )
    return {
        trial_keys[row.trial]: row.auc
        for row in roc_auc(scored, "score", by=["trial"]).collect()
    }


def _class_sizes_by(rows: DataFrame, *keys: str) -> dict[tuple, ClassSizes]:
    counts = rows.groupBy(*keys).agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    )
    return {
        tuple(group): ClassSizes(legitimate, fraud)
        for *group, legitimate, fraud in counts.collect()
    }


@job
def out_of_time_backtest(spark: SparkSession, location: str) -> DataFrame:
    """Run an expanding-window backtest: test on each quarter after training on all earlier quarters."""
    quarter = period_start("transaction_timestamp", "quarter").alias("quarter")
    complete_rows = build_warehouse_matrix(Store(spark, location)).complete()
    rows = materialize(complete_rows.select(*WAREHOUSE_FEATURES, "label", quarter))
    quarter_sizes = {
        start: size
        for (start,), size in sorted(_class_sizes_by(rows, "quarter").items())
    }
    trials = {
        start: Trial(
            train=col("quarter") < start,
            train_sizes=sum(
                (
                    size
                    for other_start, size in quarter_sizes.items()
                    if other_start < start
                ),
                EMPTY_CLASS_SIZES,
            ),
            test=col("quarter") == start,
        )
        for start in list(quarter_sizes)[1:]
    }
    aucs = run_trials(rows, WAREHOUSE_FEATURES, trials)
    results = [
        (
            start.isoformat(),
            *_size_column_values(trial.train_sizes, quarter_sizes[start]),
            aucs.get(start),
        )
        for start, trial in trials.items()
    ]
    return create_literal_df(
        spark, results, {"quarter_start": "date", **_SIZE_COLUMNS, "auc": "double"}
    )


@job
def cross_validated_tuning(
    spark: SparkSession, location: str, folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Tune the inverse regularisation strength `c` by stratified cross-validation; ties go to the smallest value."""
    rows = with_folds(
        build_warehouse_matrix(Store(spark, location)).examples(), "row_id", folds, seed
    )
    observed_sizes = _class_sizes_by(rows, "fold")
    sizes = {
        fold: observed_sizes.get((fold,), EMPTY_CLASS_SIZES)
        for fold in range(1, folds + 1)
    }
    class_totals = sum(sizes.values(), EMPTY_CLASS_SIZES)
    trials = {
        (c, fold): Trial(
            col("fold") != fold, class_totals - size, col("fold") == fold, c
        )
        for c in PENALTY_GRID
        for fold, size in sizes.items()
    }
    aucs = {
        key: auc
        for key, auc in run_trials(rows, WAREHOUSE_FEATURES, trials).items()
        if auc is not None
    }
    aucs_by_c = {
        c: [aucs[c, fold] for fold in sizes if (c, fold) in aucs] for c in PENALTY_GRID
    }
    mean_aucs = {c: fmean(fold_aucs) for c, fold_aucs in aucs_by_c.items() if fold_aucs}
    best_c = max(sorted(mean_aucs), key=mean_aucs.get, default=None)
    results = [
        (
            c,
            fold,
            class_totals.total,
            sizes[fold].total,
            sizes[fold].fraud,
            aucs.get((c, fold)),
            mean_aucs.get(c),
            c == best_c,
        )
        for c, fold in trials
    ]
    schema = {
        "c": "double",
        "fold": "int",
        "total_rows": "bigint",
        "test_rows": "bigint",
        "test_fraud": "bigint",
        "auc": "double",
        "mean_auc": "double",
        "is_best": "boolean",
    }
    return create_literal_df(spark, results, schema)


@job
def per_network_models(
    spark: SparkSession, location: str, test_start: str = NETWORK_TEST_START
) -> DataFrame:
    """Compare per-network models with the shared model on each network's out-of-time test set.

    Networks with too few training rows in either class get no dedicated model. Each row is tagged with its
    network's model ID, so the per-row cost is independent of the number of networks.
    """
    is_train = col("is_train")
    is_fraud = col("label") == 1
    train_flag = (col("transaction_timestamp") < moment(test_start)).alias("is_train")
    complete_rows = build_warehouse_matrix(Store(spark, location)).complete()
    rows = materialize(
        complete_rows.select(
            "transaction_id", *WAREHOUSE_FEATURES, "label", "network", train_flag
        )
    )
    counts = map(
        count_if, (is_train, is_train & is_fraud, ~is_train, ~is_train & is_fraud)
    )
    sizes = materialize(
        rows.groupBy("network").agg(*counts).toDF("network", *_SIZE_COLUMNS)
    )
    aucs = (
        _compute_network_aucs(rows, sizes)
        .groupBy("network")
        .pivot("kind", ["own_auc", "shared_auc"])
        .max("auc")
    )
    return sizes.join(aucs, "network", "left")


def _compute_network_aucs(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute the test `auc` for each `network` and available model `kind` (per-network or shared)."""

    def minority_count(split: str) -> Column:
        return least(f"{split}_fraud", col(f"{split}_rows") - col(f"{split}_fraud"))

    train = rows.filter("is_train")
    test = rows.filter("NOT is_train")
    train_sizes = ClassSizes.of(train)
    if not train_sizes.smallest:
        return create_literal_df(
            rows.sparkSession,
            [],
            {"network": "string", "kind": "string", "auc": "double"},
        )
    eligible = sizes.filter(
        (minority_count("train") >= MIN_CLASS_ROWS_FOR_OWN_MODEL)
        & (minority_count("test") > 0)
    )
    shared_params, network_params = _fit_networks(
        train, train_sizes, number_rows(eligible, ["network"], "model", first=0)
    )

    def log_odds(params: Column | Sequence[float]) -> Column:
        return sum(
            (
                col(name) * params[index]
                for index, name in enumerate(WAREHOUSE_FEATURES, 1)
            ),
            lit(params[0]),
        )

    score_cols = [
        log_odds(col("terms")).alias("own_auc"),
        log_odds(shared_params).alias("shared_auc"),
    ]
    joined = lookup_join(
        test, network_params, "network", "left", spread_by="transaction_id"
    )
    return roc_auc(
        joined.unpivot(["network", "label"], score_cols, "kind", "score"),
        "score",
        by=["network", "kind"],
    )


def _fit_networks(
    train: DataFrame, train_sizes: ClassSizes, networks: NumberedRows
) -> tuple[list[float], DataFrame]:
    """Fit models in bounded batches; return the shared model's parameters and a DataFrame of per-network `terms`."""
    spark = train.sparkSession
    model_id = col("model")
    frauds = col("train_fraud")
    keyed_train = materialize(
        lookup_join(train, networks.rows, "network", "left", spread_by="transaction_id")
    )
    class_weight = (
        col("train_rows")
        / 2
        / when(col("label") == 1, frauds).otherwise(col("train_rows") - frauds)
    )
    shared_params, batch_dfs = [], []
    for batch_start in range(0, max(1, networks.size), MODELS_PER_FIT):
        ids = range(batch_start, min(batch_start + MODELS_PER_FIT, networks.size))
        in_batch = model_id.between(batch_start, ids.stop - 1)
        network_spec = (model_id - batch_start, when(in_batch, class_weight))
        if shared_params:
            params = fit_keyed(
                keyed_train.filter(in_batch),
                WAREHOUSE_FEATURES,
                [network_spec],
                len(ids),
            )
        else:
            shared_spec = (lit(len(ids)), train_sizes.balancing_weight())
            *params, shared_params = fit_keyed(
                keyed_train,
                WAREHOUSE_FEATURES,
                [network_spec, shared_spec],
                len(ids) + 1,
            )
        params_df = create_literal_df(
            spark, zip(ids, params), {"model": "bigint", "terms": "array<double>"}
        )
        batch_dfs.append(materialize(params_df))
    return shared_params, materialize(
        networks.rows.join(reduce(DataFrame.union, batch_dfs), "model").select(
            "network", "terms"
        )
    )


def _size_column_values(
    train: ClassSizes, test: ClassSizes
) -> tuple[int, int, int, int]:
    return train.total, train.fraud, test.total, test.fraud
