"""Test the model jobs against exact reference models, brute-force metrics and held-out performance."""

import re
import threading
import time
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    nullif,
    pmod,
    when,
    xxhash64,
)

from tests.support import brute_force
from tests.support.brute_force import ExactLogistic
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    index_by_key,
    get_physical_plan,
)
from tests.support.tables import read_rows, run_sql, write_tables
from walletwatch.loading.ingest import ingest_ledger_csv
from walletwatch.models import thresholds, training, validation
from walletwatch.models.classifiers import Forest, ForestSettings, LogisticModel
from walletwatch.models.features import (
    LEDGER_FEATURES,
    WAREHOUSE_FEATURES,
    ledger_feature_matrix,
    warehouse_feature_matrix,
)
from walletwatch.operators.logistic_fit import fit_keyed, fit_weighted_models
from walletwatch.operators.sampling import ClassSizes, stratified_sample
from walletwatch.plans.frames import analysis_frame
from walletwatch.session import materialize
from walletwatch.sources.csv_files import write_csv
from walletwatch.sources.schemas import ACCOUNTS, COLUMNS, LABELS, LEDGER, TRANSACTIONS
from walletwatch.sources.store import Store, read_table
from walletwatch.sql_text import read_job_sql

PROBABILITY_COLUMNS = {
    "logistic_regression": "logistic_probability",
    "random_forest": "forest_probability",
}


def complete(rows: list[dict]) -> list[dict]:
    return [row for row in rows if None not in row.values()]


def count_rows_and_frauds(rows: list[dict]) -> tuple[int, int]:
    return len(rows), sum(row["label"] for row in rows)


def get_expected_train_counts(rows: list[dict]) -> tuple[int, int]:
    n_rows, n_fraud = count_rows_and_frauds(rows)
    n_train = n_rows * 4 // 5
    return n_train, (2 * n_fraud * n_train + n_rows) // (2 * n_rows)


@pytest.fixture(scope="module")
def warehouse_matrix(medium_dir) -> list[dict]:
    timestamps = {
        row["transaction_id"]: row["transaction_timestamp"]
        for row in read_rows(medium_dir, TRANSACTIONS)
    }
    rows = run_sql(medium_dir, read_job_sql(warehouse_feature_matrix))
    return [{**row, "at": timestamps[row["transaction_id"]]} for row in rows]


@pytest.fixture(scope="module")
def examples(warehouse_matrix) -> list[dict]:
    return complete(warehouse_matrix)


@pytest.fixture(scope="module")
def ledger_matrix(medium_dir) -> list[dict]:
    return run_sql(medium_dir, read_job_sql(ledger_feature_matrix))


@pytest.fixture(scope="module")
def split(spark, medium_dir) -> dict[int, dict]:
    return index_by_key(training.stratified_split(spark, medium_dir), "transaction_id")


@pytest.fixture(scope="module")
def warehouse_models(spark, medium_dir, tmp_path_factory) -> tuple[str, list[dict]]:
    location = str(tmp_path_factory.mktemp("models"))
    return location, collect_dicts(
        training.warehouse_model_job(spark, medium_dir, location)
    )


@pytest.fixture
def noisy_rows(spark):
    """Return a DataFrame where `signal` predicts the label with 90% accuracy and other features are uninformative."""
    signal = pmod(F.hash("row_id", lit(1)), lit(100))
    label = ((signal > 70) != (col("row_id") % 10 == 0)).cast("int")
    columns = {
        "signal": signal,
        "noise": F.hash("row_id"),
        "other": xxhash64("row_id") % 50,
        "constant": lit(1),
    }
    return spark.range(2_000).toDF("row_id").withColumns({**columns, "label": label})


def assert_optimal(terms: dict, rows: list[dict], features) -> None:
    reference = ExactLogistic(rows, features)
    assert list(terms) == ["intercept", *features]
    loss = reference.objective(
        np.array([term["coefficient"] for term in terms.values()])
    )
    assert loss == pytest.approx(reference.objective(reference.terms), rel=1e-4)
    for term in terms.values():
        assert (term["train_rows"], term["objective"]) == (
            len(rows),
            pytest.approx(loss),
        )


def assert_comparison(
    comparison, store: Store, matrix: list[dict], least_auc: float
) -> None:
    (n_rows, n_fraud), (n_train, n_train_fraud) = count_rows_and_frauds(
        complete(matrix)
    ), get_expected_train_counts(complete(matrix))
    scores = collect_dicts(store.read("test_scores"))
    expected = []
    for model in training.MODEL_NAMES:
        confusion = Counter((row["label"], row[model] > 0.5) for row in scores)
        auc = brute_force.auc(
            [row["label"] for row in scores], [row[model] for row in scores]
        )
        assert auc >= least_auc
        expected.append(
            {
                "model": model,
                "rejected_rows": len(matrix) - n_rows,
                "train_rows": n_train,
                "test_rows": n_rows - n_train,
            }
            | {"test_fraud": n_fraud - n_train_fraud, "auc": auc}
            | {
                "tp": confusion[1, True],
                "fp": confusion[0, True],
                "fn": confusion[1, False],
                "tn": confusion[0, False],
            }
        )
    assert_same_rows(comparison, expected)
    assert count_rows_and_frauds(scores) == (n_rows - n_train, n_fraud - n_train_fraud)
    assert store.read("classification_report").count() == 10
    assert store.read("input_summary").first().loaded_rows == len(matrix)


def ranked_features(importances_df, features) -> list[str]:
    rows = importances_df.collect()
    assert [row.position for row in rows] == list(range(1, len(features) + 1))
    assert [row.importance for row in rows] == sorted(
        (row.importance for row in rows), reverse=True
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert {row.feature for row in rows} == set(features)
    return [row.feature for row in rows]


def assert_only_test_rows_are_scored(rows: list[dict], least_auc: float) -> None:
    test = [row for row in rows if row["split"] == "test"]
    assert count_rows_and_frauds(
        [row for row in rows if row["split"] == "train"]
    ) == get_expected_train_counts(rows)
    assert {
        (row["probability"], row["prediction"])
        for row in rows
        if row["split"] == "train"
    } == {(None, None)}
    assert all(
        0 <= row["probability"] <= 1 and row["prediction"] == (row["probability"] > 0.5)
        for row in test
    )
    assert (
        brute_force.auc(
            [row["label"] for row in test], [row["probability"] for row in test]
        )
        >= least_auc
    )


def test_split_covers_complete_rows_with_balanced_class_weights(split, examples):
    labels = {row["transaction_id"]: row["label"] for row in examples}
    assert {key: row["label"] for key, row in split.items()} == labels
    n_train, n_fraud = get_expected_train_counts(examples)
    assert count_rows_and_frauds(
        [row for row in split.values() if row["split"] == "train"]
    ) == (n_train, n_fraud)
    assert {(row["split"], row["label"], row["weight"]) for row in split.values()} == {
        ("train", 0, n_train / (2 * (n_train - n_fraud))),
        ("train", 1, n_train / (2 * n_fraud)),
        ("test", 0, None),
        ("test", 1, None),
    }


def test_strong_regularization_matches_reference_model(noisy_rows):
    model = LogisticModel.fit(
        noisy_rows, ["signal", "constant"], ClassSizes.of(noisy_rows), c=0.00001
    )
    reference = ExactLogistic(
        collect_dicts(noisy_rows), ["signal", "constant"], c=0.00001
    )
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(
        reference.terms, abs=1e-4
    )


def test_batched_fit_matches_individual_fits(noisy_rows):
    features = ["signal", "noise", "constant"]
    signal_with_outlier = when(col("row_id") == 1, 10**9).otherwise(col("signal"))
    df = noisy_rows.withColumn("signal", signal_with_outlier)
    subsets = [
        (col("row_id") >= 0, 1.0),
        (col("row_id") % 2 == 0, 0.001),
        (col("row_id") < 40, 100.0),
    ]
    trials = [
        validation.Trial(is_train, ClassSizes.of(df.filter(is_train)), ~is_train, c)
        for is_train, c in subsets
    ]
    for trial, terms in zip(
        trials, fit_weighted_models(df, features, [trial.weight() for trial in trials])
    ):
        reference = ExactLogistic(
            collect_dicts(df.filter(trial.train)), features, trial.c
        )
        model = LogisticModel.fit(
            df.filter(trial.train), features, trial.train_sizes, trial.c
        )
        loss = reference.objective(np.array(terms))
        assert loss == pytest.approx(reference.objective(reference.terms), rel=1e-9)
        assert loss == pytest.approx(
            reference.objective(
                np.array([model.intercept, *model.coefficients.values()])
            )
        )


def test_ledger_models_detect_fraud_in_held_out_csv_rows(
    spark, medium_dir, empty_dir, ledger_matrix, output, tmp_path, caplog
):
    caplog.set_level("INFO", "walletwatch")
    ledger_df = read_table(spark, medium_dir, LEDGER)
    write_csv(
        ledger_df.select(*(name.upper() for name in sorted(ledger_df.columns))),
        str(tmp_path / "csv"),
    )
    comparison_df = training.ledger_model_job(
        spark, empty_dir, output, csv_files=str(tmp_path / "csv")
    )
    normalized_df = ledger_df.withColumn("type", nullif("type", lit("")))
    matrix = run_sql(
        write_tables(tmp_path, balance_ledger=collect_dicts(normalized_df)),
        read_job_sql(ledger_feature_matrix),
    )
    assert_comparison(comparison_df, Store(spark, output), matrix, least_auc=0.75)
    ranked = ranked_features(
        Store(spark, output).read("feature_importance"), LEDGER_FEATURES
    )
    assert "orig_account_drained" in ranked[:6]

    ((columns, preview_rows),) = (
        record.args
        for record in caplog.records
        if record.msg.startswith("ledger columns")
    )
    assert (
        columns == list(COLUMNS[LEDGER])
        and [len(row) for row in preview_rows] == [len(columns)] * 2
    )
    sizes = comparison_df.first()
    expected_log = f"{sizes.train_rows} training rows; {sizes.test_rows} test rows with {sizes.test_fraud} fraud cases"
    assert expected_log in caplog.messages


def test_warehouse_forest_scores_use_stratified_split(spark, medium_dir, split):
    scores = index_by_key(
        training.warehouse_forest_scores(spark, medium_dir), "transaction_id"
    )
    assert {key: row["split"] for key, row in scores.items()} == {
        key: row["split"] for key, row in split.items()
    }
    assert_only_test_rows_are_scored(list(scores.values()), least_auc=0.78)


def test_ledger_forest_scores_preserve_duplicate_rows(spark, medium_dir, ledger_matrix):
    scores = collect_dicts(training.ledger_forest_scores(spark, medium_dir))
    inputs = [
        {name: row[name] for name in (*LEDGER_FEATURES, "label")} for row in scores
    ]
    assert_same_rows(inputs, complete(ledger_matrix))
    assert_only_test_rows_are_scored(scores, least_auc=0.75)


@pytest.mark.parametrize(
    ("job", "matrix", "features"),
    [
        (
            training.warehouse_feature_importance,
            warehouse_feature_matrix,
            WAREHOUSE_FEATURES,
        ),
        (training.ledger_feature_importance, ledger_feature_matrix, LEDGER_FEATURES),
    ],
)
def test_predictive_feature_ranks_first_regardless_of_row_order(
    spark, awkward, tmp_path, job, matrix, features
):
    def is_fraud(row: dict) -> bool:
        return (row["amount"] or 0) >= 100

    tables = awkward | {
        LABELS: [{**row, "is_fraud": is_fraud(row)} for row in awkward[TRANSACTIONS]],
        LEDGER: [{**row, "isfraud": int(is_fraud(row))} for row in awkward[LEDGER]],
    }
    location = write_tables(tmp_path / "planted", files=2, **tables)
    importances_df = job(spark, location)
    assert ranked_features(importances_df, features)[0] == "amount"
    n_train, _ = get_expected_train_counts(
        complete(run_sql(location, read_job_sql(matrix)))
    )
    assert {row.train_rows for row in importances_df.collect()} == {n_train}
    reordered = write_tables(
        tmp_path / "reordered",
        files=3,
        **{name: rows[::-1] for name, rows in tables.items()},
    )
    assert_same_rows(job(spark, reordered), collect_dicts(importances_df))


def test_forest_params_ignore_row_count_and_partitioning_ignores_core_count(
    noisy_rows, monkeypatch
):
    def get_params_and_partition_count(estimator, train_df):
        params = {
            parameter.name: value
            for parameter, value in estimator.extractParamMap().items()
        }
        return (
            params,
            re.search(
                r"hashpartitioning\(row_id#\w+, (\d+)\)", get_physical_plan(train_df)
            )[1],
        )

    def get_fit_configs(n_rows: int, cores: int) -> list[tuple]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        return Forest.fit(
            noisy_rows,
            ["signal"],
            ClassSizes(n_rows - 30, 30),
            ForestSettings(),
            seed=1,
        ).groves

    monkeypatch.setattr(RandomForestClassifier, "fit", get_params_and_partition_count)
    small_configs = get_fit_configs(1_000, cores=2)
    large_configs = get_fit_configs(10**9, cores=2)
    assert [params for params, _ in small_configs] == [
        params for params, _ in large_configs
    ]
    assert {
        (params["minWeightFractionPerNode"], params["maxBins"])
        for params, _ in large_configs
    } == {(0, 128)}
    assert get_fit_configs(10**9, cores=4_000) == large_configs


def test_max_fit_rows_uses_stratified_sampling(noisy_rows):
    sizes = ClassSizes.of(noisy_rows)
    sample_df, sample_sizes = stratified_sample(
        noisy_rows, "row_id", sizes, 100, seed=1
    )
    assert ClassSizes.of(sample_df) == sample_sizes
    assert (sample_sizes.total, sample_sizes.fraud) == (100, round(sizes.fraud / 20))
    assert_same_rows(
        stratified_sample(noisy_rows.repartition(3), "row_id", sizes, 100, seed=1)[0],
        collect_dicts(sample_df),
    )

    forest = Forest.fit(
        noisy_rows,
        ["signal", "noise"],
        sizes,
        ForestSettings(trees=3, max_fit_rows=100),
        seed=1,
    )
    assert (
        max(tree.numNodes for subforest in forest.groves for tree in subforest.trees)
        < 200
    )
    assert forest.score(noisy_rows).dropna().count() == sizes.total


def test_reloaded_forest_returns_same_probabilities_without_shuffle(
    spark, noisy_rows, output
):
    features = ["signal", "noise", "other", "constant"]
    forest = Forest.fit(
        noisy_rows,
        features,
        ClassSizes.of(noisy_rows),
        ForestSettings(trees=7, max_depth=6),
        seed=1,
    )
    forest.save(spark, output)
    df = noisy_rows.withColumn("other", nullif("other", lit(0)))
    scored_df = Forest.load(spark, output).score(df)
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and scored_df.collect() == forest.score(df).collect()
    )
    assert {
        (row.other is None, row.probability is None) for row in scored_df.collect()
    } == {(True, True), (False, False)}
    importances = forest.importances(spark).collect()
    assert importances[0].feature == "signal" and importances[-1].importance == 0


def test_backtest_matches_reference_models_trained_on_prior_months(
    spark, medium_dir, examples
):
    expected = []
    for month in (4, 7, 10):
        train = [row for row in examples if row["month"] < month]
        test = [row for row in examples if month <= row["month"] < month + 3]
        auc = pytest.approx(
            ExactLogistic(train, WAREHOUSE_FEATURES).auc(test), rel=0.002
        )
        expected.append(
            (
                date(2024, month, 1),
                *count_rows_and_frauds(train),
                *count_rows_and_frauds(test),
                auc,
            )
        )
    assert (
        sorted(validation.out_of_time_backtest(spark, medium_dir).collect()) == expected
    )


def test_per_network_models_match_reference_models(spark, medium_dir, examples):
    def get_split_rows(network: str | None, is_train: bool) -> list[dict]:
        period_rows = (
            row for row in examples if (row["at"] < datetime(2024, 10, 1)) == is_train
        )
        return [
            row
            for row in period_rows
            if network in (None, networks[row["transaction_id"]])
        ]

    query = "SELECT transaction_id, network FROM wallet_transactions JOIN accounts ON account_id = sender_account_id"
    networks = {
        row["transaction_id"]: row["network"] for row in run_sql(medium_dir, query)
    }
    shared_model = ExactLogistic(get_split_rows(None, True), WAREHOUSE_FEATURES)
    results = validation.per_network_models(spark, medium_dir).collect()
    assert sorted(row.network for row in results) == sorted(
        {networks[row["transaction_id"]] for row in examples}
    )
    assert {row.own_auc is None for row in results} == {True, False}
    for result in results:
        train, test = get_split_rows(result.network, True), get_split_rows(
            result.network, False
        )
        has_both_classes = len({row["label"] for row in test}) == 2
        has_model = (
            has_both_classes
            and 30 <= count_rows_and_frauds(train)[1] <= len(train) - 30
        )
        network_auc = (
            pytest.approx(ExactLogistic(train, WAREHOUSE_FEATURES).auc(test), rel=0.002)
            if has_model
            else None
        )
        shared_auc = (
            pytest.approx(shared_model.auc(test), rel=0.002)
            if has_both_classes
            else None
        )
        assert result[1:] == (
            *count_rows_and_frauds(train),
            *count_rows_and_frauds(test),
            network_auc,
            shared_auc,
        )


def test_many_networks_fit_in_batches_without_per_network_columns(
    spark, awkward, tmp_path, monkeypatch
):
    # Large amounts are fraud on half the networks and small amounts on the rest, so only per-network models can fit.
    transactions = [
        {
            "transaction_id": 100 * network + i,
            "sender_account_id": network,
            "amount": Decimal(10 + 90 * (i % 2)),
        }
        | {
            "transaction_timestamp": datetime(2024, 11 if i < 4 else 1, 1),
            "is_fraud": (i + network) % 2 == 0,
        }
        | {"currency": "USD", "transaction_type": "cash_in", "channel": "app"}
        for network, i in product(range(200), range(64))
    ]
    accounts = [
        {"account_id": network, "customer_id": 1, "network": f"net {network}"}
        for network in range(200)
    ]
    tables = awkward | {
        TRANSACTIONS: transactions,
        LABELS: transactions,
        ACCOUNTS: accounts,
    }
    location = write_tables(tmp_path, **tables)
    fit_calls = []

    def spy_fit_keyed(rows, features, memberships, models):
        fit_calls.append((len(memberships), models))
        return fit_keyed(rows, features, memberships, models)

    monkeypatch.setattr(validation, "MODELS_PER_FIT", 150)
    monkeypatch.setattr(validation, "fit_keyed", spy_fit_keyed)
    results = validation.per_network_models(spark, location).collect()
    assert [row[1:6] for row in results] == [
        (60, 30, 4, 2, 1.0)
    ] * 200 and fit_calls == [(2, 151), (1, 50)]
    assert fmean(row.shared_auc for row in results) == 0.5


def test_cross_validation_reuses_folds_and_selects_best_mean_auc(
    spark, medium_dir, examples
):
    folds_by_c = defaultdict(list)
    for row in sorted(validation.cross_validated_tuning(spark, medium_dir).collect()):
        folds_by_c[row.c].append(row)
    mean_aucs = {c: fmean(row.auc for row in rows) for c, rows in folds_by_c.items()}
    assert list(mean_aucs) == [0.0001, 0.01, 1] and max(mean_aucs.values()) >= 0.8
    for c, rows in folds_by_c.items():
        assert [row[1:5] for row in rows] == [row[1:5] for row in folds_by_c[1]]
        assert (
            sum(row.test_rows for row in rows),
            sum(row.test_fraud for row in rows),
        ) == count_rows_and_frauds(examples)
        assert [row[-2:] for row in rows] == [
            (pytest.approx(mean_aucs[c]), mean_aucs[c] == max(mean_aucs.values()))
        ] * 5


def test_validation_handles_empty_warehouse(spark, empty_dir):
    assert validation.out_of_time_backtest(spark, empty_dir).collect() == []
    folds = validation.cross_validated_tuning(spark, empty_dir).collect()
    assert [row[2:] for row in folds] == [(0, 0, 0, None, None, False)] * 15


def test_calibrated_scores_approximate_observed_fraud_count(spark, medium_dir, split):
    bands = sorted(thresholds.score_calibration(spark, medium_dir).collect())
    n_rows, n_fraud = count_rows_and_frauds(
        [row for row in split.values() if row["split"] == "test"]
    )
    assert (
        sum(band.test_rows for band in bands),
        sum(band.fraud_cases for band in bands),
    ) == (n_rows, n_fraud)
    assert all(
        band.score_from <= band.mean_score <= band.score_from + 0.1 for band in bands
    )
    assert sum(
        band.expected_fraud_share * band.test_rows for band in bands
    ) == pytest.approx(n_fraud, rel=0.35)


def test_gains_table_matches_brute_force_ranking(noisy_rows):
    scored_df = noisy_rows.filter("row_id < 1234").withColumn("score", col("signal"))
    ranked = sorted(scored_df.collect(), key=lambda row: (-row.score, row.row_id))
    expected = []
    for percent in range(1, 101):
        top_k = ranked[: len(ranked) * percent // 100]
        true_positives = sum(row.label for row in top_k)
        recall = true_positives / sum(row.label for row in ranked)
        expected.append(
            (
                percent,
                top_k[-1].score,
                len(top_k),
                true_positives,
                true_positives / len(top_k),
                recall,
            )
        )
    assert sorted(thresholds.gains_table(scored_df).collect()) == expected


def test_recall_exceeds_60_percent_at_20_percent_review_rate(spark, medium_dir):
    assert (
        index_by_key(
            thresholds.review_capacity_gains(spark, medium_dir), "reviewed_pct"
        )[20]["recall_score"]
        > 0.6
    )


@pytest.mark.parametrize("max_depth", [0, 4, 30])
def test_forest_scores_match_mllib_without_serializing_trees_into_tasks(
    noisy_rows, max_depth
):
    features = ["signal", "noise", "other", "constant"]
    settings = ForestSettings(trees=7, max_depth=max_depth)
    forest = Forest.fit(
        noisy_rows, features, ClassSizes.of(noisy_rows), settings, seed=1
    )
    # Split thresholds are midpoints between integers, so steps of 0.5 test the exact boundaries.
    non_finite_values = lit([float("nan"), float("inf"), float("-inf")])
    signal = coalesce(
        get(non_finite_values, col("row_id").cast("int")), col("row_id") % 210 / 2
    )
    scored_df = forest.score(noisy_rows.withColumn("signal", signal))
    assert "UDF(" not in get_physical_plan(scored_df)

    features_df = scored_df.select(
        array_to_vector(array(*features).cast("array<double>")).alias("features")
    )
    # Copy each model to drop its training summary, which references the SparkSession and is not always serializable.
    predictions = (
        subforest.copy().transform(features_df).collect() for subforest in forest.groves
    )
    votes = sum(
        np.array([row.rawPrediction[1] for row in rows]) for rows in predictions
    )
    assert [row.probability for row in scored_df.collect()] == list(votes / 7)


def test_subforests_fit_sequentially_when_one_saturates_all_cores(
    noisy_rows, monkeypatch
):
    def get_fit_thread_id(*_):
        time.sleep(0.2)
        return threading.get_ident()

    def count_fit_threads(n_rows: int) -> int:
        forest = Forest.fit(
            noisy_rows,
            ["signal"],
            ClassSizes(n_rows - 30, 30),
            training.LEDGER_FOREST,
            seed=1,
        )
        assert len(forest.groves) == 5
        return len(set(forest.groves))

    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    monkeypatch.setattr(RandomForestClassifier, "fit", get_fit_thread_id)
    assert count_fit_threads(1_000) > 1 and count_fit_threads(40_000_000) == 1


def test_ledger_forest_fits_identical_trees_without_checkpointing(spark, noisy_rows):
    sc = spark.sparkContext
    feature_vector = array_to_vector(
        array("signal", "noise", "other").cast("array<double>")
    ).alias("features")
    # Random labels make the trees reach their maximum depth.
    label = pmod(F.hash("row_id"), lit(2)).alias("label")
    train_df = materialize(
        noisy_rows.select(feature_vector, label, lit(1.0).alias("weight")).coalesce(1)
    )

    def fit_and_count_jobs(estimator, job_group: str) -> tuple[list[str], int]:
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            trees = estimator.fit(train_df).toDebugString.splitlines()[1:]
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return trees, len(sc.statusTracker().getJobIdsForGroup(job_group))

    estimator = training.LEDGER_FOREST.estimators(3, seed=1)[0]
    trees, job_count = fit_and_count_jobs(estimator, "without checkpoint")
    assert fit_and_count_jobs(
        estimator.setCheckpointInterval(10), "with checkpoint"
    ) == (trees, job_count + 1)
