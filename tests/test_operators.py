"""Tests for joins, row numbering, running aggregates, quantiles and sampling against Python reference results."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.support.compare import (
    assert_binomial,
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
)
from walletwatch.functions.draws import KeyedRandom
from walletwatch.functions.literals import create_literal_df
from walletwatch.operators import sampling
from walletwatch.operators.encoding import apply_codes, fit_codes
from walletwatch.operators.joins import SALT, HotKeys, lookup_join, prefilter
from walletwatch.operators.quantiles import exact_quantile
from walletwatch.operators.ranking import number_rows, position
from walletwatch.operators.running import with_running_aggregates
from walletwatch.operators.sampling import (
    ClassSizes,
    exact_sample,
    stratified_train_test_split,
    with_folds,
)


def get_max_partition_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_skewed_df(spark, num_rows: int):
    """Return a DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 1_000)
    return spark.range(num_rows).withColumn("key", key)


def make_labelled_df(spark, num_rows: int, num_frauds: int):
    return spark.range(num_rows).withColumn(
        "label", (col("id") < num_frauds).cast("int")
    )


def test_lookup_join_salts_hot_key_without_losing_rows(spark, as_if_large):
    fact_df = make_skewed_df(spark, 40_000)
    dim_df = spark.range(500).select(
        col("id").alias("key"), (col("id") + 7).alias("name")
    )
    joined_df = lookup_join(fact_df, dim_df, "key", "left", spread_by="id")
    assert (
        sorted(joined_df.collect(), key=lambda row: row.id)
        == fact_df.join(dim_df, "key", "left").sort("id").collect()
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_share(joined_df) < 0.3


def test_hot_key_salting_is_deterministic(spark):
    fact_df = make_skewed_df(spark, 4_000)
    salt_assignments = {
        tuple(HotKeys(fact_df, "key").spread(fact_df, "id").select(SALT).collect())
        for _ in range(4)
    }
    assert len(salt_assignments) == 1 and len(set(*salt_assignments)) > 1


def test_lookup_join_broadcasts_small_dimension(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(spark.range(10**9), spark.range(10), "id", spread_by="id")
    )


def test_lookup_join_salts_hot_key_when_dimension_has_few_bytes_but_many_rows(spark):
    fact_df = make_skewed_df(spark, 40_000)
    dim_df = spark.range(250_000).toDF("key")
    joined_df = lookup_join(fact_df, dim_df, "key", spread_by="id", rows_of=dim_df)
    assert sorted(joined_df.collect()) == sorted(fact_df.join(dim_df, "key").collect())
    assert "Broadcast" not in get_physical_plan(
        joined_df
    ) and SALT in get_physical_plan(joined_df)


def test_prefilter_applies_only_when_other_side_is_small(spark):
    fact_df = spark.range(100)
    assert prefilter(fact_df, spark.range(10), "id").count() == 10
    assert prefilter(fact_df, spark.range(50, 10**9), "id") is fact_df


def test_row_numbers_are_consecutive_and_ordered_with_skewed_sort_key(
    spark, as_if_large
):
    numbered = number_rows(
        make_skewed_df(spark, 5_000).dropna(), [desc("key")], "number", first=2**40
    )
    rows = sorted(numbered.rows.collect(), key=lambda row: row.number)
    assert numbered.size == 4_500
    assert [row.number for row in rows] == list(range(2**40, 2**40 + 4_500))
    assert [row.key for row in rows] == sorted((row.key for row in rows), reverse=True)


def test_position_breaks_ties_by_name_with_nulls_last(spark):
    df = create_literal_df(
        spark,
        [(None, 2), ("b", 2), ("B", 2), ("a", 1)],
        {"name": "string", "rate": "int"},
    )
    ranked_df = df.select(
        "name", position("rate", ["name"]), position("rate", ["name"], descending=False)
    )
    assert set(ranked_df.collect()) == {
        ("B", 1, 2),
        ("b", 2, 3),
        (None, 3, 4),
        ("a", 4, 1),
    }


@pytest.mark.parametrize("within", [["key"], []])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_python_reference(spark, within, include_current):
    df = make_skewed_df(spark, 3_000).withColumn(
        "value", when(col("id") % 7 > 0, F.hash("id") % 100)
    )
    values_by_key, expected = defaultdict(list), []
    for row in collect_dicts(df):
        preceding = values_by_key[row["key"] if within else None]
        current = [] if row["value"] is None else [row["value"]]
        window_values = preceding + current if include_current else preceding
        expected.append(
            {
                **row,
                "total": sum(window_values),
                "peak": max(window_values, default=None),
            }
        )
        preceding += current
    result_df = with_running_aggregates(
        df,
        within,
        ["id"],
        sums={"total": "value"},
        maxima={"peak": "value"},
        include_current=include_current,
    )
    assert_same_rows(result_df, expected)


def test_running_aggregates_split_hot_key_across_partitions(spark, as_if_large):
    assert (
        get_max_partition_share(
            with_running_aggregates(
                make_skewed_df(spark, 40_000), ["key"], ["id"], sums={"total": "id"}
            )
        )
        < 0.3
    )


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 2), Fraction(95, 100), Fraction(1)]
)
def test_quantiles_are_exact_after_repeated_narrowing(spark, share):
    rng = random.Random(5)
    values = [rng.lognormvariate(0, 3) for _ in range(6_001)] + [1.0] * 3_001
    df = create_literal_df(
        spark, zip([*values, None, float("nan"), float("inf")]), {"x": "double"}
    ).repartition(4)
    expected = np.quantile(values, float(share))
    assert exact_quantile(df, "x", share, max_candidates=1) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize(
    ("values", "median"),
    [
        ([], None),
        (["4"], Decimal(4)),
        (["7"] * 6, Decimal(7)),
        (
            ["9999999999999999.01", "9999999999999999.02"],
            Decimal("9999999999999999.015"),
        ),
    ],
)
def test_median_of_small_input_preserves_decimal_precision(spark, values, median):
    assert (
        exact_quantile(
            create_literal_df(spark, zip(values), {"x": "decimal(18,2)"}),
            "x",
            Fraction(1, 2),
        )
        == median
    )


def test_encoding_uses_code_point_order_and_maps_unseen_values_to_null(spark):
    train_df = create_literal_df(
        spark, zip(["app", "app", "USSD", "agent", None]), {"channel": "string"}
    )
    codes = fit_codes(train_df, ["channel"])
    new_df = create_literal_df(
        spark, zip(["app", "USSD", "agent", "web", None]), {"channel": "string"}
    )
    encoded = dict(
        apply_codes(new_df, codes, ["channel"], spread_by="channel").collect()
    )
    assert encoded == {"USSD": 0, "agent": 1, "app": 2, "web": None, None: None}


def test_samples_are_exact_uniform_and_deterministic(spark):
    sampled_ids = {
        row.id for row in exact_sample(spark.range(10_000), "id", 2_000).collect()
    }
    assert len(sampled_ids) == 2_000
    assert sampled_ids == {
        row.id
        for row in exact_sample(
            spark.range(10_000).repartition(5), "id", 2_000
        ).collect()
    }
    for count in Counter(key // 2_500 for key in sampled_ids).values():
        assert_binomial(count, 2_000, 0.25)
    assert exact_sample(spark.range(30), "id", 2_000).count() == 30


@pytest.mark.parametrize(
    ("size", "frauds", "train"),
    [
        (14, 6, ClassSizes(6, 5)),
        (4, 2, ClassSizes(1, 2)),
        (9, 0, ClassSizes(7, 0)),
        (0, 0, ClassSizes(0, 0)),
    ],
)
def test_split_sizes_are_exact_and_class_weights_are_balanced(
    spark, size, frauds, train
):
    split = stratified_train_test_split(make_labelled_df(spark, size, frauds), "id")
    assert ClassSizes.of(split.train) == split.train_sizes == train
    assert (
        ClassSizes.of(split.test)
        == split.test_sizes
        == ClassSizes(size - frauds, frauds) - train
    )
    weight_sums = [
        row[1]
        for row in split.train.groupBy("label")
        .agg(F.sum(train.balancing_weight()))
        .collect()
    ]
    assert weight_sums == [
        pytest.approx(train.total / len(weight_sums)) for _ in weight_sums
    ]


def test_split_is_independent_of_id_order_and_partitioning(spark, as_if_large):
    df = make_labelled_df(spark, 8_000, 400)
    holdout_ids = {
        row.id for row in stratified_train_test_split(df, "id").test.collect()
    }
    assert holdout_ids == {
        row.id
        for row in stratified_train_test_split(df.repartition(3), "id").test.collect()
    }
    for count in Counter(key // 2_000 for key in holdout_ids).values():
        assert_binomial(count, 2_000, 0.2)


def test_duplicate_keys_are_split_proportionally(spark):
    df = make_skewed_df(spark, 1_000).withColumn("label", lit(0))
    assert stratified_train_test_split(df, "key").test.filter("key = 0").count() == 100


def test_split_orders_by_class_and_random_bits_with_unique_leading_sort_key(
    spark, monkeypatch
):
    df = make_labelled_df(spark, 1_000, 100)
    leading_sort_keys = []

    def spy_number_rows(rows, order, name, first):
        leading_sort_keys.append(order[0])
        return number_rows(rows, order, name, first)

    monkeypatch.setattr(sampling, "number_rows", spy_number_rows)
    numbered_rows = (
        stratified_train_test_split(df, "id")
        .rows.select("label", KeyedRandom("id").bits("split"), "id", "place")
        .collect()
    )
    assert [row.place for row in sorted(numbered_rows)] == list(range(1_000))
    assert df.select(*leading_sort_keys).distinct().count() == 1_000


def test_folds_are_balanced_within_each_class(spark):
    sizes = Counter(
        (row.label, row.fold)
        for row in with_folds(make_labelled_df(spark, 103, 12), "id", 5).collect()
    )
    assert sorted(sizes[1, fold] for fold in range(1, 6)) == [2, 2, 2, 3, 3]
    assert sorted(sizes[0, fold] for fold in range(1, 6)) == [18, 18, 18, 18, 19]
