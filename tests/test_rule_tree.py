"""Tests for the rule tree against a reference that searches every threshold using exact fractions."""

from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from tests.support.tables import run_sql
from walletwatch.models.features import WAREHOUSE_FEATURES, warehouse_feature_matrix
from walletwatch.models.rule_tree import fraud_rule_tree, fit_rule_tree
from walletwatch.sql_text import read_job_sql


def build_reference_tree(
    rows: list[dict], class_totals: Counter, node_id: int = 1
) -> list[tuple]:
    def get_weights(counts: Counter) -> tuple[Fraction, Fraction]:
        return Fraction(counts[0], class_totals[0]), Fraction(
            counts[1], class_totals[1]
        )

    def weighted_gini(counts: Counter) -> Fraction:
        legit_weight, fraud_weight = get_weights(counts)
        return 2 * legit_weight * fraud_weight / (legit_weight + fraud_weight)

    node_counts = Counter(row["label"] for row in rows)
    depth = node_id.bit_length() - 1
    best_impurity, best_feature, threshold = weighted_gini(node_counts), None, None
    for feature in WAREHOUSE_FEATURES if depth < 4 else ():
        left_counts = Counter()
        for row, next_row in pairwise(sorted(rows, key=lambda row: row[feature])):
            left_counts[row["label"]] += 1
            if (
                row[feature] != next_row[feature]
                and (
                    impurity := weighted_gini(left_counts)
                    + weighted_gini(node_counts - left_counts)
                )
                < best_impurity
            ):
                best_impurity, best_feature, threshold = (
                    impurity,
                    feature,
                    (row[feature] + next_row[feature]) / 2,
                )

    nodes = [
        (
            node_id,
            depth,
            best_feature,
            threshold,
            len(rows),
            node_counts[1],
            float(get_weights(node_counts)[1] / sum(get_weights(node_counts))),
        )
    ]
    for side in (0, 1) if best_feature else ():
        nodes += build_reference_tree(
            [row for row in rows if (row[best_feature] > threshold) == side],
            class_totals,
            2 * node_id + side,
        )
    return sorted(nodes)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_tree_matches_brute_force_reference(spark, request, tables):
    location = request.getfixturevalue(tables)
    rows = [
        row
        for row in run_sql(location, read_job_sql(warehouse_feature_matrix))
        if None not in row.values()
    ]
    assert fraud_rule_tree(spark, location).collect() == build_reference_tree(
        rows, Counter(row["label"] for row in rows)
    )


def test_ties_prefer_earlier_feature_and_lower_threshold(spark):
    df = spark.range(4).selectExpr(
        "id AS first", "-id AS mirrored", "int(id IN (1, 2)) AS label"
    )
    assert fit_rule_tree(df, ["first", "mirrored"], max_depth=1).first()[2:4] == (
        "first",
        0.5,
    )


def test_zero_gain_split_is_skipped(spark):
    df = spark.range(8).selectExpr("id DIV 2 AS useless", "id % 2 AS label")
    assert fit_rule_tree(df, ["useless"]).collect() == [(1, 0, None, None, 8, 4, 0.5)]
    assert fit_rule_tree(df.filter("label = 1"), ["useless"]).collect() == []
