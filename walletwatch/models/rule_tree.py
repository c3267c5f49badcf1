"""Interpretable alert rules from a shallow, class-balanced decision tree with exact split finding.

MLlib only considers splits at a few quantiles. Here each level counts rows by node, feature and distinct value,
then uses cumulative sums of those counts to compute the gain of every candidate split.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from walletwatch.functions.literals import create_literal_df
from walletwatch.models.features import build_warehouse_matrix
from walletwatch.operators.running import with_running_aggregates
from walletwatch.operators.sampling import ClassSizes
from walletwatch.registry import job
from walletwatch.session import materialize, materialize_with_count
from walletwatch.sources.store import Store

ROOT = 1
MAX_DEPTH = 4
EXACT_COUNT_TYPE = "decimal(17,0)"
NODE_COLUMNS = {
    "node_id": "int",
    "depth": "int",
    "feature": "string",
    "threshold": "double",
    "row_count": "bigint",
    "fraud_cases": "bigint",
    "fraud_probability": "double",
}


class NodeSplit(NamedTuple):
    """Split rule for node k: rows with `feature` <= `threshold` go to node 2k, and the rest to 2k + 1."""

    feature: str
    threshold: float


def fit_rule_tree(
    df: DataFrame, features: Sequence[str], max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Fit a decision tree and return one row per node, or no rows if either class is missing.

    `df` must be materialized, with non-null `features` and a 0/1 `label`. Each node uses the split that most
    reduces weighted Gini impurity. Ties are broken by feature order, then by the lower threshold.
    """
    class_totals = ClassSizes.of(df)
    sizes = {ROOT: class_totals} if class_totals.smallest else {}
    splits = {}
    for depth in range(max_depth):
        impure = {
            node: size
            for node, size in sizes.items()
            if node >= ROOT << depth and size.smallest
        }
        if not impure:
            break
        routed = df.withColumn("node", _route_to_node(splits, ROOT)).filter(
            col("node").isin(list(impure))
        )
        for node, (_, index, threshold, *left) in _find_best_splits(
            routed, features, impure, class_totals
        ).collect():
            splits[node] = NodeSplit(features[index], threshold)
            sizes[2 * node], sizes[2 * node + 1] = ClassSizes(*left), sizes[
                node
            ] - ClassSizes(*left)

    def build_node_row(node: int, size: ClassSizes) -> tuple:
        fraud_weight = size.fraud * class_totals.legitimate
        legitimate_weight = size.legitimate * class_totals.fraud
        fraud_probability = fraud_weight / (fraud_weight + legitimate_weight)
        return (
            node,
            node.bit_length() - 1,
            *splits.get(node, (None, None)),
            size.total,
            size.fraud,
            fraud_probability,
        )

    return create_literal_df(
        df.sparkSession,
        [build_node_row(node, sizes[node]) for node in sorted(sizes)],
        NODE_COLUMNS,
    )


def _route_to_node(splits: Mapping[int, NodeSplit], node: int) -> Column:
    if node not in splits:
        return lit(node)
    goes_left = col(splits[node].feature) <= splits[node].threshold
    return when(goes_left, _route_to_node(splits, 2 * node)).otherwise(
        _route_to_node(splits, 2 * node + 1)
    )


def _find_best_splits(
    routed: DataFrame,
    features: Sequence[str],
    sizes: Mapping[int, ClassSizes],
    class_totals: ClassSizes,
) -> DataFrame:
    """Return each node's best split with positive gain: negated gain, feature index, threshold and left class counts."""
    feature_values = posexplode(array(*features).cast("array<double>")).alias(
        "place", "value"
    )
    histogram, row_count = materialize_with_count(
        routed.select("node", "label", feature_values)
        .groupBy("node", "place", "value")
        .agg(
            count_if(col("label") == 0).alias("legitimate"),
            count_if(col("label") == 1).alias("fraud"),
        )
    )
    cumulative = with_running_aggregates(
        histogram,
        within=["node", "place"],
        order=["value"],
        sums={"left_legitimate": "legitimate", "left_fraud": "fraud"},
        maxima={"previous": "value"},
        include_current=False,
        row_count=row_count,
    )

    def node_total(class_name: str) -> Column:
        return coalesce(
            *(
                when(col("node") == node, getattr(size, class_name))
                for node, size in sizes.items()
            )
        )

    def weighted_count(legitimate: Column, fraud: Column) -> Column:
        return legitimate * float(class_totals.fraud) + fraud * float(
            class_totals.legitimate
        )

    left = left_legitimate, left_fraud = col("left_legitimate"), col("left_fraud")
    right = right_legitimate, right_fraud = (
        node_total("legitimate") - left_legitimate,
        node_total("fraud") - left_fraud,
    )
    # Within a node, the impurity decrease is proportional to imbalance^2 / (left weight * right weight).
    # Decimal arithmetic keeps the imbalance exact.
    imbalance = (
        left_fraud.cast(EXACT_COUNT_TYPE) * right_legitimate
        - right_fraud.cast(EXACT_COUNT_TYPE) * left_legitimate
    )
    gain = imbalance.cast("double") ** 2 / (
        weighted_count(*left) * weighted_count(*right)
    )
    midpoint = (col("previous") + col("value")) / 2
    threshold = when(midpoint < col("value"), midpoint).otherwise(col("previous"))
    return (
        cumulative.filter(imbalance != 0)
        .groupBy("node")
        .agg(F.min(struct(-gain, "place", threshold, *left)))
    )


@job
def fraud_rule_tree(
    spark: SparkSession, location: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Learn interpretable alert rules by fitting a shallow, exact-split decision tree to all complete transactions."""
    matrix = build_warehouse_matrix(Store(spark, location))
    return fit_rule_tree(
        materialize(matrix.complete().select(*matrix.features, "label")),
        matrix.features,
        max_depth,
    )
