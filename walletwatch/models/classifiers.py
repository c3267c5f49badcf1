"""Class-weighted logistic regression and random forest fraud classifiers, trained with MLlib."""

import math
import operator
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    posexplode,
    when,
    zeroifnull,
)

from walletwatch.functions.literals import create_literal_df
from walletwatch.models.tree_walk import fraud_votes
from walletwatch.operators.sampling import ClassSizes, stratified_sample
from walletwatch.session import cached, intermediate_location, map_concurrently
from walletwatch.sources import files

DECISION_THRESHOLD = 0.5
MAX_ITERATIONS = 1_000
INTERCEPT = "intercept"

NUM_SUBFORESTS = 5
# Each forest training task shuffles statistics for all active nodes, so partitions should be large.
MIN_TASKS = 2
ROWS_PER_TASK = 500_000
# Each subforest caches its own copy of the training data, about 250 MB per task. This many tasks saturate a core.
TASKS_PER_CORE = 2
# Interval, in tree levels, at which MLlib checkpoints its node ID cache (each row's node in each tree).
LEVELS_PER_CHECKPOINT = 10


class MissingClassError(ValueError):
    """Raised when the training data does not contain both fraud and legitimate examples."""


def require_both_classes(sizes: ClassSizes) -> None:
    """Raise MissingClassError if either class has no training rows."""
    if not sizes.smallest:
        raise MissingClassError(
            f"training needs both classes, but has {sizes.fraud} fraud and {sizes.legitimate} legitimate rows"
        )


def predicted_fraud(probability_col: str = "probability") -> Column:
    """Return 1 if the probability exceeds the decision threshold, 0 if not, or null if it is null."""
    return (col(probability_col) > DECISION_THRESHOLD).cast("int")


def _feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def _weighted_examples(
    df: DataFrame, features: Sequence[str], sizes: ClassSizes
) -> DataFrame:
    # Binary label metadata saves MLlib a scan and ensures a fraud probability even when one class is absent.
    label = (
        col("label")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "binary"}})
    )
    return df.select(
        _feature_vector(features), label, sizes.balancing_weight().alias("weight")
    )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression with coefficients on the original feature scale, scored as a column expression."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], sizes: ClassSizes, c: float = 1.0
    ) -> "LogisticModel":
        """Minimise `c` times the class-balanced log loss plus half the squared L2 norm of the coefficients."""
        require_both_classes(sizes)
        # MLlib normalises the loss by the total weight, which equals the row count.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / (c * sizes.total),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(_weighted_examples(df, features, sizes))
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> "LogisticModel":
        """Build a model from a DataFrame produced by `to_table`."""
        coefficients = dict(sorted(terms_df.select("term", "coefficient").collect()))
        return cls(coefficients.pop(INTERCEPT), coefficients)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `term` with its `coefficient`."""
        terms = {INTERCEPT: self.intercept, **self.coefficients}
        return create_literal_df(
            spark, terms.items(), {"term": "string", "coefficient": "double"}
        )

    def unweighted(self, train_sizes: ClassSizes) -> "LogisticModel":
        """Return a model with its intercept corrected for class weighting, so probabilities reflect the base rate."""
        return LogisticModel(
            self.intercept + math.log(train_sizes.fraud / train_sizes.legitimate),
            self.coefficients,
        )

    def log_odds(self) -> Column:
        """Return the log odds of fraud, or null if any feature is null."""
        return sum(
            (col(name) * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Return the fraud probability, or null if any feature is null."""
        return 1 / (1 + exp(-self.log_odds()))

    def objective(self, df: DataFrame, sizes: ClassSizes) -> float:
        """Evaluate the regularised loss that `fit` minimises, using these coefficients and `c` = 1."""
        negative_margin = col("against_label")
        loss = greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
        margins_df = df.withColumn(
            "against_label", self.log_odds() * (1 - 2 * col("label"))
        )
        l2_penalty = sum(weight**2 for weight in self.coefficients.values()) / 2
        return (
            margins_df.agg(F.sum(loss * sizes.balancing_weight())).first()[0]
            + l2_penalty
        )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, independent of dataset size. MLlib's maximum supported depth is 30.

    `split_points` is the number of quantile bins per feature. Fraud is concentrated in the long tail of
    the amount distribution, which MLlib's default of 32 would put in a single bin.

    The size of a fully grown tree scales with the training data, and the forest must fit in each scoring task.
    `max_fit_rows` caps the number of training rows using stratified sampling.
    """

    trees: int = 100
    max_depth: int = 30
    min_leaf_rows: int = 1
    split_points: int = 128
    max_fit_rows: int | None = None

    def estimators(self, feature_count: int, seed: int) -> list[RandomForestClassifier]:
        """Build one estimator per subforest, each with its share of the trees and its own seed."""
        rng = random.Random(seed)
        return [
            RandomForestClassifier(
                weightCol="weight",
                numTrees=len(range(subforest_index, self.trees, NUM_SUBFORESTS)),
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                maxBins=self.split_points,
                featureSubsetStrategy=str(math.isqrt(feature_count)),
                impurity="gini",
                seed=rng.getrandbits(31),
                # Avoids traversing each tree from the root for every row at every level.
                cacheNodeIds=True,
                # A checkpoint at the last level would never be read.
                checkpointInterval=(
                    LEVELS_PER_CHECKPOINT
                    if self.max_depth > LEVELS_PER_CHECKPOINT
                    else -1
                ),
            )
            for subforest_index in range(min(NUM_SUBFORESTS, self.trees))
        ]


@dataclass(frozen=True)
class Forest:
    """A fitted random forest, stored as several subforests (`groves`), and its feature names.

    MLlib serializes all of a model's trees in a single thread at every training level. Trees are independent,
    so training several smaller models concurrently gives an equivalent forest in a fraction of the time.
    Concurrency is capped at what saturates the cores, so each subforest's cached training data stays in memory.

    `folders` holds the subforests' paths, and is empty until the forest is saved.
    """

    groves: Sequence[RandomForestClassificationModel]
    features: Sequence[str]
    folders: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        sizes: ClassSizes,
        settings: ForestSettings,
        seed: int,
    ) -> "Forest":
        """Train class-balanced trees on bootstrap samples. `df` must have a unique `row_id`."""
        if not sizes.total:
            raise MissingClassError("there are no complete rows to train on")
        spark = df.sparkSession
        if settings.max_fit_rows:
            df, sizes = stratified_sample(
                df, "row_id", sizes, settings.max_fit_rows, seed
            )
        num_partitions = max(MIN_TASKS, math.ceil(sizes.total / ROWS_PER_TASK))
        # Bootstrap sampling depends on row order within each partition, so make it independent of the cluster.
        partitioned_df = df.repartition(num_partitions, "row_id").sortWithinPartitions(
            "row_id"
        )
        max_workers = math.ceil(
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism / num_partitions
        )
        with cached(_weighted_examples(partitioned_df, features, sizes)) as train_df:
            estimators = settings.estimators(len(features), seed)
            subforests = map_concurrently(
                spark,
                lambda estimator: estimator.fit(train_df),
                estimators,
                max_workers,
            )
        return cls(subforests, features)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Forest":
        """Load a forest written by `save`."""
        paths = [
            files.join(model_dir, name)
            for name in files.list_names(spark, model_dir, "grove-*")
        ]
        features = files.read_text(spark, files.join(model_dir, "features.txt")).split()
        return cls(
            map_concurrently(spark, RandomForestClassificationModel.load, paths),
            features,
            paths,
        )

    def save(self, spark: SparkSession, model_dir: str) -> "Forest":
        """Save the subforests in MLlib format under a new directory, and return the forest with `folders` set."""
        models_by_path = {
            files.join(model_dir, f"grove-{index:03d}"): model
            for index, model in enumerate(self.groves)
        }
        map_concurrently(
            spark, lambda path: models_by_path[path].save(path), models_by_path
        )
        files.create_text(
            spark, files.join(model_dir, "features.txt"), "\n".join(self.features)
        )
        return replace(self, folders=list(models_by_path))

    def stored(self, spark: SparkSession) -> "Forest":
        """Return the forest, saving it to a temporary path if unsaved. MLlib exposes nodes only via saved models."""
        return self if self.folders else self.save(spark, intermediate_location(spark))

    @property
    def tree_count(self) -> int:
        return sum(subforest.getNumTrees for subforest in self.groves)

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the fraud probability as `output_col` in one pass with no shuffle. It is null if any feature is null."""
        is_complete = reduce(operator.and_, map(isnotnull, self.features))
        spark = df.sparkSession
        votes = fraud_votes(
            spark, self.stored(spark).folders, list(map(zeroifnull, self.features))
        )
        return df.withColumn(output_col, when(is_complete, votes / self.tree_count))

    def leaves_reached(
        self, subforest: RandomForestClassificationModel, df: DataFrame
    ) -> DataFrame:
        """Return the predicted `leaf` index, numbered left to right, for each `row_id` and `tree` of a subforest."""
        leaves_df = subforest.transform(
            df.select("row_id", _feature_vector(self.features)),
            {subforest.leafCol: "leaves"},
        )
        return leaves_df.select(
            "row_id",
            posexplode(vector_to_array("leaves").cast("array<int>")).alias(
                "tree", "leaf"
            ),
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return normalised feature importances (mean decrease in impurity), ranked highest first in `position`."""
        weighted_sums = sum(
            subforest.featureImportances.toArray() * subforest.getNumTrees
            for subforest in self.groves
        )
        feature_importances = zip(
            self.features, (weighted_sums / (weighted_sums.sum() or 1)).tolist()
        )
        ranked = sorted(feature_importances, key=lambda item: (-item[1], item[0]))
        schema = {"feature": "string", "importance": "double", "position": "int"}
        return create_literal_df(
            spark, ((*item, rank) for rank, item in enumerate(ranked, 1)), schema
        )
