"""Exact-size samples, train/test splits and folds that do not depend on row order."""

import logging
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    shiftleft,
    shiftright,
    try_divide,
    when,
)

from walletwatch.functions.draws import DEFAULT_SEED, KeyedRandom
from walletwatch.operators.ranking import number_rows

logger = logging.getLogger(__name__)

TRAIN_FRACTION = Fraction(4, 5)


@dataclass(frozen=True)
class ClassSizes:
    """Row counts for label 0 (legitimate) and label 1 (fraud)."""

    legitimate: int
    fraud: int

    @classmethod
    def of(cls, rows: DataFrame) -> "ClassSizes":
        return cls(
            *rows.agg(count_if(col("label") == 0), count_if(col("label") == 1)).first()
        )

    def __add__(self, other: "ClassSizes") -> "ClassSizes":
        return ClassSizes(self.legitimate + other.legitimate, self.fraud + other.fraud)

    def __sub__(self, other: "ClassSizes") -> "ClassSizes":
        return ClassSizes(self.legitimate - other.legitimate, self.fraud - other.fraud)

    @property
    def total(self) -> int:
        return self.legitimate + self.fraud

    @property
    def smallest(self) -> int:
        return min(self.legitimate, self.fraud)

    def of_own_class(self) -> Column:
        """Return the size of each row's class."""
        return when(col("label") == 1, self.fraud).otherwise(self.legitimate)

    def balancing_weight(self) -> Column:
        """Return a row weight that averages 1 and gives every non-empty class the same total weight."""
        num_classes = 2 if self.smallest else 1
        return try_divide(lit(self.total / num_classes), self.of_own_class())


@dataclass(frozen=True)
class TrainTestSplit:
    """Rows marked 'train' or 'test' in the column `split`, with the class sizes of both sets."""

    rows: DataFrame
    train_sizes: ClassSizes
    test_sizes: ClassSizes

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == "test")


def exact_sample(
    rows: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `size` rows without replacement, or all rows if there are fewer. `key` must be unique.

    Spark plans this as a top-k: each task keeps its top `size` rows and nothing else is shuffled.
    """
    return rows.orderBy(KeyedRandom(key, seed).bits("sample"), key).limit(size)


def stratified_sample(
    rows: DataFrame, key: str, sizes: ClassSizes, limit: int, seed: int
) -> tuple[DataFrame, ClassSizes]:
    """Return a stratified sample of `limit` rows (or all rows if there are fewer) and its class sizes.

    Every non-empty class keeps at least one row. `key` must be unique.
    """
    if limit < 2:
        raise ValueError("a sample needs room for a row of each class")
    if sizes.total <= limit:
        return rows, sizes
    fraud_count = min(
        max(round(limit * sizes.fraud / sizes.total), min(1, sizes.fraud)),
        limit - min(1, sizes.legitimate),
    )

    def sample_class(label: int, size: int, sample_size: int) -> DataFrame:
        # Prefilter to rows with low random values. With this margin, the probability of keeping too few is below 1e-20.
        random_value = KeyedRandom(key, seed).uniform("bound")
        oversample_size = sample_size + 10 * math.sqrt(sample_size) + 100
        return (
            rows.filter(
                (col("label") == label) & (random_value * size < oversample_size)
            )
            .orderBy(random_value, key)
            .limit(sample_size)
        )

    sample = sample_class(0, sizes.legitimate, limit - fraud_count).union(
        sample_class(1, sizes.fraud, fraud_count)
    )
    return sample, ClassSizes(limit - fraud_count, fraud_count)


def stratified_train_test_split(
    rows: DataFrame,
    key: str,
    train_fraction: Fraction = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> TrainTestSplit:
    """Randomly split rows with a 0/1 `label` into train and test sets, preserving class proportions.

    The training size is rounded down, and its fraud count is rounded half up. Each class is ordered randomly
    based on `key`, which gives every row a unique index in `place`, and test rows are selected at even
    intervals. Duplicates that share a key are therefore also split proportionally.
    """
    shuffled_df = _shuffle_within_class(rows, key, seed, "split")
    sizes = ClassSizes.of(shuffled_df)
    train_total = math.floor(sizes.total * train_fraction)
    train_fraud = math.floor(
        Fraction(sizes.fraud * train_total, sizes.total or 1) + Fraction(1, 2)
    )
    train_sizes = ClassSizes(train_total - train_fraud, train_fraud)
    test_sizes = sizes - train_sizes
    logger.info(
        "%d training rows; %d test rows with %d fraud cases",
        train_total,
        test_sizes.total,
        test_sizes.fraud,
    )

    # Among any n consecutive indices p, exactly k satisfy (p * k) mod n < k.
    n = sizes.of_own_class()
    k = test_sizes.of_own_class()
    overflow_safe_type = (
        "bigint" if sizes.total * test_sizes.total < 2**63 else "decimal(18,0)"
    )
    is_test = col("place").cast(overflow_safe_type) * k % n < k
    return TrainTestSplit(
        shuffled_df.withColumn("split", when(is_test, "test").otherwise("train")),
        train_sizes,
        test_sizes,
    )


def with_folds(
    rows: DataFrame, key: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random `fold` from 1 to `num_folds`. Within a class, fold sizes differ by at most one."""
    shuffled_df = _shuffle_within_class(rows, key, seed, "fold")
    return shuffled_df.withColumn(
        "fold", (col("place") % num_folds + 1).cast("int")
    ).drop("place")


def _shuffle_within_class(
    rows: DataFrame, key: str, seed: int, purpose: str
) -> DataFrame:
    random_bits = KeyedRandom(key, seed).bits(purpose)
    # Spark fetches whole rows when the first sort key ties, so pack the label and the top random bits into that key.
    sort_prefix = shiftleft(col("label").cast("bigint"), 32) + shiftright(
        random_bits, 32
    )
    return number_rows(rows, [sort_prefix, random_bits, key], "place", first=0).rows
