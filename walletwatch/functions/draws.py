"""Deterministic, hash-based random values.

`rand(seed)` changes with partitioning and task retries. These values hash the seed, a salt and the
row key instead, so each row gets the same value on every run and different salts give independent values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

DEFAULT_SEED = 42
_DOUBLE_PRECISION_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random value generator keyed on the column `key`."""

    key: str
    seed: int = DEFAULT_SEED

    def bits(self, salt: str) -> Column:
        """Return a uniform 64-bit integer."""
        return xxhash64(lit(f"{self.seed}:{salt}"), self.key)

    def uniform(self, salt: str) -> Column:
        """Return a uniform double in [0, 1)."""
        return (
            shiftrightunsigned(self.bits(salt), 64 - _DOUBLE_PRECISION_BITS)
            / 2.0**_DOUBLE_PRECISION_BITS
        )

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a uniform integer in [0, `bound`)."""
        return pmod(self.bits(salt), lit(bound))

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform integer between `low` and `high`, inclusive."""
        return self.below(salt, high - low + 1) + low

    def pick(self, salt: str, values: Column | Sequence[Any]) -> Column:
        """Sample one element uniformly from a sequence or an array column."""
        choices = values if isinstance(values, Column) else lit(list(values))
        return get(choices, self.below(salt, array_size(choices)).cast("int"))

    def weighted(self, salt: str, weights: Mapping[Any, float]) -> Column:
        """Sample one key from `weights` with probability proportional to its weight."""
        if any(weight < 0 for weight in weights.values()) or not any(weights.values()):
            raise ValueError(
                "weights must not be negative, and at least one must be positive"
            )
        positive_weights = {
            value: weight for value, weight in weights.items() if weight
        }
        *thresholds, total_weight = accumulate(positive_weights.values())
        sample = self.uniform(salt) * total_weight
        index = sum(
            ((sample >= threshold).cast("int") for threshold in thresholds), lit(0)
        )
        return get(lit(list(positive_weights)), index)
