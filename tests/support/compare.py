"""Assertions on query results."""

import math
from collections.abc import Iterable, Mapping

import pytest
from pyspark.sql import DataFrame


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def index_by_key(rows: DataFrame | Iterable[Mapping], key: str) -> dict:
    """Index rows by `key`, asserting that it is unique."""
    records = collect_dicts(rows) if isinstance(rows, DataFrame) else list(rows)
    by_key = {row[key]: row for row in records}
    assert len(by_key) == len(records), f"{key} is not unique"
    return by_key


def _row_sort_key(row: Mapping) -> list[str]:
    values = sorted(
        (value for _, value in sorted(row.items())),
        key=lambda value: isinstance(value, float),
    )
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in values
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping],
    expected: Iterable[Mapping],
    rel: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats use relative tolerance `rel`."""
    actual_rows = sorted(
        collect_dicts(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == {
            name: (
                pytest.approx(value, rel=rel, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for name, value in expected_row.items()
        }


def assert_binomial(count: int, trials: int, probability: float) -> None:
    """Assert that `count` is within five standard deviations of the binomial mean."""
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
