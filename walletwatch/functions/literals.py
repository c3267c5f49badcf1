"""Constant arrays and small DataFrames, each passed to the JVM as a single literal."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def array_from_json(elements: Iterable[str], element_type: str) -> Column:
    """Build an array literal from JSON-encoded elements. Constant folding parses the JSON only once."""
    return from_json(lit(f"[{','.join(elements)}]"), f"array<{element_type}>")


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal without a JVM call per element, so it stays fast for thousands of values."""
    return array_from_json(map(json.dumps, values), element_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike `createDataFrame`, this needs no Python workers."""
    fields = ", ".join(f"`{name}`: {data_type}" for name, data_type in schema.items())
    records = array_literal(
        (dict(zip(schema, row, strict=True)) for row in rows), f"struct<{fields}>"
    )
    return spark.range(1, numPartitions=1).select(inline(records))
