"""Shared helpers for corpus operators: word counting, text normalization and deduplication by key."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    min_by,
    octet_length,
    regexp_count,
    struct,
    to_json,
    transform,
    translate,
    xxhash64,
)

from walletwatch.session import materialize
from walletwatch.sources import files

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from `location`."""
    return spark.read.parquet(files.join(location, f"{table_name}.parquet"))


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if lambdas reference it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return documents_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def corpus_size(documents_df: DataFrame) -> tuple[int, int]:
    """Return the row count and total text size in bytes, which operators use to choose their partitioning."""
    row_count, total_bytes = documents_df.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    return row_count, total_bytes or 0


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null `key`, as input for operators that compare records.

    Rows with a null key cannot be referenced and are dropped. Among rows that share a key, the one
    with the smallest content hash is kept. In the expected case, where all keys are non-null and
    unique, only the key column is scanned.
    """
    bad_keys_df = (
        df.groupBy(key)
        .agg(count("*").alias("rows"))
        .filter(col(key).isNull() | (col("rows") > 1))
    )
    if bad_keys_df.isEmpty():
        return df
    records_df = df.filter(col(key).isNotNull()).select(struct("*").alias("record"))
    canonical_record = min_by("record", xxhash64(to_json("record"))).alias("chosen")
    return materialize(
        records_df.groupBy(col("record")[key]).agg(canonical_record).select("chosen.*")
    )
