"""Parse raw CSV lines into typed tables and quarantine malformed lines.

Column order can differ between files. Each header is mapped to the positions of the required columns,
and this small mapping is joined to the file's lines, so a single large file is still parsed in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    lit,
    lower,
    ltrim,
    nullif,
    when,
)

from walletwatch.functions.balances import LEDGER_NUMERIC_COLUMNS
from walletwatch.functions.csv_fields import parse, split_fields
from walletwatch.operators.joins import lookup_join
from walletwatch.operators.ranking import number_rows
from walletwatch.registry import job
from walletwatch.session import materialize
from walletwatch.sources.csv_files import read_lines
from walletwatch.sources.schemas import COLUMNS, FEED, FEED_LINES, LEDGER, LEDGER_LINES
from walletwatch.sources.store import Table, open_output, read_table

REJECTED_FEED_LINES = "rejected_feed_lines"
REJECTED_LEDGER_LINES = "rejected_ledger_lines"
# Backed by the same files as the ingested ledger table, but exposes the key and lineage columns.
KEYED_LEDGER = "keyed_ledger"
LINE_KEY = ("file_name", "line_no")
QUARANTINE_COLUMNS = (*LINE_KEY, "reject_reason", "line")
BYTE_ORDER_MARK = "\ufeff"
LEDGER_FIELDS = {
    name: COLUMNS[LEDGER][name]
    for name in ("step", "type", *LEDGER_NUMERIC_COLUMNS, "isfraud")
}


def parse_feed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into typed feed columns plus a reject_reason, which is null for valid lines."""
    parsed_df = _parse_by_header(lines_df, COLUMNS[FEED], ignore_case=False)
    reject_rules = [("transaction_index", col("transaction_index").isNull())]
    reject_rules += [
        (name, _is_unparseable(name)) for name in ("amount", "timestamp", "is_fraud")
    ]
    return _with_reject_reason(parsed_df, reject_rules, COLUMNS[FEED])


def parse_ledger_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into the ledger's model inputs plus a reject_reason, which is null for valid lines."""
    parsed_df = _parse_by_header(lines_df, LEDGER_FIELDS, ignore_case=True)
    reject_rules = [
        ("step", _is_unparseable("step")),
        *(
            ("number", _is_unparseable(name) & (_text(name) != "NaN"))
            for name in LEDGER_NUMERIC_COLUMNS
        ),
        ("isfraud", ~_text("isfraud").isin("0", "1")),
    ]
    return _with_reject_reason(parsed_df, reject_rules, LEDGER_FIELDS)


def _parse_by_header(
    lines_df: DataFrame, schema: Mapping[str, str], ignore_case: bool
) -> DataFrame:
    """Parse non-empty data lines using their file's header, adding each schema column's raw text and typed value."""
    header = ltrim("line", lit(BYTE_ORDER_MARK))
    header_names = split_fields(lower(header) if ignore_case else header)
    non_empty_df = lines_df.filter(col("line") != "")
    is_header = col("line_no") == 1
    positions_df = materialize(
        non_empty_df.filter(is_header)
        .select("file_name", header_names.alias("names"))
        .select(
            "file_name",
            array_size("names").alias("header_fields"),
            *(
                (array_position("names", name) - 1).cast("int").alias(f"{name}_at")
                for name in schema
            ),
        )
    )
    return (
        lookup_join(
            non_empty_df.filter(~is_header),
            positions_df,
            "file_name",
            "left",
            spread_by="line_no",
        )
        .withColumn("fields", split_fields(col("line")))
        .withColumns(
            {
                f"{name}_text": nullif(get("fields", f"{name}_at"), lit(""))
                for name in schema
            }
        )
        .withColumns(
            {name: parse(_text(name), data_type) for name, data_type in schema.items()}
        )
    )


def _text(name: str) -> Column:
    return col(f"{name}_text")


def _is_unparseable(name: str) -> Column:
    return _text(name).isNotNull() & col(name).isNull()


def _with_reject_reason(
    df: DataFrame, rules: Sequence[tuple[str, Column]], schema: Mapping[str, str]
) -> DataFrame:
    """Set reject_reason to each line's first failed check. The raw text is kept only for rejected lines."""
    reason = when(~array_size("fields").eqNullSafe(col("header_fields")), "field_count")
    for name, is_invalid in rules:
        reason = reason.when(is_invalid, name)
    rejected_line = when(~_is_accepted(), col("line")).alias("line")
    return df.withColumn("reject_reason", reason).select(
        *LINE_KEY, "reject_reason", rejected_line, *schema
    )


def _is_accepted() -> Column:
    return col("reject_reason").isNull()


def _read_all_lines(spark: SparkSession, accepted: Table, rejected: Table) -> DataFrame:
    return (
        rejected.read(spark)
        .drop("line")
        .unionByName(accepted.read(spark), allowMissingColumns=True)
    )


@job
def ingest_feed_csv(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Ingest feed CSV into the typed feed table and quarantine malformed lines.

    Reads from the `csv_files` path if given, otherwise from the table of raw feed lines.
    """
    lines_df = (
        read_lines(spark, csv_files)
        if csv_files
        else read_table(spark, location, FEED_LINES)
    )
    store = open_output(spark, output)
    tables = store.write_routed(
        parse_feed_lines(lines_df),
        when(_is_accepted(), FEED).otherwise(REJECTED_FEED_LINES),
        {FEED: [*LINE_KEY, *COLUMNS[FEED]], REJECTED_FEED_LINES: QUARANTINE_COLUMNS},
    )
    store.commit(replace=tables)
    return _read_all_lines(spark, tables[FEED], tables[REJECTED_FEED_LINES])


@job
def ingest_ledger_csv(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Ingest ledger CSVs with varying layouts into one typed table, assigning keys in file and line order.

    Reads from the `csv_files` path if given, otherwise from the table of raw ledger lines.
    """
    lines_df = (
        read_lines(spark, csv_files)
        if csv_files
        else read_table(spark, location, LEDGER_LINES)
    )
    store = open_output(spark, output)
    parsed_df = materialize(parse_ledger_lines(lines_df))
    keyed_df = number_rows(parsed_df.filter(_is_accepted()), LINE_KEY, "ledger_id").rows
    tables = store.write_all(
        {
            LEDGER: keyed_df.select(*LINE_KEY, "ledger_id", *LEDGER_FIELDS),
            REJECTED_LEDGER_LINES: parsed_df.filter(~_is_accepted()).select(
                *QUARANTINE_COLUMNS
            ),
        }
    )
    store.commit(replace={**tables, KEYED_LEDGER: tables[LEDGER]})
    return _read_all_lines(spark, tables[LEDGER], tables[REJECTED_LEDGER_LINES])
