"""CSV export and ingestion tests. All input lines, including the malformed ones, are synthetic."""

import csv
import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows, collect_dicts, index_by_key
from tests.support.tables import read_rows, write_tables
from walletwatch.loading.feed import EXPORT, export_feed_csv, read_feed
from walletwatch.loading.ingest import (
    KEYED_LEDGER,
    REJECTED_FEED_LINES,
    ingest_feed_csv,
    ingest_ledger_csv,
)
from walletwatch.sources.csv_files import read_csv, read_lines
from walletwatch.sources.schemas import COLUMNS, FEED, LEDGER
from walletwatch.sources.store import Store

EDGE_CASE_TEXTS = [
    *("007", "none", "null", "#x", "a\0b", "\ufeff"),
    *(" both ", " ", "é\t"),
    *('a,"b"', '"', '""', "\\", '\\"'),
    *("a\nb", "a\r\nb", "\r"),
]


def make_line_rows(file_name: str, *lines: str, first: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, first)
    ]


def require(condition: bool, value):
    if not condition:
        raise ValueError(value)
    return value


def integer(text: str, bits: int) -> int:
    return require(
        re.fullmatch(r"[+-]?\d+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1),
        int(text),
    )


def cents(text: str) -> Decimal:
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return require(abs(value) < 10**16, value)


def moment(text: str) -> datetime:
    return require(
        re.fullmatch(r"[\d-]{10} [\d:]{8}(\.\d+)?", text), datetime.fromisoformat(text)
    )


def number(text: str) -> float | None:
    return None if text == "NaN" else require(math.isfinite(float(text)), float(text))


# Maps each column to its (reject reason, parser) pair, in validation order.
FEED_PARSERS = {
    **dict.fromkeys(COLUMNS[FEED], (None, str)),
    "transaction_index": ("transaction_index", lambda text: integer(text, 64)),
    "amount": ("amount", cents),
    "timestamp": ("timestamp", moment),
    "is_fraud": ("is_fraud", lambda text: bool(["false", "true"].index(text.lower()))),
}
LEDGER_PARSERS = {
    "step": ("step", lambda text: integer(text, 32)),
    "type": (None, str),
    **{
        name: ("number", number)
        for name, data_type in COLUMNS[LEDGER].items()
        if data_type == "double"
    },
    "isfraud": ("isfraud", ["0", "1"].index),
}


def parse_expected_record(header: list[str], fields: list[str], parsers: dict) -> dict:
    if len(fields) != len(header):
        return {"reject_reason": "field_count"}
    raw_values = dict(zip(header, fields))
    record = {"reject_reason": None}
    for name, (reason, parse) in parsers.items():
        try:
            record[name] = (
                parse(raw_values.get(name, ""))
                if raw_values.get(name) or name == "transaction_index"
                else None
            )
        except (ValueError, ArithmeticError):
            return {"reject_reason": reason}
    return record


def parse_expected_rows(
    lines: list[dict], parsers: dict, normalise_header=str
) -> list[dict]:
    records = {
        (row["file_name"], row["line_no"]): next(csv.reader([row["line"]]))
        for row in lines
    }
    return [
        {"file_name": file_name, "line_no": line_no, **dict.fromkeys(parsers)}
        | parse_expected_record(
            list(map(normalise_header, records.get((file_name, 1), []))),
            fields,
            parsers,
        )
        for (file_name, line_no), fields in sorted(records.items())
        if line_no != 1 and fields
    ]


def test_feed_ingest_matches_reference_parser(spark, medium_dir, tmp_path, output):
    lines = read_rows(medium_dir, "feed_lines") + make_line_rows(
        "headless.csv", "1,2", first=2
    )
    lines += make_line_rows(
        "odd.csv",
        'is_fraud,"amount",extra,transaction_index,sender_phone,Network',
        'tRuE,1.005,x,7,"00,""1""",ignored',
        "",
        ",,,8,,",
        "maybe,oops,,,,",
        "maybe,1e30,,9,,",
        "maybe,1,,9,,",
        "True,1,,9,,,",
        " ",
    )
    expected = parse_expected_rows(lines, FEED_PARSERS)
    assert len({row["reject_reason"] for row in expected}) == 6
    assert_same_rows(
        ingest_feed_csv(spark, write_tables(tmp_path, feed_lines=lines), output),
        expected,
    )

    store = Store(spark, output)
    raw_lines = {(row["file_name"], row["line_no"]): row["line"] for row in lines}
    quarantined = store.read(REJECTED_FEED_LINES).collect()
    assert all(
        row.line == raw_lines[row[:2]] and row.reject_reason for row in quarantined
    )
    assert store.read(FEED).dtypes == list(COLUMNS[FEED].items())
    assert store.read(FEED).count() == len(expected) - len(quarantined)


def test_ledger_ingest_matches_reference_parser(
    spark, medium_dir, tmp_path, output, as_if_large
):
    lines = read_rows(medium_dir, "ledger_lines")
    lines += make_line_rows(
        "Z.csv",
        "ISFRAUD,Amount,step,type",
        "1,NaN,-3, x ",
        "2,1,1,",
        "0,Infinity,1,",
        "0,1,3000000000,",
    )
    expected = [
        {**row, "ledger_id": None}
        for row in parse_expected_rows(lines, LEDGER_PARSERS, str.lower)
    ]
    for ledger_id, row in enumerate(
        (row for row in expected if not row["reject_reason"]), 1
    ):
        row["ledger_id"] = ledger_id
    assert len({row["reject_reason"] for row in expected}) == 5
    assert_same_rows(
        ingest_ledger_csv(spark, write_tables(tmp_path, ledger_lines=lines), output),
        expected,
    )
    assert index_by_key(
        Store(spark, output).read(KEYED_LEDGER), "ledger_id"
    ).keys() == set(range(1, ledger_id + 1))


def test_ingest_of_empty_input_publishes_empty_tables(spark, empty_dir):
    assert (
        ingest_feed_csv(spark, empty_dir).collect()
        == ingest_ledger_csv(spark, empty_dir).collect()
        == []
    )


def test_ingests_files_with_bom_and_crlf_line_endings(spark, empty_dir, tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_bytes("\ufefftransaction_index,network\r\n5,Alpha\r\n".encode())
    (row,) = ingest_feed_csv(spark, empty_dir, csv_files=str(path)).collect()
    assert (row.line_no, row.reject_reason, row.transaction_index, row.network) == (
        2,
        None,
        5,
        "Alpha",
    )


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    for file_name in "ab":
        (tmp_path / file_name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 3_001))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row.line_no == int(row.line) for row in lines_df.collect()] == [
        True
    ] * 6_000


def test_export_round_trips_and_rerun_replaces_previous_export(
    spark, awkward, small_dir, tmp_path, output
):
    null_row = dict.fromkeys(COLUMNS[FEED])
    feed = awkward[FEED] + [
        {
            **null_row,
            "transaction_index": -index,
            "network": text,
            "reference_number": text,
        }
        for index, text in enumerate([*EDGE_CASE_TEXTS, "x" * 70_000], 1)
    ]
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in feed
    ]
    export_feed_csv(spark, small_dir, output)
    assert_same_rows(
        export_feed_csv(
            spark, write_tables(tmp_path, files=2, transactions_raw=feed), output
        ),
        expected,
    )

    store = Store(spark, output)
    export_dir = Path(store.attachments[EXPORT].removeprefix("file:"))
    assert (
        read_feed(spark, small_dir, output).rows.count() == len(feed)
        and len(store.unused_folders()) == 1
    )
    assert {
        path.read_text().partition("\n")[0] for path in export_dir.glob("*.csv")
    } == {",".join(COLUMNS[FEED])}
    assert_same_rows(read_feed(spark, small_dir, str(export_dir), "csv").rows, expected)


def test_exports_empty_feed(spark, empty_dir):
    assert export_feed_csv(spark, empty_dir).collect() == []


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text(
        "isFraud,other,oldbalanceOrg,step\n1,x,1.25E5,3\n"
    )
    expected = {
        **dict.fromkeys(COLUMNS[LEDGER]),
        "isfraud": 1,
        "oldbalanceorg": 125_000.0,
        "step": 3,
    }
    assert collect_dicts(read_csv(spark, str(tmp_path), LEDGER)) == [expected]


@pytest.mark.parametrize(
    "second_file", ["isfraud,step\n1,3\n", "step,isfraud\nthree,1\n"]
)
def test_read_csv_fails_on_header_or_type_mismatch(spark, tmp_path, second_file):
    (tmp_path / "a.csv").write_text("step,isfraud\n3,1\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), LEDGER).collect()


def test_only_files_with_multiline_values_are_read_unsplit(spark, tmp_path):
    header = "transaction_index,reference_number\n"
    (tmp_path / "broken line.csv").write_text(f'{header}0,"two\nlines"\n')
    (tmp_path / "plain.csv").write_text(
        header + "".join(f"{index},one line\n" for index in range(1, 400))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = (
            read_csv(spark, str(tmp_path), FEED)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row.reference_number for row in sorted(rows)] == ["two\nlines"] + [
        "one line"
    ] * 399
    assert len({row.task for row in rows if row.transaction_index}) > 1
