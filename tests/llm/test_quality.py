from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    documents,
    generate_prose,
    load_texts_with_edge_cases,
    split_into_words,
    write_documents,
)
from tests.support.compare import index_by_key, get_physical_plan
from walletwatch.llm.quality import Rule, evaluate_quality, filter_by_quality
from walletwatch.llm.queries import quality_verdicts
from walletwatch.sql_text import read_job_sql

VALID_TEXT = generate_prose(0, 100)
SINGLE_VIOLATION_TEXTS = {
    "length": generate_prose(0, 49),
    "repeated_words": f"{VALID_TEXT} {' '.join(split_into_words(VALID_TEXT)[:40])}",
    "word_length": VALID_TEXT.replace("x", "x" * 20),
    "symbols": VALID_TEXT.replace("x", "#"),
    "stop_words": VALID_TEXT.replace("the", "zhe")
    .replace("of", "ov")
    .replace("and", "ant"),
    "line_length": VALID_TEXT.replace(" ", "\n"),
    "repeated_lines": "\nHome\nShop\n".join(["", *VALID_TEXT.split("\n"), ""]),
    "bullet_lines": "- " + VALID_TEXT.replace("\n", "\n • "),
    "ellipsis_lines": VALID_TEXT.replace("\n", "... \n"),
}


def test_each_rule_detects_its_violation(spark):
    texts = {
        **SINGLE_VIOLATION_TEXTS,
        "none": VALID_TEXT,
        "just long enough": generate_prose(0, 50),
    }
    rows = sorted(
        evaluate_quality(documents(spark, enumerate(texts.values()))).collect()
    )
    expected = [([name], False) for name in SINGLE_VIOLATION_TEXTS] + [([], True)] * 2
    assert [(row.broken_rules, row.kept) for row in rows] == expected


@pytest.mark.parametrize("is_empty", [False, True])
def test_quality_verdicts_match_reference_sql(spark, small_dir, tmp_path, is_empty):
    injected_texts = [
        *SINGLE_VIOLATION_TEXTS.values(),
        "a a a",
        "a a a a",
        "a b c a b c",
        "x\n \n \nx\nx \n",
    ]
    texts = load_texts_with_edge_cases(small_dir) | dict(enumerate(injected_texts, -99))
    data_dir = write_documents(tmp_path, {} if is_empty else texts)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(read_job_sql(quality_verdicts)).fetchall()
    assert sorted(map(tuple, quality_verdicts(spark, data_dir).collect())) == sorted(
        expected
    )


def test_quality_verdicts_match_labels(spark, medium_dir):
    verdicts = index_by_key(quality_verdicts(spark, medium_dir), "doc_id")
    for label in pq.read_table(Path(medium_dir) / "labels.parquet").to_pylist():
        verdict = verdicts[label["doc_id"]]
        assert verdict["kept"] == (label["quality"] == 1 and not verdict["base_failed"])


def test_filter_computes_metrics_once_and_preserves_rows(spark, small_dir):
    corpus_df = documents(
        spark, [(1, VALID_TEXT), (1, VALID_TEXT), (None, VALID_TEXT), (2, None)]
    )
    filtered_df = filter_by_quality(corpus_df)
    assert (
        filtered_df.columns == corpus_df.columns
        and [(row.text, row.Kept) for row in filtered_df.collect()]
        == [(VALID_TEXT, "extra")] * 3
    )
    plan = get_physical_plan(
        filter_by_quality(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert plan.count("sort_array") == 1 and not [
        node for node in ("Exchange", "Python", "Arrow") if node in plan
    ]


def test_custom_rules_override_defaults(spark):
    corpus_df = documents(spark, {1: "one", 2: "one two three"})
    assert [
        row.doc_id
        for row in filter_by_quality(
            corpus_df, [Rule("short", "n_words", highest=2)]
        ).collect()
    ] == [1]
    with pytest.raises(ValueError, match="n_pages"):
        evaluate_quality(corpus_df, [Rule("pages", "n_pages", lowest=1)])
