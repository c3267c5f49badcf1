from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_prose,
    split_into_words,
    write_documents,
)
from walletwatch.llm.queries import PIECE_MODEL
from walletwatch.llm.tasks import get_tokenizer_path


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = {
        doc_id: generate_prose(doc_id, 150 + doc_id) for doc_id in range(30)
    } | {30: generate_prose(30, 60_000)}
    passage = " ".join(split_into_words(clean_texts[2])[:60])
    unique_text = generate_prose(50, 100)
    duplicate_texts = {
        40: clean_texts[0],
        41: mutate_text(clean_texts[1], 1, 1),
        42: f"{passage}\nnew {unique_text}",
        43: passage,
    }
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3])
        for doc_id, text in (clean_texts | duplicate_texts).items()
    ]
    docs = documents(
        spark,
        [
            *rows,
            rows[5],
            (None, generate_prose(60, 100)),
            *enumerate(EDGE_CASE_TEXTS, 100),
        ],
    )

    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, encoded = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean_texts, *duplicate_texts, 5, None]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, 42, 43]
    assert {row.doc_id: row.text for row in trimmed} == clean_texts | {
        42: f"new {unique_text}"
    }
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    expected = sorted(
        (row.doc_id, tokenizer.encode(row.text, add_bos=True, add_eos=True))
        for row in mixed
    )
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected


def test_low_quality_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_documents(tmp_path, enumerate(EDGE_CASE_TEXTS))
        ).collect()
        == []
    )
