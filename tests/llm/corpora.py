"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "two words",
    "  leading and trailing  ",
    "tab\tvertical\x0btab\x0cfeed\rreturn\r\nline\n\n\nend",
    "no\xa0break\u2003em \x85 next\x1fline \u3000 wide\xa0  x",
    "École ÉCOLE école İstanbul straße à é",
    "漢字 かな 🙂🙂 𝔘nicode \u0301 \ufffd \x00 nul\x00",
    "it's we'll 'quoted' don't 'S 12345 3.14",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|>b ▁ a▁ b ▁▁c",
    "x" + " " * 45 + "y" + " " * 17,
    "a" * 3000,
    "la " * 300,
]
# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "size",
    "Kept",
    "record",
    "copies",
    "shard",
    "spans",
    "n_words",
    "ids",
    "rule",
    "word",
    "a.b",
)


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def generate_prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate multiline, prose-like text by interleaving stop words with synthetic words."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and"]
    words = [
        rng.choice(stop_words) if i % 4 == 0 else f"w{rng.randrange(vocabulary)}x"
        for i in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 17]) for start in range(0, n_words, 17)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    words = split_into_words(text)
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}n{i}"
    return " ".join(words)


def make_documents_table(
    rows: Iterable[Sequence] | Mapping[int, str | None],
) -> pa.Table:
    """Build an Arrow table of documents from an ID-to-text mapping or (doc_id, text[, source]) rows."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": (*source, "web")[0],
            "n_chars": len(text or ""),
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[Sequence] | Mapping[int, str | None]
) -> DataFrame:
    """Build a three-partition DataFrame from `make_documents_table`, with `CONFLICTING_COLUMNS` appended."""
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def write_documents(
    data_dir: Path, rows: Iterable[Sequence] | Mapping[int, str | None]
) -> str:
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def load_texts_with_edge_cases(data_dir: str) -> dict[int, str | None]:
    return read_texts(data_dir) | dict(
        enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 120_000)], 10**12)
    )


def compute_expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    degrees = dict.fromkeys(components, 0)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: (degrees[node], min(components[node])) for node in components}
