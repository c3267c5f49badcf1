"""Corpus preprocessing pipeline: quality filtering, near-duplicate and substring removal, source mixing, tokenization.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Its result is materialized
as Parquet in the cluster's shared directory, so losing an executor never forces a completed stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from walletwatch.llm.corpus import read_corpus_table
from walletwatch.llm.jaccard_join import drop_near_duplicates
from walletwatch.llm.mixing import mix_sources
from walletwatch.llm.quality import filter_by_quality
from walletwatch.llm.queries import MIX_CONFIG, with_piece_digests
from walletwatch.llm.substring_dedup import remove_repeated_passages
from walletwatch.llm.tasks import materialize_and_free_shuffles


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any text quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    After this stage `doc_id` is unique and non-null: null IDs are dropped and repeated IDs are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occur earlier, update `n_chars`, and drop documents whose words are all removed."""
    # Nest the other columns in a struct to avoid name collisions with the operator's own columns.
    passthrough = struct("*").withField("text", lit("")).alias("others")
    cleaned_df = remove_repeated_passages(docs.select("doc_id", "text", passthrough))
    has_removals = col("n_removed") > 0
    retained_df = cleaned_df.filter(~has_removals | (col("n_removed") < col("n_words")))
    n_chars = when(has_removals, length("text")).otherwise(col("others.n_chars"))
    record = col("others").withField("text", col("text")).withField("n_chars", n_chars)
    return retained_df.select(record.alias("record")).select("record.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the word count with source weights 3, 1, 2, ...; each document appears 0 to 2 times."""
    return mix_sources(docs, **MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token IDs to each row, along with digests of the IDs and of the decoded text."""
    return with_piece_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_by_weight),
    ("sentence_piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffles(stage(spark, docs, sf_dir))
    return docs
