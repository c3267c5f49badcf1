"""Queries that run each corpus operator on a full table in a directory and return auditable result columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from walletwatch.llm import (
    language_model,
    mixing,
    quality,
    sentence_pieces,
    sharding,
    token_files,
    url_filter,
)
from walletwatch.llm.corpus import WORD_PATTERN, read_corpus_table, text_or_empty
from walletwatch.llm.embedding_dedup import group_similar_embeddings
from walletwatch.llm.jaccard_join import group_by_jaccard
from walletwatch.llm.substring_dedup import remove_repeated_passages
from walletwatch.llm.tasks import get_tokenizer_path
from walletwatch.llm.url_filter import ALLOW, BLOCK, UrlRule
from walletwatch.session import intermediate_location

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 24
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
MIX_CONFIG = {"weights": (3, 1, 2), "budget_share": 1.5, "max_repeats": 2}


def language_model_scores(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Train a trigram model with one seventh of the documents held out, then score all documents."""
    documents = read_corpus_table(spark, location, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = language_model.train_language_model(documents.filter(~is_held_out), output)
    return language_model.score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def token_file_round_trip(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to range-coded files, read them back, and return offsets and checksums."""
    output = output or intermediate_location(spark)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_corpus_table(spark, location, "documents"), output, tokenizer_path, END_ID
    )
    stored = token_files.read_token_files(spark, output)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def with_piece_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text; return doc_id, n_tokens, digests of the ids and decoded text, and the ids."""
    return sentence_pieces.encode_and_decode(
        documents, get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def sentence_piece_round_trip(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through SentencePiece and return digests of the ids and the decoded text."""
    return with_piece_digests(
        read_corpus_table(spark, location, "documents"), tokenizer_dir
    ).drop("ids")


def balanced_shards(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 24 shards of nearly equal byte size, and return each document's shard and position."""
    output = output or intermediate_location(spark)
    sharding.write_shards(
        read_corpus_table(spark, location, "documents"), output, SHARDS
    )
    return sharding.read_shards(spark, output).select(
        "doc_id",
        sharding.record_bytes().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def classify_pages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Classify each page by the longest matching rule, falling back to a classifier trained on `labelled`."""
    classified = url_filter.filter_urls(
        pages, URL_RULES, url_filter.train_url_model(labelled)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def url_verdicts(spark: SparkSession, location: str, labelled: str) -> DataFrame:
    """Allow or block every page by its URL, training on the Parquet table of `url` and `verdict` at `labelled`."""
    return classify_pages(
        read_corpus_table(spark, location, "pages"), spark.read.parquet(labelled)
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return group_by_jaccard(
        read_corpus_table(spark, location, "documents"), shingle_words=4, threshold=0.85
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the size of the corpus."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, location, "documents"), **MIX_CONFIG
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """Remove 20-word spans that duplicate an earlier one; return removal counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, location, "documents").select("doc_id", "text")
    )
    remaining_words = array_join(
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0), " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Compute quality metrics for every document and evaluate them against the prose rules."""
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, location, "documents")
    )
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in quality.BASE_RULES])
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_columns, base_failed.alias("base_failed"), "kept"
    )


def embedding_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group the embeddings with a cosine similarity of 0.9 or more, and keep the first of each group."""
    return group_similar_embeddings(
        read_corpus_table(spark, location, "embeddings"), threshold=0.9
    )
