"""URL filtering with explicit rules, falling back to logistic regression on hashed character n-grams.

Parsing, rule matching and scoring use built-in column expressions, so a table is classified in a single scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from walletwatch.functions.literals import array_literal
from walletwatch.llm.corpus import ascii_lower, text_or_empty
from walletwatch.session import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 2**16
MAX_EXAMPLES = 5_000


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket and an intercept."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = array_literal(self.weights, "double")
        num_buckets = lit(len(self.weights))
        # For integers, `hash` matches the function HashingTF used to assign buckets during training.
        margin = aggregate(
            _ngram_hashes(host, path),
            lit(self.intercept),
            lambda acc, ngram: acc + get(weights, pmod(F.hash(ngram), num_buckets)),
        )
        return 1 / (1 + exp(-margin))


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_features: int = NUM_FEATURES,
    reg_param: float = 1e-4,
) -> UrlModel:
    """Train the classifier on a DataFrame with `url` and `verdict` columns.

    Weights are constrained to be non-negative, so padding a URL with benign words cannot lower its block probability.

    At most `max_examples` distinct rows are used, sampled by hash. Rows with a null URL, or with a verdict
    other than allow or block, are ignored. With no block examples the model allows everything, and
    with only block examples it blocks everything.
    """
    valid_df = labelled_df.filter(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    ).select("url", "verdict")
    sample_df = (
        valid_df.distinct()
        .orderBy(xxhash64("url"), "url", "verdict")
        .limit(max_examples)
    )
    label = (col("verdict") == BLOCK).cast("double").alias("label")
    train_df, class_counts = materialize_with_metrics(
        sample_df.select(
            _ngram_hashes(*_extract_host_and_path()).alias("ngrams"), label
        ),
        blocked=count_if(col("label") == 1),
        allowed=count_if(col("label") == 0),
    )
    if not (class_counts["blocked"] and class_counts["allowed"]):
        return UrlModel(
            [0.0], float("inf") if class_counts["blocked"] else float("-inf")
        )
    features_df = HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=num_features
    ).transform(train_df)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=50, tol=1e-4
    )
    model = estimator.setLowerBoundsOnCoefficients(
        Matrices.dense(1, num_features, [0.0] * num_features)
    ).fit(features_df)
    return UrlModel(model.coefficients.toArray().round(6).tolist(), model.intercept)


def apply_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the longest matching `rule` and its `verdict` (null if none).

    The host extends from the first `://` to `/`, `?`, `#` or the end, with ASCII letters lowercased. The
    path extends from there to `?`, `#` or the end. Both are empty if the URL is null or has no `://`.
    Among rules of equal length, the first listed takes precedence.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    host, path = _extract_host_and_path()
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_conditions = [
        (rule.fits(col("host"), col("path")), rule) for rule in sorted_rules
    ]
    null_string = lit(None).cast("string")
    return pages_df.withColumns({"host": host, "path": path}).withColumns(
        {
            "rule": coalesce(
                *(when(is_match, rule.name) for is_match, rule in rule_conditions),
                null_string,
            ),
            "verdict": coalesce(
                *(when(is_match, rule.verdict) for is_match, rule in rule_conditions),
                null_string,
            ),
        }
    )


def filter_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add the `apply_rules` columns and `block_probability`. URLs that match no rule are blocked if it exceeds 0.5.

    Each row, including duplicates, is classified independently using only `url`. Input columns with the
    same names as the added ones are overwritten.
    """
    rule_results_df = apply_rules(pages_df, rules)
    scored_df = rule_results_df.withColumn(
        "block_probability", model.block_probability(col("host"), col("path"))
    )
    predicted_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", coalesce("verdict", predicted_verdict))


def _extract_host_and_path() -> tuple[Column, Column]:
    url = text_or_empty("url")
    return ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)), regexp_extract(
        url, HOST_AND_PATH_PATTERN, 2
    )


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Return the distinct n-gram hashes of the host and path, with boundary markers and salted by part name."""

    def hash_part_ngrams(part_name: str, part: Column) -> Column:
        padded = concat(lit("^"), part, lit("$"))
        ngrams = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))"), 1)
            for size in NGRAM_SIZES
        )
        return transform(concat(*ngrams), lambda ngram: F.hash(lit(part_name), ngram))

    return array_union(hash_part_ngrams("host", host), hash_part_ngrams("path", path))
