"""Mix sources to target weights, meeting each source's budget with a subset sum of whole documents.

Each source is repeated in full as often as its target allows. For the remainder, its documents are counted by exact
length, a bounded knapsack decides how many of each length to sample, and a seeded ordering decides which.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    get,
    inline,
    least,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from walletwatch.functions.literals import array_literal
from walletwatch.llm.corpus import deduplicate_by_key, text_or_empty, word_count
from walletwatch.llm.tasks import prepare_workers
from walletwatch.operators.joins import lookup_join
from walletwatch.operators.ranking import number_rows
from walletwatch.operators.running import with_running_aggregates
from walletwatch.session import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

# The knapsack fills a budget of about this many of the longest documents; the rest is sampled proportionally.
KNAPSACK_DOCUMENTS = 2


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    The budget, `budget_share` times the total word count, is split across sources by weight. A source's `target` is
    capped at `max_repeats` times its `source_size`, and the excess is redistributed by weight. `weights` is either
    a mapping of source to weight (0 if absent) or a sequence cycled over the sources in code point order.

    Returns doc_id, source, size (in words), source_size, target and copies. The plan is deterministic
    for a given seed, regardless of input order and partitioning.

    Null is a separate source and sorts last. Null or blank text has size 0 and is only included in full passes
    over its source. Null and duplicate ids are handled by `deduplicate_by_key`. Other columns are ignored.
    """
    return _build_mix_plan(
        deduplicate_by_key(documents, "doc_id"),
        weights,
        budget_share,
        max_repeats,
        seed,
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each document, with its columns unchanged, as many times as `plan_mix` specifies."""
    documents = deduplicate_by_key(documents, "doc_id")
    selected = (
        _build_mix_plan(documents, weights, budget_share, max_repeats, seed)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    packed = documents.select("doc_id", struct("*").alias("record"))
    return packed.join(selected, "doc_id").select(
        inline(array_repeat("record", col("copies")))
    )


def _build_mix_plan(
    documents: DataFrame,
    weights: Weights,
    budget_share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_repeats < 1
    ):
        raise ValueError(
            "give weights and a budget that are not negative, and allow at least one repeat"
        )
    prepare_workers(documents.sparkSession)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("name")).alias("origin")
    document_sizes, totals = materialize_with_metrics(
        documents.select(
            "doc_id", source_key, word_count(text_or_empty()).alias("size")
        ),
        documents=F.count("*"),
        words=F.sum("size"),
    )
    length_counts = materialize(
        document_sizes.groupBy("origin", "size").agg(F.count("*").alias("documents"))
    )
    sources = length_counts.groupBy("origin").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    targets = _with_targets(
        _with_weights(sources, weights),
        budget_share * (totals["words"] or 0),
        max_repeats,
    )

    def compute_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        source_size = histogram["source_size"][0].as_py()
        target = histogram["target"][0].as_py()
        passes, remainder = divmod(round(target), max(source_size, 1))
        quota = fit_budget(
            histogram["size"].to_numpy(),
            histogram["documents"].to_numpy(),
            remainder,
            seed,
        )
        return histogram.append_column(
            "passes", [np.full(len(quota), passes)]
        ).append_column("quota", [quota])

    histograms = length_counts.join(targets, "origin")
    schema = f"{histograms.schema.toDDL()}, passes long, quota long"
    quotas = histograms.groupBy("origin").applyInArrow(compute_source_quotas, schema)
    hashed = document_sizes.withColumns(
        {"draw": xxhash64("doc_id", lit(seed)), "one": lit(1)}
    )
    ranked = with_running_aggregates(
        hashed,
        ["origin", "size"],
        ["draw", "doc_id"],
        sums={"rank": "one"},
        row_count=totals["documents"],
    )
    plan = lookup_join(
        ranked,
        materialize(quotas),
        ["origin", "size"],
        spread_by="doc_id",
        keys_like=document_sizes,
    )
    copies = (
        (col("passes") + (col("rank") <= col("quota")).cast("int"))
        .cast("int")
        .alias("copies")
    )
    return plan.select(
        "doc_id",
        col("origin.name").alias("source"),
        "size",
        "source_size",
        "target",
        copies,
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_name = col("origin.name")
    if isinstance(weights, Mapping):
        named_weights = {
            source: weight for source, weight in weights.items() if source is not None
        }
        weight_map = map_from_arrays(
            array_literal(named_weights, "string"),
            array_literal(named_weights.values(), "double"),
        )
        weight = when(source_name.isNull(), float(weights.get(None, 0))).otherwise(
            try_element_at(weight_map, source_name)
        )
        return materialize(sources.withColumn("weight", zeroifnull(weight)))
    numbered = number_rows(
        sources, [source_name.asc_nulls_last()], "place", first=0
    ).rows
    weight_index = (col("place") % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", get(array_literal(weights, "double"), weight_index)
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = col("source_size") * max_repeats
    weight = col("weight")

    def compute_level(is_capped: Column) -> float:
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        return (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )

    level = 0.0
    while (next_level := compute_level(weight * level >= cap)) > level:
        level = next_level
    return sources.select(
        "origin",
        "source_size",
        least(weight * level, cap.cast("double")).alias("target"),
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents to sample for each of the ascending `lengths` so their total length is `budget`.

    Most are sampled proportionally, which preserves the length distribution and bounds the knapsack table by
    the longest document. If no subset of the remaining documents meets the budget, the nearest sum is used.
    """
    rng = np.random.default_rng(seed % 2**64)
    fraction = max(0, budget - KNAPSACK_DOCUMENTS * int(lengths[-1])) / max(
        1, int(lengths @ counts)
    )
    # Rounding the cumulative count, not each count, keeps the total error below the maximum length.
    sample_counts = np.diff(
        np.floor(fraction * np.cumsum(counts) + rng.random()).astype(np.int64),
        prepend=0,
    )
    sample_counts[lengths == 0] = 0
    return sample_counts + _bounded_knapsack(
        lengths, counts - sample_counts, budget - int(lengths @ sample_counts), rng
    )


def _bounded_knapsack(
    lengths: np.ndarray, max_counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts, up to `max_counts`, whose total length is nearest to `budget`; ties go to the smaller total."""
    capacity = budget + min(budget, int(lengths[-1]))
    items = [
        (length_index, count)
        for length_index in np.flatnonzero(lengths)
        for count in _split_into_powers_of_two(
            min(int(max_counts[length_index]), capacity // int(lengths[length_index]))
        )
    ]
    reachable = np.zeros(capacity + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(capacity + 1, np.int32)
    for item_index in rng.permutation(len(items)):
        if reachable[budget]:
            break
        length_index, count = items[item_index]
        size = lengths[length_index] * count
        new_sums = np.flatnonzero(reachable[:-size] & ~reachable[size:]) + size
        reachable[new_sums], backpointers[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros_like(max_counts)
    while total:
        length_index, count = items[backpointers[total]]
        selected_counts[length_index] += count
        total -= lengths[length_index] * count
    return selected_counts


def _split_into_powers_of_two(count: int) -> list[int]:
    """Split `count` into 1, 2, 4, ... and a remainder, so that every number from 0 to `count` is a subset sum."""
    powers = [2**exponent for exponent in range(int(math.log2(count + 1)))]
    return powers + [count - sum(powers)] * (count > sum(powers))
