from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    split_into_words,
    write_documents,
)
from walletwatch.llm.mixing import fit_budget, mix_sources, plan_mix
from walletwatch.llm.queries import MIX_CONFIG, source_mix

SOURCES = [
    "hot",
    "hot",
    "hot",
    "Zed",
    "a10",
    "a9",
    "é",
    None,
    "hot",
    "a10",
    "\uffff",
    "🙂",
]
ROWS = [
    (doc_id, "w " * (7 if doc_id % 3 == 0 else doc_id % 41), SOURCES[doc_id % 12])
    for doc_id in range(1500)
]
ROWS += [(2000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
    (3000, None, "blank")
]


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in targets
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), min_size=1, max_size=5),
    st.floats(0, 2),
)
def test_knapsack_finds_sum_closest_to_budget(histogram, budget_multiplier):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = min(int(budget_multiplier * lengths[-1]), int(lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, seed=1)
    feasible_sums = (
        np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
    )
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
    assert abs(lengths @ selected_counts - budget) == abs(feasible_sums - budget).min()


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.r_[1:3000, 200_000]
    counts = 10**9 // lengths**2 + 1
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert (
        lengths @ selected_counts == budget
        and selected_counts.sum() == pytest.approx(counts.sum() / 3, rel=0.01)
    )


def test_each_source_meets_target_regardless_of_row_order(spark, tmp_path, as_if_large):
    rows = sorted(source_mix(spark, write_documents(tmp_path, ROWS)).collect())
    expected = [
        (doc_id, len(split_into_words(text)), source) for doc_id, text, source in ROWS
    ]
    assert [(row.doc_id, row.size, row.source) for row in rows] == expected
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_targets(source_sizes)
    assert all(
        (row.source_size, row.target)
        == pytest.approx((source_sizes[row.source], targets[row.source]))
        for row in rows
    )
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.51) and {
        row.copies for row in rows
    } == {0, 1, 2}

    reversed_input_plan = plan_mix(documents(spark, ROWS[::-1]), **MIX_CONFIG).collect()
    assert {row.doc_id: row.copies for row in reversed_input_plan} == {
        row.doc_id: row.copies for row in rows
    }


def test_mix_sources_upsamples_and_drops_documents_by_source_weight(spark):
    rows = [
        (1, "a b", "up"),
        (1, "a b", "up"),
        (2, "c d", None),
        (3, "long " * 100_000, "out"),
        (None, "e", "up"),
    ]
    corpus_df = documents(spark, rows)
    mixed_df = mix_sources(corpus_df, {"up": 1, None: 2}, max_repeats=3)
    assert mixed_df.columns == corpus_df.columns and Counter(
        row.doc_id for row in mixed_df.collect()
    ) == {1: 3, 2: 3}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert source_mix(spark, write_documents(tmp_path, [])).collect() == []
