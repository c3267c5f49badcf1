import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.corpora import (
    documents,
    mutate_text,
    compute_expected_components,
    lower_words,
    generate_prose,
    load_texts_with_edge_cases,
    write_documents,
)
from walletwatch.llm import linking
from walletwatch.llm.jaccard_join import drop_near_duplicates, group_by_jaccard
from walletwatch.llm.queries import near_duplicate_groups
from walletwatch.llm.signature_tree import SignatureJoin


def brute_force_jaccard_groups(texts, shingle_words, threshold_pct):
    shingles = {}
    for doc_id, words in zip(texts, map(lower_words, texts.values())):
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words])
            for start in range(max(bool(words), len(words) - shingle_words + 1))
        }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    components = compute_expected_components(
        shingles,
        [
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ],
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, degree)
        for doc_id, (degree, component_id) in components.items()
    )


def test_signature_tree_prunes_most_comparisons_without_missing_pairs():
    rng = random.Random(0)
    base_sets = [rng.sample(range(10**9), rng.randrange(20, 60)) for _ in range(128)]
    sets = [
        set(rng.sample(base_set, len(base_set) - rng.randrange(5)))
        for base_set in base_sets * 4
    ]
    join = SignatureJoin(pa.array(map(list, sets)), Fraction(4, 5))
    rows = np.arange(len(sets))
    expected = [
        (a, b)
        for a, b in combinations(rows, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert sorted(zip(*join.pairs(rows, rows))) == expected
    assert sorted(zip(*join.pairs(rows[:200], rows[200:]))) == [
        (a, b) for a, b in expected if a < 200 <= b
    ]
    tree = join.tree(rows)
    n_comparisons = sum(
        len(left.rows) * len(right.rows)
        for left, right in join.leaves_to_compare(tree, tree)
    )
    assert n_comparisons < len(sets) ** 2 / 8


def test_near_duplicate_groups_match_brute_force(spark, small_dir, tmp_path):
    words = [f"n{i}" for i in range(400)]
    # Sharing 17 of 20 shingles just meets the threshold and 16 does not; the sliding windows form one long chain.
    injected_texts = [" ".join(words[:n_words]) for n_words in (23, 20, 19)]
    injected_texts += [
        " ".join(words[start : start + 100]) for start in range(50, 300, 6)
    ]
    injected_texts += [
        mutate_text(generate_prose(1, 120_000), 1, 50),
        None,
        "",
        "two  WORDS",
        "two words more",
    ]
    texts = load_texts_with_edge_cases(small_dir) | dict(
        enumerate(injected_texts, -100)
    )
    result_df = near_duplicate_groups(spark, write_documents(tmp_path, texts))
    assert sorted(map(tuple, result_df.collect())) == brute_force_jaccard_groups(
        texts, 4, 85
    )


def generate_large_group_texts():
    rng = random.Random(1)
    base_text = generate_prose(5, 80)
    texts = [base_text] * 150 + [
        mutate_text(base_text, seed % 110, seed % 4) for seed in range(150)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(1, 14))) for _ in range(150)]
    return dict(zip(rng.sample(range(10**6), len(texts)), texts))


def test_large_groups_are_tiled_without_missing_or_duplicate_links(spark, as_if_large):
    texts = generate_large_group_texts()
    result_df = group_by_jaccard(
        documents(spark, texts), shingle_words=2, threshold=0.8, tile_members=25
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_jaccard_groups(
        texts, 2, 80
    )


def test_drop_near_duplicates_matches_brute_force_without_counting_links(spark):
    texts = generate_large_group_texts()
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), shingle_words=2, threshold=0.8, tile_members=3
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[2] for row in brute_force_jaccard_groups(texts, 2, 80)}
    )


def test_pages_from_same_template_collapse_into_one_equivalence_class(
    spark, monkeypatch
):
    # Pages from the first template match each other, those from the second match only the bare template, and those from the third match nothing.
    templates = [
        (generate_prose(1, 60), "{0}"),
        (generate_prose(2, 20), "{0} x {0}"),
        (generate_prose(3, 20), "{0} y {0}"),
    ]
    texts = {
        page: " ".join(templates[page % 3]).format(f"id{page}") for page in range(300)
    } | {300: templates[1][0]}
    class_counts, original_fn = [], linking._seats
    monkeypatch.setattr(
        linking,
        "_seats",
        lambda df, size: class_counts.append(df.count()) or original_fn(df, size),
    )
    result = sorted(map(tuple, group_by_jaccard(documents(spark, texts)).collect()))
    assert result == brute_force_jaccard_groups(texts, 5, 80) and [
        row[2:] for row in result[3:6]
    ] == [(0, 99), (1, 1), (5, 0)]
    assert class_counts == [4]


def test_drop_near_duplicates_keeps_first_document_per_group_and_preserves_columns(
    spark,
):
    text = generate_prose(2, 200)
    corpus_df = documents(
        spark,
        [
            (5, text),
            (5, text),
            (9, mutate_text(text, 1, 1)),
            (None, text),
            (1, None),
            (2, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [1, 2, 5]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert near_duplicate_groups(spark, write_documents(tmp_path, [])).collect() == []
