import random
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    mutate_text,
    generate_prose,
    load_texts_with_edge_cases,
    split_into_words,
    write_documents,
)
from walletwatch.llm.queries import repeated_passage_removal
from walletwatch.llm.substring_dedup import remove_repeated_passages
from walletwatch.llm.suffix_automaton import SuffixAutomaton, build_automaton


def brute_force_substring_dedup(texts, window_size):
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_into_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ]
    return deduplicated


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=25), st.booleans()),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_return_longest_previous_match_lengths(sections):
    references = {
        index: text
        for index, (text, is_reference) in enumerate(sections)
        if is_reference or index == len(sections) // 2
    }
    encoded_references = [" ".join(text).encode() for text in references.values()]
    automaton = SuffixAutomaton(
        *build_automaton([(index, 0) for index in references], encoded_references)
    )
    for index, (text, _) in enumerate(sections):
        expected = []
        previous_references = [
            ref_text for ref_index, ref_text in references.items() if ref_index < index
        ]
        for end in range(1, len(text) + 1):
            preceding_text = "|".join(
                [*previous_references, references.get(index, "")[: end - 1]]
            )
            expected.append(
                max(
                    length
                    for length in range(end + 1)
                    if text[end - length : end] in preceding_text
                )
            )
        assert (
            automaton.matching_statistics((index, 0), " ".join(text).encode())
            == expected
        )


def test_passage_removal_matches_brute_force(spark, small_dir, tmp_path):
    passage = split_into_words(generate_prose(7, 400))
    injected_texts = [" ".join(passage)]
    injected_texts += [
        f"x{size} {' '.join(passage[120 : 120 + size])} y{size}"
        for size in (19, 20, 21, 200)
    ]
    injected_texts += [
        " ".join(passage).upper(),
        mutate_text(generate_prose(1, 20_000), 3, 100),
    ]
    texts = load_texts_with_edge_cases(small_dir) | dict(enumerate(injected_texts, -50))
    expected = []
    for doc_id, retained_words in brute_force_substring_dedup(texts, 20).items():
        word_count = len(split_into_words(texts[doc_id]))
        expected.append(
            (
                doc_id,
                word_count,
                word_count - len(retained_words),
                sha256(" ".join(retained_words).encode()).hexdigest(),
            )
        )
    assert (
        sorted(
            map(
                tuple,
                repeated_passage_removal(
                    spark, write_documents(tmp_path, texts)
                ).collect(),
            )
        )
        == expected
    )


def test_deduplicates_frequent_passage_across_many_shards(spark, as_if_large):
    rng = random.Random(2)
    passage = generate_prose(9, 30)
    texts = [f"{generate_prose(seed, 3)} {passage} end{seed}" for seed in range(9000)]
    texts += [" ".join(rng.choices("abcd", k=rng.randrange(400))) for _ in range(30)]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    result = remove_repeated_passages(
        documents(spark, texts).coalesce(2), min_words=6, shard_words=1000
    )
    assert {
        row.doc_id: split_into_words(row.text) for row in result.collect()
    } == brute_force_substring_dedup(texts, 6)


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, " a b c\n"),
        (1, " a b c\n"),
        (2, "é\ta b c\ny  z\na b c "),
        (3, "a  b c"),
        (4, None),
        (None, "a b c"),
    ]
    result = sorted(
        remove_repeated_passages(documents(spark, rows), min_words=3).collect()
    )
    assert [
        (row.text, row.n_words, row.n_removed, list(map(tuple, row.removed_spans)))
        for row in result
    ] == [
        (" a b c\n", 3, 0, []),
        ("é\ty  z", 9, 6, [(1, 4), (6, 9)]),
        ("", 3, 3, [(0, 3)]),
        (None, 0, 0, []),
    ]
    assert {(row.spans, row.record, row["a.b"]) for row in result} == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        repeated_passage_removal(spark, write_documents(tmp_path, [])).collect() == []
    )
