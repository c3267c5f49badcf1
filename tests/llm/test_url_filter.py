"""URL filter tests. All URLs are synthetic."""

import random
from collections import Counter

import pytest

from tests.support.compare import get_physical_plan
from walletwatch.functions.literals import create_literal_df
from walletwatch.llm.queries import URL_RULES, url_verdicts
from walletwatch.llm.url_filter import UrlModel, filter_urls, train_url_model

CASES = [
    ("https://Shop.COM/x?y#z", "shop.com", "/x", "com/", "allow"),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/1",
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("ftp://net/fr/a://b.com/", "net", "/fr/a://b.com/", "net/fr/", "block"),
    ("http://a.net/es", "a.net", "/es", None, "allow"),
    ("http://a.com?q=/en/", "a.com", "", None, "allow"),
    ("http://É.net:80/es/\n", "É.net:80", "/es/\n", None, "allow"),
    (
        "http://a.net/es/" + "x" * 200_000,
        "a.net",
        "/es/" + "x" * 200_000,
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_urls_df(spark, rows):
    return create_literal_df(spark, rows, {"url": "string", "verdict": "string"})


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    urls_df = make_urls_df(spark, [(case[0], "replaced") for case in CASES])
    result = filter_urls(urls_df, URL_RULES, UrlModel([0.0], -1.0)).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert Counter(map(tuple, result.collect())) == Counter(CASES)


def test_classifier_is_accurate_on_held_out_urls(spark):
    rng = random.Random(0)

    def make_example(verdict):
        host, path = rng.choices(["library", "garden", "science", "recipes"], k=2)
        spam_word = rng.choice(["casino", "pills", "jackpot"])
        if verdict == "block":
            host, path = rng.choice([(spam_word, path), (host, spam_word)])
        return (
            f"https://{host}{rng.randrange(999)}.example.org/{rng.randrange(999)}/{path}",
            verdict,
        )

    rows = [make_example(rng.choice(["allow", "allow", "block"])) for _ in range(900)]
    model = train_url_model(
        make_urls_df(spark, [*rows[:600], (None, "block"), ("http://a.org/", None)]),
        max_examples=400,
    )
    predictions = (
        filter_urls(make_urls_df(spark, rows[600:]), [], model)
        .select("url", "verdict")
        .collect()
    )
    assert (
        sum(
            tuple(row) == expected
            for row, expected in zip(predictions, rows[600:], strict=True)
        )
        >= 295
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), (["allow"], "allow"), (["block"], "block")]
)
def test_model_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    model = train_url_model(
        make_urls_df(spark, [("http://a.org/", label) for label in labels])
    )
    assert (
        filter_urls(make_urls_df(spark, [("http://b.org/", None)]), [], model)
        .first()
        .verdict
        == verdict
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(make_urls_df(spark, []), URL_RULES, UrlModel([0.0], 0.0)).collect()
        == []
    )


def test_rules_override_classifier_without_shuffle_or_python_udf(
    spark, medium_dir, output
):
    labelled_urls = [
        (f"http://a.org/{language}/", "block" if language == "de" else "allow")
        for language in ("de", "en", "es", "fr")
    ]
    make_urls_df(spark, labelled_urls).write.parquet(output)
    result = url_verdicts(spark, medium_dir, output)
    assert {
        (row.rule, row.verdict) for row in result.filter("path LIKE '/de/%'").collect()
    } == {
        ("com/", "allow"),
        (None, "block"),
    }
    assert not [
        node
        for node in ("Exchange", "Python", "Arrow")
        if node in get_physical_plan(result)
    ]
