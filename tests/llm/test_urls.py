"""Tests for URL parsing, rule matching and the trained URL classifier. All URLs are synthetic."""

import random

import pytest

from campuslake.llm import urls
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_words, table

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
ALLOW_ALL = urls.UrlModel(weights=(0.0,), intercept=-3.0)
RULES = (
    urls.UrlRule("allow", "org"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "com", "/de/"),
)


def generate_labeled_urls(rng, count):
    for i in range(count):
        host, path = generate_words(rng, 2)
        if i % 4 == 0:
            host = rng.choice(("casino", "pills", "poker")) + host
        elif i % 4 == 1:
            path = f"{path}-warez"
        yield f"https://{host}.example.{rng.choice(('com', 'net'))}/{path}", i % 4 < 2


def test_model_is_accurate_on_unseen_hosts_and_paths(spark):
    model = urls.train(
        table(
            spark,
            [*generate_labeled_urls(random.Random(1), 600), (None, False), ("x", None)],
            LABELLED,
        )
    )
    held_out = list(generate_labeled_urls(random.Random(2), 400))
    predictions = urls.classify_urls(
        table(spark, enumerate(url for url, _ in held_out), PAGES), model
    ).collect()
    assert sum(
        (row.verdict == "block") == held_out[row.page_id][1] for row in predictions
    ) >= 0.97 * len(held_out)


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "é" * 100_000
    cases = [
        (
            1,
            "https://A.Example.ORG/es/1?x=/y#z",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            1,
            "https://A.Example.ORG/es/1?x=/y#z",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (2, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (3, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (4, "http://example.org?to=http://x.com/de/", "example.org", "", None, "allow"),
        (5, "ftp://É.com:21/de/\n", "É.com:21", "/de/\n", None, "allow"),
        (None, "://com/de/", "com", "/de/", "com/de/", "block"),
        (7, "example.org/es/", "", "", None, "allow"),
        (8, None, "", "", None, "allow"),
        (9, "", "", "", None, "allow"),
        (
            10,
            f"https://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    classified_df = urls.classify_urls(
        table(spark, [case[:2] for case in cases], PAGES), ALLOW_ALL, RULES
    )
    assert_same_rows(
        classified_df.drop("block_probability").collect(),
        [(case[0], *case[2:]) for case in cases],
    )


def test_training_requires_both_labels_and_empty_input_returns_no_rows(spark):
    with pytest.raises(ValueError, match="both"):
        urls.train(table(spark, [("https://a.example.com/", True)], LABELLED))
    assert urls.classify_urls(table(spark, [], PAGES), ALLOW_ALL, RULES).collect() == []
