"""Test URL rules on handwritten cases and the classifier on held-out sites. All URLs are synthetic."""

import random

import pytest

from taplake.llm import urls
from tests.llm.samples import sort_rows, generate_text, with_conflicting_columns

RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("allow", "net", "/es/"),
    urls.Rule("block", "net", "/es/"),
]


def sites(spark, seeds):
    def make_labeled_url(seed):
        rng, blocked = random.Random(seed), seed % 4 == 0
        topic = rng.choice(
            ["casino", "pills", "poker"] if blocked else ["news", "wiki", "docs"]
        )
        host_word, path_word = (
            generate_text(seed + n, 1).strip(".,") for n in (0, 10_000)
        )
        host, path_segment = (
            (topic + host_word, path_word) if seed % 3 else (host_word, topic)
        )
        return f"https://{host}.example/{path_segment}/{rng.randrange(999)}", blocked

    return spark.createDataFrame(
        map(make_labeled_url, seeds), "url string, blocked boolean"
    ).coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = spark.createDataFrame(
        [(None, False), ("x", None)], "url string, blocked boolean"
    )
    return urls.train(
        with_conflicting_columns(sites(spark, range(500)).union(invalid_df)), 400
    )


def test_classifies_held_out_sites_by_host_and_path(spark, model):
    rows = urls.classify_urls(sites(spark, range(1000, 1500)), [], model).collect()
    for blocked in (True, False):
        is_correct = [
            (row.verdict == "block") == blocked
            for row in rows
            if row.blocked == blocked
        ]
        assert sum(is_correct) > 0.95 * len(is_correct)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    long_path = "/wiki" + "/🍺a" * 50_000
    cases = [
        (
            "http://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://casinoexample.com/en/", "casinoexample.com", "/en/", "com/", "allow"),
        ("x://wiki.net/es/://b.com/", "wiki.net", "/es/://b.com/", "net/es/", "block"),
        ("x://wiki.net/es/://b.com/", "wiki.net", "/es/://b.com/", "net/es/", "block"),
        ("http://ÉNews.com?/en/", "Énews.com", "", None, "allow"),
        (
            "http://casino.example/poker\n/",
            "casino.example",
            "/poker\n/",
            None,
            "block",
        ),
        (f"http://wiki.example{long_path}", "wiki.example", long_path, None, "allow"),
        ("example.com/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string")
    )
    classified_df = urls.classify_urls(pages_df, RULES, model).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert sort_rows(classified_df.collect()) == sort_rows(cases)


def test_empty_input_and_empty_training_set(spark, model):
    empty_df = sites(spark, [])
    untrained_model = urls.train(sites(spark, []), steps=2)
    assert urls.classify_urls(empty_df, RULES, model).collect() == []
    assert (
        urls.classify_urls(sites(spark, [0]), [], untrained_model).first().verdict
        == "allow"
    )
