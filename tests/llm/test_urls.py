"""Tests for URL rules and the tree-based classifier on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from liftframe.llm import jobs, urls
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, read_columns, unique_word

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def create_pages_df(spark, rows):
    return documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def generate_labelled_urls(rng, count):
    """Yield (url, blocked) pairs.

    A URL is blocked if it has a random hex host, a deep path, many parameters or a bad suffix.
    """
    for _ in range(count):
        block_reason = rng.choice(
            [None, None, None, "host", "depth", "parameters", "suffix"]
        )
        domain = (
            f"{rng.getrandbits(64):x}"
            if block_reason == "host"
            else unique_word(rng.randrange(10**7))
        )
        suffix = (
            "top" if block_reason == "suffix" else rng.choice(["com", "org", "net"])
        )
        depth = rng.randint(7, 9) if block_reason == "depth" else rng.randint(0, 4)
        path = "/".join(unique_word(rng.randrange(10**4)) for _ in range(depth))
        num_params = (
            rng.randint(6, 9) if block_reason == "parameters" else rng.randint(0, 2)
        )
        query = "&".join(["k=v"] * num_params)
        yield f"https://{domain}.{suffix}/{path}?{query}", block_reason is not None


def test_uses_longest_matching_rule_and_falls_back_to_classifier(spark):
    expected = {
        "h://Sub.EXAMPLE.com/en/a?x=/1#y": (
            "sub.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "h://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
        "https://example.com": ("example.com", "", None, "block"),
        "https://É.com:80/": ("É.com:80", "/", None, "block"),
        "a://b?c://d.com/": ("b", "", None, "block"),
        "x://a.com/" + "p" * 100_000: ("a.com", "/" + "p" * 100_000, "com/", "allow"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    rows = [*enumerate(expected), *enumerate(expected), (None, "")]
    block_all_model = urls.UrlClassifier.fit(
        make_df(spark, LABELLED_URL_SCHEMA, [("a://b", True), (None, False)])
    )
    classified_df = urls.classify_urls(
        create_pages_df(spark, rows), jobs.URL_RULES, block_all_model
    )
    assert_same_rows(
        collect_rows(classified_df),
        [(page_id, *expected[url], 1.0) for page_id, url in rows],
    )


def test_classifier_is_accurate_on_held_out_urls(spark):
    rng = random.Random(6)
    examples = [
        *generate_labelled_urls(rng, 1_500),
        (None, True),
        ("a://b", None),
        ("", False),
    ]
    classifier = urls.UrlClassifier.fit(
        make_df(spark, LABELLED_URL_SCHEMA, examples), max_examples=1_000
    )
    held_out = [*generate_labelled_urls(rng, 500), (None, False), ("", False)]
    pages_df = create_pages_df(
        spark, [(int(blocked), url) for url, blocked in held_out]
    )
    predictions = urls.classify_urls(pages_df, [], classifier).collect()
    assert len(predictions) == len(held_out)
    assert sum(
        (row.verdict == urls.BLOCK) == row.page_id for row in predictions
    ) >= 0.97 * len(predictions)


def test_lexical_features_match_expected_values(spark):
    row = ("a://1-b.cc/d//e?f=1&g#h&i", "1-b.cc", "/d//e")
    parsed_df = make_df(spark, "url string, host string, path string", [row])
    features = parsed_df.withColumns(urls.lexical_features()).first()
    assert (
        features.length,
        features.host_depth,
        features.path_depth,
        features.parameters,
    ) == (25, 2, 2, 2)
    assert (features.digit_ratio, features.host_entropy) == pytest.approx(
        (2 / 25, 2.2516292)
    )


def test_untrained_classifier_allows_urls_and_empty_input_returns_no_rows(spark):
    untrained_model = urls.UrlClassifier.fit(make_df(spark, LABELLED_URL_SCHEMA, []))
    pages_df = create_pages_df(spark, [(1, "a://b")])
    assert urls.classify_urls(pages_df, [], untrained_model).first().verdict == "allow"
    assert (
        urls.classify_urls(
            create_pages_df(spark, []), jobs.URL_RULES, untrained_model
        ).collect()
        == []
    )


def test_url_verdicts_job_classifies_every_page(spark, sample_dir):
    verdicts = jobs.url_verdicts(spark, sample_dir).collect()
    assert sorted((row.page_id,) for row in verdicts) == read_columns(
        sample_dir, "pages", ["page_id"]
    )
    assert all((row.block_probability > 0.5) == ("-" in row.host) for row in verdicts)
