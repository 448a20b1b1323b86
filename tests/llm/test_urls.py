"""Tests for URL classification. All URLs in this file are synthetic."""

import numpy as np
import pytest

from styledrift.llm import queries, urls
from styledrift.llm.boosting import fit_boosted_trees
from styledrift.llm.queries_sql import URL_RULE_VERDICTS
from styledrift.llm.urls import UrlClassifier, classify_urls, label_by_rules
from tests.helpers import assert_rows_equal
from tests.llm.corpora import generate_words, run_sql

PAGES_SCHEMA = "page_id bigint, url string, host string, features int"
LABELS_SCHEMA = "url string, blocked boolean"


@pytest.fixture
def pages(frame):
    return lambda page_urls: frame(
        [(page_id, url, "extra", 0) for page_id, url in enumerate(page_urls)],
        PAGES_SCHEMA,
    )


def test_applies_longest_matching_rule_and_parses_edge_case_urls(pages):
    cases = [
        (
            "https://WWW.Example.ORG/es/a?x=/en/#f",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://com/de/\n://b", "com", "/de/\n://b", "com/de/", "block"),
        (
            "://a.com/fr/" + "x" * 200_000,
            "a.com",
            "/fr/" + "x" * 200_000,
            "com/fr/",
            "allow",
        ),
        ("http://example.org?next=/es/", "example.org", "", None, None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
        ("http://É.Borg/", "É.borg", "/", None, None),
        ("example.org/es/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    df = pages(case[0] for case in cases)
    classifier = UrlClassifier.fit(df, label_by_rules(df, queries.URL_RULES))
    rows = sorted(classify_urls(df, queries.URL_RULES, classifier).collect())
    for row, (_, *expected_fields, verdict) in zip(rows, cases, strict=True):
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (
            verdict or ("block" if row.block_score > 0.5 else "allow")
        )


def test_lexical_features(frame):
    parsed_df = urls.with_host_and_path(
        frame([("ab://a-1.b/12/b.aa?a=%&b=1#b?c",), ("aabc",)], "url string")
    )
    full_url_features, bare_text_features = (
        row.features for row in urls._with_lexical_features(parsed_df).collect()
    )
    assert full_url_features[:9] + full_url_features[10:] == [
        30,
        5,
        8,
        1,
        2,
        4 / 30,
        1,
        1,
        1,
        2,
        7,
        2,
    ]
    assert bare_text_features[9] == 1.5


def test_classifier_generalizes_to_unseen_hosts(frame, pages):
    rng = np.random.default_rng(0)
    names = generate_words(1, 3000)
    templates = [
        ("https://{name}.example.com/news/{name}", False),
        ("https://{name}.example.com/2021/{n}", False),
        ("https://{name}.example.com/find?q={name}", False),
        ("https://{name}{n}.example.com/news/{name}", True),
        ("https://{name}.example.com/find?a={n}&b=1&c={name}", True),
        ("https://{name}.example.net/news/{name}", True),
    ]
    examples = [
        (url.format(name=name, n=rng.integers(9999)), blocked)
        for name, (url, blocked) in zip(names, templates * 500)
    ]
    train_df = frame([*examples[:2400], (None, True), ("x", None)], LABELS_SCHEMA)
    holdout = examples[2400:]
    df = pages(url for url, _ in holdout)
    rows = sorted(
        classify_urls(df, [], UrlClassifier.fit(df, train_df, max_urls=1500)).collect()
    )
    assert (
        np.mean(
            [
                (row.verdict == "block") == blocked
                for row, (_, blocked) in zip(rows, holdout)
            ]
        )
        > 0.99
    )


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(12_000, 4))
    true_probs = np.where((x[:, 0] > 0.3) != (x[:, 1] > -0.2), 0.9, 0.1)
    model = fit_boosted_trees(x[:10_000], (rng.random(len(x)) < true_probs)[:10_000])
    assert np.abs(model.probabilities(x[10_000:]) - true_probs[10_000:]).mean() < 0.06


def test_classifier_without_labels_allows_all_urls(frame):
    df = frame([(None, "http://a.example.net/", None, None)], PAGES_SCHEMA)
    classifier = UrlClassifier.fit(df.limit(0), frame([], LABELS_SCHEMA))
    assert classify_urls(df, [], classifier).collect() == [
        (None, "a.example.net", "/", None, "allow", 0.5)
    ]
    assert classify_urls(df.limit(0), queries.URL_RULES, classifier).collect() == []


def test_url_verdicts_query_applies_rules_and_classifies_unmatched_urls(
    spark, sample_dir
):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert_rows_equal(
        [(*row[:4], row.rule and row.verdict) for row in rows],
        run_sql(sample_dir, URL_RULE_VERDICTS),
    )
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
