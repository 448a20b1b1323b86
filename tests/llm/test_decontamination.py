"""Tests for benchmark decontamination. The benchmark items in this file are synthetic."""

import pytest

from styledrift.llm import decontamination, queries
from styledrift.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_leaks,
)
from styledrift.llm.tables import read_corpus_table
from styledrift.operators import joins
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_words, generate_words, text

ITEMS_SCHEMA = "item_id bigint, text string, hash int"


def expected_rows(docs, items, **rule_kwargs):
    containment = brute_force.find_contamination(docs, items, **rule_kwargs)
    return [
        (doc_id, bool(scores), sorted(scores), max(scores.values(), default=0.0))
        for doc_id, scores in containment.items()
    ]


@pytest.mark.parametrize(("threshold", "broadcast_rows"), [(0.8, 200_000), (0.5, 0)])
def test_partial_leaks_match_brute_force_across_item_sizes(
    corpus, frame, monkeypatch, threshold, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    items = {
        n_words: generate_words(n_words, n_words)
        for n_words in (5, 6, 9, 12, 13, 14, 20, 21, 36, 37, 104, 300)
    }
    excerpts = [
        excerpt
        for n_words, words in items.items()
        for length in {
            round(4 + fraction * (n_words - 4)) + offset
            for fraction in (0.5, 0.8, 1)
            for offset in (-1, 0, 1)
        }
        for excerpt in (
            words[:length],
            words[-length:],
            replace_words(words, {length // 2}),
        )
    ]
    texts = [
        " ".join([*generate_words(1000 + seed, seed % 3 * 40), *excerpt])
        for seed, excerpt in enumerate(excerpts)
    ]
    items = {item_id: " ".join(words) for item_id, words in items.items()}
    benchmark = frame([(*item, 0) for item in items.items()], ITEMS_SCHEMA)
    expected = expected_rows(dict(enumerate(texts)), items, threshold=threshold)
    assert {row[3] for row in expected} >= {0.0, threshold, 1.0}
    assert_rows_equal(
        find_leaks(corpus(texts), benchmark, ContainmentRule(threshold=threshold)),
        expected,
    )


def test_handles_edge_case_rows(corpus, frame):
    question = "Which river runs through the town of Velmora?"
    null_id_text = text(1, 20)
    items = [
        (1, question),
        (1, question),
        (2, question),
        (3, None),
        (4, ""),
        (5, "one"),
        (None, null_id_text),
    ]
    benchmark = frame([(*item, 0) for item in items], ITEMS_SCHEMA)
    long_leaked_text = f"{text(2, 150_000)} WHICH river, runs\nthrough the town of velmora {text(3, 9)}"
    clean_rows = [*enumerate(EDGE_CASE_TEXTS, 100), (2, "shares only its id")]
    docs = corpus(
        [
            *clean_rows,
            (1, long_leaked_text),
            (2, question),
            (2, question),
            (None, question),
            (3, null_id_text),
        ]
    )
    expected_leaks = [(doc_id, True, [1, 2], 1.0) for doc_id in (1, 2, 2, None)] + [
        (3, True, [], 1.0)
    ]
    assert_rows_equal(
        find_leaks(docs, benchmark),
        expected_leaks + [(doc_id, False, [], 0.0) for doc_id, _ in clean_rows],
    )
    decontaminated_df = drop_contaminated(docs, benchmark)
    assert decontaminated_df.columns == docs.columns
    assert_rows_equal(decontaminated_df, corpus(clean_rows).collect())


def test_item_sketches_exclude_shared_template(corpus, frame):
    template, rule = text(0, 12), ContainmentRule()
    benchmark = frame(
        [(item_id, f"{template} {text(item_id, 15)}", 0) for item_id in range(1, 30)],
        ITEMS_SCHEMA,
    )
    shingles = decontamination._build_item_shingles(benchmark, rule.width)
    assert (
        decontamination._build_item_sketches(shingles, rule)
        .groupBy("hash")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    leaks_df = find_leaks(corpus([template, f"{template} {text(7, 15)}"]), benchmark)
    assert_rows_equal(leaks_df, [(0, False, [], 0.0), (1, True, [7], 1.0)])


def test_full_bitmap_does_not_affect_results(corpus, frame, monkeypatch):
    monkeypatch.setattr(decontamination, "BITMAP_ROWS", 1)
    items = {item_id: text(item_id, 20) for item_id in range(5)}
    texts = [
        " ".join(
            generate_words(100 + doc_id, 30)
            + generate_words(doc_id % 5, 20)[: doc_id % 23]
        )
        for doc_id in range(600)
    ]
    leaks_df = find_leaks(
        corpus(texts), frame([(*item, 0) for item in items.items()], ITEMS_SCHEMA)
    )
    assert_rows_equal(leaks_df, expected_rows(dict(enumerate(texts)), items))


def test_handles_empty_tables(corpus, frame):
    assert (
        find_leaks(corpus([]), frame([(1, text(1, 9), 0)], ITEMS_SCHEMA)).collect()
        == []
    )
    assert_rows_equal(
        find_leaks(corpus([text(1, 9)]), frame([], ITEMS_SCHEMA)), [(0, False, [], 0.0)]
    )


def test_rejects_threshold_above_one():
    with pytest.raises(ValueError, match="threshold"):
        ContainmentRule(threshold=80)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = expected_rows(
        sample_texts, dict(read_corpus_table(spark, sample_dir, "benchmark").collect())
    )
    assert any(row[1] for row in expected)
    assert_rows_equal(queries.benchmark_leaks(spark, sample_dir), expected)
