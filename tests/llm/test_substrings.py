import hashlib

import numpy as np
import pyarrow as pa
import pytest

from styledrift.llm import queries, substrings, suffix_trees
from styledrift.llm.arrays import Words
from styledrift.llm.queries_sql import REPEATED_PASSAGES
from styledrift.llm.substrings import remove_repeated_passages, deduplicate_substrings
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, run_sql, text


def assert_matches_brute_force(result_df, texts, window):
    rows = sorted(result_df.collect(), key=lambda row: row.document.doc_id)
    for row, original, expected in zip(
        rows, texts, brute_force.remove_duplicate_spans(texts, window), strict=True
    ):
        words = brute_force.words(original)
        assert brute_force.words(row.document.text) == expected
        assert (row.n_words, row.n_removed) == (len(words), len(words) - len(expected))
        removed_positions = {
            pos for start, end in row.removed for pos in range(start, end)
        }
        assert [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ] == expected
        assert not any(end in removed_positions for _, end in row.removed)


@pytest.mark.parametrize(
    ("window", "alphabet", "listed"), [(1, 300, 100), (6, 4, 100), (11, 2, 1)]
)
def test_matches_brute_force_across_multiple_groups_and_waves(
    corpus, monkeypatch, window, alphabet, listed
):
    monkeypatch.setattr(suffix_trees, "MAX_LISTED_PREFIXES", listed)
    monkeypatch.setattr(substrings, "MIN_WAVE_BYTES", 16_000)
    rng = np.random.default_rng(window)
    texts = [
        "".join(
            f"w{word}{rng.choice([' ', ' ', '  ', chr(10)])}"
            for word in rng.integers(alphabet, size=n_words)
        )
        for n_words in rng.integers(45, size=60)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(corpus(texts), window, group_size=40), texts, window
    )


def test_frequent_window_exceeding_group_size_is_searched_in_chunks(
    corpus, with_settings
):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    texts = [f"{text(seed, 2)} one common window" for seed in range(100)]
    assert_matches_brute_force(
        remove_repeated_passages(corpus(list(enumerate(texts))[::-1]), 3, group_size=4),
        texts,
        3,
    )


def test_partition_by_prefix_extends_frequent_prefixes_to_limit_skew(frame):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{word}" for word in rng.zipf(2, 500)) for _ in range(40)]
    words = Words.split(pa.array(texts))
    starts = words.window_starts(20)
    plan = suffix_trees.partition_by_prefix(
        frame(zip(texts), "text string"), len(starts), 20, group_size=1000
    )
    assert len(plan.crowded) >= 3
    assert np.bincount(plan.groups(words.hashes(), starts)).max() < 2500


def test_handles_edge_case_texts_and_long_repeats(corpus):
    passage, long_text = text(1, 20), text(2, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{long_text} {passage}",
        passage,
        long_text,
        "la " * 50_000,
        "do re mi " * 30,
    ]
    texts += [
        passage.partition(" ")[2],
        f"{text(3, 25)} {text(3, 25)}",
        passage.upper(),
    ]
    assert_matches_brute_force(remove_repeated_passages(corpus(texts)), texts, 20)


def test_preserves_columns_and_whitespace_and_orders_edge_case_ids(corpus):
    passage = text(1, 20)
    cases = [
        (None, f"no id {passage}", "no id"),
        (7, f"\tHead\n\n{passage} \nTail  end\n", "\tHead\n\nTail  end\n"),
        (7, f"{passage}\nsame id", "same id"),
        (-5, passage, passage),
        (-5, passage, passage),
        (8, None, None),
        (9, " ", " "),
    ]
    deduplicated_df = deduplicate_substrings(
        corpus([(6, f" {passage}\n"), *(row[:2] for row in cases)])
    )
    assert deduplicated_df.columns == corpus([]).columns
    assert_rows_equal(deduplicated_df, corpus([row[::2] for row in cases]).collect())


@pytest.mark.parametrize(
    "texts", [[], [None], [text(1, 50)]], ids=["no rows", "no words", "no repeats"]
)
def test_corpus_without_duplicates_is_unchanged(corpus, texts):
    assert_rows_equal(deduplicate_substrings(corpus(texts)), corpus(texts).collect())


def test_repeated_passages_query_matches_brute_force_and_sql(
    spark, sample_dir, sample_texts
):
    deduplicated_docs = brute_force.remove_duplicate_spans(
        list(sample_texts.values()), 20
    )
    word_counts = [len(brute_force.words(content)) for content in sample_texts.values()]
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(words),
            hashlib.sha256(" ".join(words).encode()).hexdigest(),
        )
        for doc_id, n_words, words in zip(sample_texts, word_counts, deduplicated_docs)
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)
    assert_rows_equal(run_sql(sample_dir, REPEATED_PASSAGES), expected)
