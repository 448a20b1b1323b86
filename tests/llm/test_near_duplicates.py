import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from styledrift.llm import near_duplicates, order_minhash, queries
from styledrift.llm.alignment import banded_edit_distance
from styledrift.llm.arrays import Words
from styledrift.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from styledrift.llm.order_minhash import SimilarityRule
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_words, generate_words, text

token_sequences = st.lists(st.integers(0, 2), max_size=25)


def expected_rows(texts):
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force.find_duplicate_clusters(texts).items()
    ]


def count_matching_sketch_values(pairs):
    """Return the number of matching sketch values for each pair of word lists."""
    words = Words.normalised(
        pa.array([" ".join(words) for pair in pairs for words in pair])
    )
    sketches = order_minhash.compute_sketches(
        order_minhash.hash_labelled_shingles(words, 5)
    )
    return (sketches[::2] == sketches[1::2]).sum(axis=1)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(token_sequences, token_sequences, st.integers(0, 26))
def test_banded_edit_distance_matches_brute_force(a, b, limit):
    distance = brute_force.edit_distance(a, b)
    assert banded_edit_distance(np.array(a, int), np.array(b, int), limit) == (
        distance if distance <= limit else None
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    originals = [generate_words(seed, 400) for seed in range(100)]
    swapped_matches = count_matching_sketch_values(
        (words, words[200:] + words[:200]) for words in originals
    )
    # The three min-hash shingles keep their relative order only if they are all in the same half.
    assert swapped_matches.mean() == pytest.approx(
        order_minhash.N_SKETCHES / 4, rel=0.15
    )
    assert (
        count_matching_sketch_values(
            (words * 2, words * 8) for words in originals
        ).mean()
        < 1.5
    )


def test_pairs_at_threshold_become_candidates():
    originals = [generate_words(seed, 94) for seed in range(2000)]
    matches = count_matching_sketch_values(
        (words, replace_words(words, {20, 60})) for words in originals
    )
    assert matches.mean() == pytest.approx(order_minhash.N_SKETCHES * 0.8**3, rel=0.03)
    assert matches.min() >= SimilarityRule().min_matches


def test_clustering_is_transitive_and_respects_threshold_and_word_order(corpus):
    chain_words = generate_words(1, 300)
    boundary_words = generate_words(2, 94)
    rotation_words = generate_words(3, 600)
    word_lists = [
        replace_words(chain_words, range(10, 10 + 50 * step, 10))
        for step in (3, 0, 2, 1)
    ]
    word_lists += [
        boundary_words,
        replace_words(boundary_words, {20, 60}),
        replace_words(boundary_words, {10, 40, 93}, "other"),
    ]
    word_lists += [
        rotation_words,
        rotation_words[100:] + rotation_words[:100],
        rotation_words[-30:] + rotation_words[:-30],
    ]
    clusters_df = cluster_near_duplicates(corpus(map(" ".join, word_lists)))
    assert [row.class_id for row in sorted(clusters_df.collect())] == [
        0,
        0,
        0,
        0,
        4,
        4,
        6,
        7,
        8,
        7,
    ]


def test_cluster_spanning_many_tiles_matches_brute_force(corpus, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 12_000)
    rng = np.random.default_rng(0)
    variants = [generate_words(0, 150)]
    shared_prefix = generate_words(1, 90)
    for i in range(160):
        positions = set(rng.integers(150, size=rng.integers(1, 7)).tolist())
        variants.append(
            replace_words(
                variants[rng.integers(len(variants)) * (i % 2)], positions, f"n{i}x"
            )
        )
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *(shared_prefix + generate_words(seed, 40) for seed in range(2, 60)),
        ]
    ]
    texts = rng.permutation(texts + texts[:1] * 100).tolist()
    expected = expected_rows(dict(enumerate(texts)))
    assert 80 < sum(is_kept for *_, is_kept in expected) < 180
    assert_rows_equal(cluster_near_duplicates(corpus(texts)), expected)


def test_pages_sharing_a_template_are_not_compared_pairwise(corpus, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 24_000)
    original_links = near_duplicates._links
    tile_assignment_counts = []

    def links_spy(tiled_df, *args):
        tile_assignment_counts.append(
            tiled_df.selectExpr("sum(size(tiles))").first()[0]
        )
        return original_links(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    pages = [
        generate_words(0, 170) + generate_words(seed, 30) for seed in range(1, 1001)
    ]
    texts = map(" ".join, pages + [replace_words(page, {185}) for page in pages[:20]])
    assert_rows_equal(
        cluster_near_duplicates(corpus(texts)),
        [(doc_id, doc_id % 1000, doc_id < 1000) for doc_id in range(1020)],
    )
    # The second round receives the near-duplicates, plus the few pages that share the first word after the template.
    assert (
        tile_assignment_counts[0] < 3 * len(pages)
        and tile_assignment_counts[1] < len(pages) / 10
    )


def test_handles_edge_case_texts(corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One!",
        "?!",
        "!?",
        "la " * 500,
        "la " * 450,
        "la " * 100,
    ]
    assert_rows_equal(
        cluster_near_duplicates(corpus(texts)), expected_rows(dict(enumerate(texts)))
    )


def test_keeps_one_complete_row_per_cluster(corpus):
    long_doc_words = generate_words(1, 400_000)
    short_text = text(2, 60)
    canonical_rows = [
        (3, " ".join(long_doc_words)),
        (5, short_text),
        (5, text(3, 60)),
        (None, text(4, 60)),
        (9, None),
    ]
    duplicate_rows = [
        (4, " ".join(replace_words(long_doc_words, range(0, 400_000, 1000)))),
        (5, short_text),
        (None, short_text),
        (10, ""),
    ]
    deduplicated_df = drop_near_duplicates(corpus(duplicate_rows + canonical_rows))
    assert deduplicated_df.columns == corpus([]).columns
    assert_rows_equal(deduplicated_df, corpus(canonical_rows).collect())


def test_handles_empty_corpus(corpus):
    assert drop_near_duplicates(corpus([])).collect() == []


def test_rejects_threshold_too_low_for_sketches():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityRule(threshold=0.3)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir), expected_rows(sample_texts)
    )
