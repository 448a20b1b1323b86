import math
import zlib
from collections import Counter

import numpy as np
import pytest

from styledrift.llm import queries
from styledrift.llm.sharding import (
    draw_without_replacement,
    sample_allocation_row,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, text


def assert_shards_balanced_and_contiguous(rows, n_shards):
    expected_positions = [(i % n_shards, i // n_shards) for i in range(len(rows))]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_positions)


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    category_sizes = np.array([3, 0, 2, 4])
    draw_counts = Counter(
        tuple(draw_without_replacement(rng, category_sizes, 4)) for _ in range(10_000)
    )
    for draw, count in draw_counts.items():
        assert count / 10_000 == pytest.approx(
            math.prod(map(math.comb, category_sizes, draw)) / math.comb(9, 4), abs=0.015
        )


def test_draws_from_large_population_have_expected_stddev():
    rng = np.random.default_rng(0)
    category_sizes = np.array([5 * 10**10] * 2)
    draws = [
        draw_without_replacement(rng, category_sizes, 5 * 10**10)[0]
        for _ in range(1000)
    ]
    assert np.std(draws) == pytest.approx(math.sqrt(10**11) / 4, rel=0.1)


def test_separately_sampled_allocation_rows_match_marginal_totals():
    source_sizes = np.array([7, 0, 3 * 10**9, 12, 1])
    target_sizes = np.array([10**9 + 7, 10**9 + 7, 10**9 + 6])
    matrix = np.array(
        [
            sample_allocation_row(source, source_sizes, target_sizes, seed=-1)
            for source in range(len(source_sizes))
        ]
    )
    assert matrix.min() == 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        source_sizes.tolist(),
        target_sizes.tolist(),
    )


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    def shuffle(n_partitions, seed):
        docs = spark.range(9001, numPartitions=n_partitions).selectExpr(
            "id AS doc_id", "'one text for all' AS text"
        )
        return sorted(
            shuffle_into_shards(docs, 3, seed)
            .select("document.doc_id", "shard", "slot")
            .collect()
        )

    rows = shuffle(1, seed=1)
    assert rows == shuffle(7, seed=1) != shuffle(7, seed=2)
    assert_shards_balanced_and_contiguous(rows, 3)
    cell_counts = Counter(
        (row.doc_id * 10 // 9001, row.shard, row.slot * 10 // 3001) for row in rows
    )
    chi_squared = sum((count - 30) ** 2 / 30 for count in cell_counts.values())
    assert len(cell_counts) == 300 and chi_squared == pytest.approx(
        9 * 29, abs=4 * math.sqrt(2 * 9 * 29)
    )


@pytest.mark.parametrize("n_copies", [900, 3000])
def test_duplicate_rows_are_shuffled_uniformly(spark, n_copies):
    doc_id_expr = f"IF(id < {n_copies}, NULL, id) AS doc_id"
    shuffled_df = shuffle_into_shards(
        spark.range(3 * n_copies).selectExpr(doc_id_expr, "'one text for all' AS text"),
        3,
    )
    rows = sorted(
        shuffled_df.selectExpr(
            "shard", "slot", "document.doc_id IS NULL AS is_copy"
        ).collect()
    )
    assert_shards_balanced_and_contiguous(rows, 3)
    is_copy = np.array([row.is_copy for row in rows])
    assert is_copy.sum() == n_copies
    assert is_copy.reshape(9, -1).mean(axis=1) == pytest.approx(1 / 3, abs=0.1)
    assert (is_copy[1:] & is_copy[:-1]).mean() == pytest.approx(1 / 9, abs=0.02)


@pytest.mark.parametrize("n_shards", [1, 4, 40])
def test_write_shards_preserves_edge_case_rows(spark, corpus, tmp_path, n_shards):
    docs = corpus(
        [
            *EDGE_CASE_TEXTS,
            text(1, 200_000),
            (None, None, None, None),
            (1, "twice"),
            (1, "twice"),
        ]
    )
    write_shards(shuffle_into_shards(docs, n_shards), f"{tmp_path}/shards")
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert_shards_balanced_and_contiguous(rows, n_shards)
    assert_rows_equal([row.document for row in rows], docs.collect())


def test_handles_empty_corpus_and_rejects_zero_shards(corpus):
    assert shuffle_into_shards(corpus([]), 4).collect() == []
    with pytest.raises(ValueError, match="n_shards"):
        shuffle_into_shards(corpus([]), 0)


def test_query_returns_balanced_shards_with_expected_sizes_and_checksums(
    spark, sample_dir, sample_texts
):
    rows = queries.shuffled_shards(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    encoded_texts = {
        doc_id: content.encode() for doc_id, content in sample_texts.items()
    }
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content), "rows")
        for doc_id, content in encoded_texts.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
