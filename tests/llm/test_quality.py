"""Tests for quality filtering. The low-quality texts in this file are synthetic."""

import numpy as np
import pytest

from styledrift.llm import covariance, queries
from styledrift.llm.quality import (
    STATISTICS,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from styledrift.llm.scratch import scratch_tables
from styledrift.llm.tables import read_corpus_table
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, text


def make_table_like_text(seed):
    return " | ".join(generate_words(seed, 60))


def test_statistics_match_brute_force_without_python_udfs_or_shuffles(spark, frame):
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(list("ab#é𝄞   \n\n\r"), length))
        for length in rng.integers(80, size=300)
    ]
    texts += [*EDGE_CASE_TEXTS, f"a b c {text(1, 200_000)} a b c", "la " * 100_000]
    checkpointed_df = frame(enumerate(texts), "doc_id int, text string").checkpoint()
    stats_df = compute_text_statistics(checkpointed_df).select("doc_id", *STATISTICS)
    assert_rows_equal(
        stats_df,
        [
            (doc_id, *brute_force.text_statistics(content))
            for doc_id, content in enumerate(texts)
        ],
    )
    assert not any(
        node in get_physical_plan(stats_df) for node in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "expected"), [(0.975, 4, 11.1433), (0.5, 1, 0.4549)]
)
def test_chi_squared_quantiles(probability, degrees, expected):
    assert covariance.chi_squared_quantile(probability, degrees) == pytest.approx(
        expected, abs=1e-4
    )


def test_robust_covariance_tolerates_one_third_outliers_per_group(spark, frame):
    rng = np.random.default_rng(0)
    true_params = {
        1: ([0, 50], [[400, 300], [300, 400]]),
        2: ([-70, 0], [[100, -60], [-60, 900]]),
    }
    rows = [
        (group, *point)
        for group, (mean, cov) in true_params.items()
        for point in [
            *rng.multivariate_normal(mean, cov, 4000),
            *rng.normal([120, -120], 15, (2000, 2)),
        ]
    ]
    with scratch_tables(spark, "test") as store:
        points = frame(rows, "group int, x0 double, x1 double")
        estimates = covariance.fit_robust_covariance(
            points, covariance.FeatureSpace(2), 0.6, store
        ).collect()
    assert sorted(row.group for row in estimates) == [1, 2]
    for row in estimates:
        mean, ((a, b), (_, c)) = true_params[row.group]
        assert [row.m0, row.m1] == pytest.approx(mean, abs=1.5)
        assert [row.c0_0, row.c0_1, row.c1_1] == pytest.approx([a, b, c], rel=0.2)
        assert row.log_det == pytest.approx(np.log(row.c0_0 * row.c1_1 - row.c0_1**2))


def test_outliers_are_detected_per_source(corpus):
    accepted_rows = [(seed, text(seed, 60), "en", "web") for seed in range(150)]
    accepted_rows += [
        (seed, make_table_like_text(seed), "en", "tables") for seed in range(200, 240)
    ]
    accepted_rows += [
        (seed, make_table_like_text(seed), None, None) for seed in range(300, 340)
    ]
    accepted_rows += [
        (400, text(1, 100_000), "en", "web"),
        (None, text(2, 50), "xx", "rare"),
        accepted_rows[0],
    ]
    rejected_rows = [
        (seed, make_table_like_text(seed), "en", "web") for seed in range(200, 220)
    ]
    rejected_rows += [
        (500, text(3, 60), "en", "tables"),
        (501, make_table_like_text(4), "xx", "rare"),
        (502, None, None, None),
    ]
    rejected_rows += [
        (503, text(5, 49), "en", "web"),
        (504, f"{text(6, 26)} {text(7, 49)} {text(6, 26)}", "en", "web"),
    ]
    filtered_df = drop_low_quality(corpus(accepted_rows + rejected_rows))
    assert filtered_df.columns == corpus([]).columns
    assert_rows_equal(filtered_df, corpus(accepted_rows).collect())


def test_keeps_identical_documents_exactly_at_repetition_limit(corpus):
    half_repeated = f"{text(1, 25)} {text(2, 50)} {text(1, 25)}"
    quality_df = evaluate_quality(corpus([half_repeated] * 40 + [""])).select(
        "base_failed", "kept", "distance"
    )
    assert_rows_equal(
        quality_df, [(False, True, 0.0)] * 40 + [(True, False, None)], tolerance=1e-6
    )


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_handles_corpus_without_valid_documents(corpus, texts):
    assert [row.kept for row in evaluate_quality(corpus(texts)).collect()] == [
        False
    ] * len(texts)


def test_rejects_support_fraction_below_half():
    with pytest.raises(ValueError, match="support"):
        QualityRules(support=0.3)


def test_query_matches_held_out_labels(spark, sample_dir, sample_texts):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    expected = [
        (doc_id, *brute_force.text_statistics(content))
        for doc_id, content in sample_texts.items()
    ]
    assert_rows_equal(quality_df.select("doc_id", *STATISTICS), expected)
    labelled_df = quality_df.filter("NOT base_failed").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert_rows_equal(
        labelled_df.select("quality", "kept").distinct(), [(0, False), (1, True)]
    )
