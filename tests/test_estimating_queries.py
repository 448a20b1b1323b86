"""Test that sampling and sketch queries stay within their error bounds of the exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import array, array_compact, col, to_json, when

from styledrift.functions.hashing import hash_to_uniform
from styledrift.operators import itemsets
from styledrift.queries import charts, drift, genres
from styledrift.queries.charts_sql import POPULARITY_BINS, RELEASE_DATE_SEGMENTS
from styledrift.queries.drift_sql import CENTROID_DISTANCES
from styledrift.queries.genres_sql import FREQUENT_GENRE_SETS
from tests import brute_force
from tests.helpers import (
    assert_duplicates_sampled_together,
    assert_matches_sql,
    assert_rows_equal,
    assert_sample_of,
    run_sql,
)


def test_track_sample(spark, result_of, data_dir):
    tracks = run_sql(
        data_dir, "SELECT id, name, artists, year, popularity FROM tracks"
    ).rows
    sampled_rows = result_of(charts.track_sample).collect()
    assert_duplicates_sampled_together(sampled_rows, tracks, 0.1)
    for year in {track[3] for track in tracks}:
        assert_duplicates_sampled_together(
            *(
                [row for row in rows if row[3] == year]
                for rows in (sampled_rows, tracks)
            ),
            0.1,
        )
    assert Counter(charts.track_sample(spark, data_dir).collect()) == Counter(
        sampled_rows
    )


def test_track_sample_is_stable_after_repartitioning(spark, sample_dir, tmp_path):
    tracks = spark.read.parquet(f"{sample_dir}/tracks.parquet")
    tracks.repartition(3).write.parquet(f"{tmp_path}/tracks.parquet")
    sampled_rows = charts.track_sample(spark, sample_dir).collect()
    assert_rows_equal(charts.track_sample(spark, str(tmp_path)), sampled_rows)
    assert_sample_of(
        [row.id for row in sampled_rows], [row.id for row in tracks.collect()], 0.1
    )


def test_projection_sample(result_of, data_dir):
    sql = "SELECT id, cluster, coords[1], coords[2], coords[3] FROM track_vectors WHERE cluster IS NOT NULL"
    sampled_rows = result_of(charts.projection_sample).collect()
    assert_duplicates_sampled_together(
        [row[:5] for row in sampled_rows], run_sql(data_dir, sql).rows, 0.1
    )
    cluster_sizes = Counter(row.cluster for row in sampled_rows)
    top_clusters = sorted(
        cluster_sizes, key=lambda cluster: (-cluster_sizes[cluster], cluster)
    )[:4]
    assert all(
        row.category == (row.cluster if row.cluster in top_clusters else "Others")
        for row in sampled_rows
    )


@pytest.mark.parametrize(
    ("query", "sql", "label"),
    [
        pytest.param(
            charts.projection_sample_by_date,
            RELEASE_DATE_SEGMENTS,
            "segment_label",
            id="date",
        ),
        pytest.param(
            charts.projection_sample_by_popularity,
            POPULARITY_BINS,
            "bin_label",
            id="popularity",
        ),
    ],
)
def test_projection_samples_derive_categories_from_sampled_rows(
    spark, full_dir, tmp_path, query, sql, label
):
    ids, _, x = brute_force.features(full_dir)
    coords = dict(zip(ids, brute_force.project(x, x)))
    sample_df = query(spark, full_dir)
    sampled_ids = [row.id for row in sample_df.collect()]
    assert_duplicates_sampled_together(sampled_ids, ids, 0.1)
    assert_rows_equal(
        sample_df.select("id", "x", "y", "z"),
        [(key, *coords[key][:3]) for key in sampled_ids],
    )
    sample_df.write.parquet(f"{tmp_path}/tracks.parquet")
    categories = run_sql(tmp_path, f"SELECT id, {label} FROM ({sql})")
    assert_rows_equal(sample_df.select("id", "category"), categories.rows)


def test_approx_distance_quantiles(result_of, data_dir):
    sql = f"SELECT year, list(distance ORDER BY distance) FROM ({CENTROID_DISTANCES}) GROUP BY year"
    exact = dict(run_sql(data_dir, sql).rows)
    rows = result_of(drift.approx_distance_quantiles).collect()
    assert {row.year: row.n_rows for row in rows} == {
        year: len(distances) for year, distances in exact.items()
    }
    for row in rows:
        for percentile in (10, 50, 90, 99):
            min_rank = max(math.floor((percentile / 100 - 0.002) * row.n_rows), 1)
            max_rank = min(
                math.ceil((percentile / 100 + 0.002) * row.n_rows), row.n_rows
            )
            assert (
                exact[row.year][min_rank - 1] - 1e-9
                <= row[f"p{percentile}"]
                <= exact[row.year][max_rank - 1] + 1e-9
            )


def test_approx_artists_per_year(result_of, data_dir):
    tracks = run_sql(data_dir, "SELECT year, artists FROM tracks").rows
    rows = result_of(drift.approx_artists_per_year).collect()
    assert {row.year: row.n_rows for row in rows} == Counter(year for year, _ in tracks)
    for row in rows:
        for column, lookback in (
            ("artists_cohort", 0),
            ("artists_recent", 2),
            ("artists_history", math.inf),
        ):
            exact = len(
                {
                    artists
                    for year, artists in tracks
                    if row.year - lookback <= year <= row.year
                }
            )
            assert row[column] == pytest.approx(exact, rel=0.03, abs=1)


def test_approx_frequent_genre_sets_is_exact_below_sample_size(result_of, data_dir):
    sql = f"SELECT tags, n_tags, support FROM ({FREQUENT_GENRE_SETS})"
    assert_matches_sql(result_of(genres.approx_frequent_genre_sets), data_dir, sql)


def test_approx_frequent_genre_sets_stays_within_error_bounds_when_sampling(
    spark, tmp_path, monkeypatch
):
    # The tags are synthetic. Each list also gets a unique tag so that no rows are merged as duplicates.
    tag_supports = {"rare": 0.0039, "near": 0.0061, "common": 0.08, "usual": 0.09}
    tags = [
        when(hash_to_uniform("id", seed=seed) < tag_supports[tag], tag)
        for seed, tag in enumerate(tag_supports)
    ]
    genres_json = to_json(array_compact(array(col("id").cast("string"), *tags)))
    spark.range(700_000).select(genres_json.alias("genres")).write.parquet(
        f"{tmp_path}/genre_tracks.parquet"
    )
    original_frequent_itemsets = itemsets.frequent_itemsets
    sample_sizes = []

    def spy_frequent_itemsets(baskets, min_support):
        sample_sizes.append(itemsets.count_baskets(baskets))
        return original_frequent_itemsets(baskets, min_support)

    monkeypatch.setattr(itemsets, "frequent_itemsets", spy_frequent_itemsets)
    actual = {
        row.tags: row.support
        for row in genres.approx_frequent_genre_sets(spark, str(tmp_path)).collect()
    }
    assert sample_sizes == [pytest.approx(340_000, rel=0.01)]
    assert actual == pytest.approx(
        {"near": 0.0061, "common": 0.08, "usual": 0.09, "common , usual": 0.0072},
        rel=0.2,
    )
