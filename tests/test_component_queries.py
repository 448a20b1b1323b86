"""Compare the PCA and SVD queries with NumPy decompositions of the full matrix."""

import numpy as np

from styledrift.queries import components
from styledrift.schemas import FEATURES
from tests import brute_force
from tests.helpers import assert_duplicates_sampled_together, assert_rows_equal, run_sql


def pad_with_nulls(values, width):
    return [*values, *[None] * width][:width]


def compute_explained_variance(eigenvalues):
    """Return ``(component, ratio, cumulative)`` for each eigenvalue, or an empty list if all are zero."""
    ratios = eigenvalues / eigenvalues.sum() if eigenvalues.any() else np.empty(0)
    return list(zip(range(1, len(eigenvalues) + 1), ratios, ratios.cumsum()))


def weights(axes):
    return [
        (component, *loading)
        for component, axis in enumerate(axes, 1)
        for loading in zip(FEATURES, axis)
    ]


def test_pca_explained_variance(result_of, data_dir):
    x = brute_force.features(data_dir).values
    variances, _ = brute_force.compute_pca(x * brute_force.unit_scale(x))
    k = brute_force.n_components_for_threshold(variances)
    expected = [
        (n, variances[n - 1], *ratios, n < k or n == 1, n <= k)
        for n, *ratios in compute_explained_variance(variances)
    ]
    assert_rows_equal(result_of(components.pca_explained_variance), expected)


def test_pca_loadings(result_of, data_dir):
    axes = brute_force.select_principal_axes(brute_force.features(data_dir).values)
    assert_rows_equal(result_of(components.pca_loadings), weights(axes))


def test_pca_projection(result_of, data_dir):
    ids, years, x = brute_force.features(data_dir)
    expected = [
        (*key, *pad_with_nulls(coords, 11))
        for *key, coords in zip(ids, years, brute_force.project(x, x))
    ]
    assert_rows_equal(result_of(components.pca_projection), expected)


def test_project_new_tracks(result_of, data_dir):
    ids, years, x = brute_force.cleaned_features(data_dir)
    projected = brute_force.project(x, fitted_to=brute_force.features(data_dir).values)
    expected = [
        (*key, *pad_with_nulls(coords, 11))
        for *key, coords in zip(ids, years, projected)
    ]
    assert_rows_equal(result_of(components.project_new_tracks), expected)


def test_pca_without_outliers(spark, full_dir):
    x = brute_force.features(full_dir).values
    inliers = x[
        (x * brute_force.unit_scale(x)) @ brute_force.compute_svd(x)[1][0] >= 7.5
    ]
    (var_all, axes), (var_inliers, inlier_axes) = (
        brute_force.compute_pca(rows * brute_force.unit_scale(rows))
        for rows in (x, inliers)
    )
    expected = [
        (
            i + 1,
            var_all[i] / var_all.sum(),
            var_inliers[i] / var_inliers.sum(),
            abs(axes[i] @ inlier_axes[i]),
            len(x) - len(inliers),
        )
        for i in range(12)
    ]
    assert len(inliers) < len(x)
    assert_rows_equal(components.pca_without_outliers(spark, full_dir), expected)


def test_pca_without_outliers_when_all_rows_are_outliers(spark, single_row_dir):
    expected = [(n, None, None, None, 1) for n in range(1, 13)]
    assert_rows_equal(components.pca_without_outliers(spark, single_row_dir), expected)


def test_pca_variance_by_decade(result_of, data_dir):
    _, years, x = brute_force.features(data_dir)
    expected = []
    for decade in set(years // 10 * 10):
        rows = (x * brute_force.unit_scale(x))[years // 10 * 10 == decade]
        metrics = [None] * 4
        if np.ptp(rows, axis=0).any():
            v, _ = brute_force.compute_pca(rows)
            metrics = [
                v.sum(),
                v[0] / v.sum(),
                brute_force.n_components_for_threshold(v),
                v.sum() ** 2 / (v @ v),
            ]
        expected.append((decade, len(rows), *metrics))
    assert_rows_equal(result_of(components.pca_variance_by_decade), expected)


def test_svd_spectrum(result_of, data_dir):
    values, _ = brute_force.compute_svd(brute_force.features(data_dir).values)
    k = brute_force.n_components_for_threshold(values**2)
    expected = [
        (n, values[n - 1], *ratios, n <= k)
        for n, *ratios in compute_explained_variance(values**2)
    ]
    assert_rows_equal(result_of(components.svd_spectrum), expected)


def test_svd_loadings(result_of, data_dir):
    values, axes = brute_force.compute_svd(brute_force.features(data_dir).values)
    assert_rows_equal(
        result_of(components.svd_loadings),
        weights(axes[: brute_force.n_components_for_threshold(values**2)]),
    )


def test_svd_left_vectors(result_of, data_dir):
    ids, _, x = brute_force.features(data_dir)
    values, axes = brute_force.compute_svd(x)
    u = ((x * brute_force.unit_scale(x)) @ axes.T / values)[
        :, : brute_force.n_components_for_threshold(values**2)
    ]
    expected = [(track_id, *pad_with_nulls(row, 10)) for track_id, row in zip(ids, u)]
    assert_rows_equal(result_of(components.svd_left_vectors), expected, tolerance=1e-11)


def test_svd_scatter_sample(result_of, data_dir):
    ids, _, x = brute_force.features(data_dir)
    scores = dict(
        zip(ids, (x * brute_force.unit_scale(x)) @ brute_force.compute_svd(x)[1].T)
    )
    sampled_rows = result_of(components.svd_scatter_sample).collect()
    assert_rows_equal(
        sampled_rows,
        [(row.id, *pad_with_nulls(scores[row.id], 2)) for row in sampled_rows],
    )
    assert_duplicates_sampled_together(
        [row.id for row in sampled_rows], ids, fraction=1000 / max(len(ids), 1000)
    )


def test_find_svd_outliers(result_of, data_dir):
    ids, _, x = brute_force.features(data_dir)
    values, axes = brute_force.compute_svd(x)
    scores = (x * brute_force.unit_scale(x)) @ axes[0] if len(axes) else []
    outliers = sorted(pair for pair in zip(scores, ids) if pair[0] < 7.5)[:10]
    track_details = run_sql(
        data_dir,
        "SELECT id, name, artists, loudness, time_signature, energy, danceability FROM tracks",
    )
    tracks = {row[0]: row for row in track_details.rows}
    expected = [
        (n, *tracks[key][:3], score / values[0], *tracks[key][3:])
        for n, (score, key) in enumerate(outliers, 1)
    ]
    assert_rows_equal(result_of(components.find_svd_outliers), expected)


def test_wide_vector_spectrum(result_of, data_dir):
    embedding_rows = run_sql(
        data_dir, "SELECT embedding FROM embeddings WHERE len(embedding) = 64"
    ).rows
    x = np.array([row[0] for row in embedding_rows], dtype=float).reshape(-1, 64)
    x = x[np.isfinite(x).all(axis=1)]
    scaled = x * brute_force.unit_scale(x)
    variances, _ = brute_force.compute_pca(scaled)
    values = [*np.linalg.svd(scaled, compute_uv=False), *[0.0] * 64]
    expected = [
        (n, variances[n - 1], *ratios, values[n - 1])
        for n, *ratios in compute_explained_variance(variances)
    ]
    assert_rows_equal(result_of(components.wide_vector_spectrum), expected)
