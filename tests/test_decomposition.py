import numpy as np
import pytest
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.sql.functions import lit

from styledrift.operators import decomposition, features, moments
from tests.helpers import assert_rows_equal

FEATURE_NAMES = ["a", "b", "c"]


@pytest.fixture
def matrix(frame):
    return lambda rows: frame(
        np.array(rows, dtype=float).tolist(), "a double, b double, c double"
    )


@pytest.fixture(scope="module")
def correlated():
    rng = np.random.default_rng(0)
    return rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)) + [5, -2, 40]


def test_standardize_skips_centering_by_default_and_zeroes_constant_columns(matrix):
    df = matrix([[1, 5, -2], [2, 5, 0], [3, 5, 2]])
    assert_rows_equal(
        features.standardize(df, FEATURE_NAMES),
        [(1.0, 0.0, -1.0), (2.0, 0.0, 0.0), (3.0, 0.0, 1.0)],
    )
    assert_rows_equal(
        features.standardize(df, ["a"], center=True).select("a"),
        [(-1.0,), (0.0,), (1.0,)],
    )


def test_standardize_detects_constant_columns_despite_partial_aggregation_rounding(
    spark,
):
    constants = {f"c{i}": lit(i / 10) for i in range(1, 10)}
    df = spark.range(343, numPartitions=7).withColumns(constants).drop("id")
    assert_rows_equal(features.standardize(df, df.columns).distinct(), [[0.0] * 9])


def test_convert_vector_round_trip_is_lossless(frame):
    rows = [([0.0, -1e-300, float("inf")],)]
    vector_df = features.convert_vector(frame(rows, "v array<double>"), "v", "vector")
    assert features.convert_vector(vector_df, "v", "array").collect() == rows
    with pytest.raises(ValueError, match="'vector' or 'array'"):
        features.convert_vector(vector_df, "v", "list")


def test_moments_are_numerically_stable_with_large_offset(matrix, correlated):
    df = features.with_vector(matrix(correlated + 1e8), FEATURE_NAMES)
    for actual in (
        moments.compute_column_moments(df, FEATURE_NAMES),
        moments.compute_vector_moments(df, "features", 3),
    ):
        assert actual.n == 300
        assert actual.mean == pytest.approx(correlated.mean(axis=0) + 1e8, abs=1e-6)
        assert actual.covariance == pytest.approx(np.cov(correlated.T), rel=1e-6)


def test_group_of_identical_rows_has_exactly_zero_scatter(matrix):
    df = matrix([[0, 0.3, 7.1], [0, 0.9, 1.3]] + [[1, 0.1, 0.7]] * 1000)
    groups = moments.compute_grouped_moments(df, ["b", "c"], "a")
    assert groups[0].scatter.all() and not groups[1].scatter.any()
    assert (groups[0] + groups[1]).scatter == pytest.approx(
        moments.compute_column_moments(df, ["b", "c"]).scatter
    )


@pytest.mark.parametrize(
    ("energy", "threshold", "below", "reach"),
    [
        ([16, 4, 1], 0.95, 1, 2),
        ([2, 1, 1], 0.75, 1, 2),
        ([99, 1], 0.95, 1, 1),
        ([1, 1], 2, 2, 2),
        ([0, 0], 0.95, 1, 1),
    ],
)
def test_select_components(energy, threshold, below, reach):
    counts = [
        decomposition.select_components(np.array(energy), rule, threshold)
        for rule in ("below", "reach")
    ]
    assert counts == [below, reach]


def test_projection_matches_mllib_up_to_sign(matrix, correlated):
    df = features.convert_vector(
        features.with_vector(matrix(correlated), FEATURE_NAMES), "features", "vector"
    )
    scaled_df = (
        StandardScaler(inputCol="features", outputCol="scaled").fit(df).transform(df)
    )
    mllib_model = PCA(k=3, inputCol="scaled", outputCol="expected").fit(scaled_df)
    model = decomposition.fit_pca(df, FEATURE_NAMES, k=3)
    signs = np.sign(np.diag(model.axes @ mllib_model.pc.toArray()))
    rows = decomposition.project(mllib_model.transform(scaled_df), model).collect()
    assert decomposition.explained_ratios(model.energy) == pytest.approx(
        mllib_model.explainedVariance.toArray()
    )
    assert np.array([row.coords for row in rows]) == pytest.approx(
        np.array([row.expected for row in rows]) * signs
    )


def test_pca_is_invariant_to_feature_scale_and_partitioning(matrix, correlated):
    model = decomposition.fit_pca(matrix(correlated), FEATURE_NAMES)
    rescaled_df = matrix(correlated[::-1] * [1, 1000, 0.01]).repartition(5)
    assert decomposition.fit_pca(rescaled_df, FEATURE_NAMES).axes == pytest.approx(
        model.axes
    )
    assert (model.axes.max(axis=1) == np.abs(model.axes).max(axis=1)).all()


def test_svd_drops_zero_singular_values(spark, matrix):
    df = matrix([[1, 2, 0], [2, 4, 1], [4, 8, 0], [0, 0, 3]])
    assert len(decomposition.fit_svd(df, FEATURE_NAMES).energy) == 2
    assert (
        decomposition.singular_spectrum(
            spark, decomposition.fit_svd(df, FEATURE_NAMES, max_k=1)
        )
        .first()
        .ratio
        == 1
    )


def test_svd_factors_reconstruct_scaled_matrix(matrix, correlated):
    df = matrix(-correlated)
    model = decomposition.fit_svd(df, FEATURE_NAMES, threshold=2)
    rows = decomposition.with_left_singular_vectors(df, model).collect()
    u = np.array([row.u for row in rows])
    assert u.T @ u == pytest.approx(np.eye(3), abs=1e-9)
    assert u * np.sqrt(model.energy) @ model.axes == pytest.approx(
        np.array([row[:3] for row in rows]) * model.scale
    )
    assert u[:, 0].mean() > 0


def test_reloaded_model_preserves_projection_and_propagates_nulls(
    spark, frame, matrix, correlated
):
    model = decomposition.fit_pca(matrix(correlated), FEATURE_NAMES, k=2)
    loaded_model = decomposition.Components.from_frame(model.to_frame(spark))
    new_df = frame([(1.0, 2.0, 3.0), (1.0, None, 3.0)], "a double, b double, c double")
    expected = model.axes[:2] @ (model.scale * [1, 2, 3])
    assert_rows_equal(
        decomposition.project(new_df, loaded_model).select("coords"),
        [(expected,), ([None, None],)],
    )
