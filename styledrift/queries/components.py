"""PCA and SVD queries over the catalogue's scaled, uncentred features."""

from pyspark.sql import DataFrame, SparkSession

from styledrift.functions.dates import decade_of
from styledrift.functions.vectors import unpack_vector
from styledrift.operators import decomposition
from styledrift.operators.cleaning import clean_tracks
from styledrift.operators.decomposition import (
    MAX_SINGULAR_VALUES,
    Components,
    fit_pca,
    fit_svd,
)
from styledrift.operators.features import filter_finite
from styledrift.operators.moments import compute_correlations, compute_vector_moments
from styledrift.plans.outliers import find_outliers, score_sample
from styledrift.schemas import EMBEDDING_WIDTH, FEATURES
from styledrift.sources.tables import read_table, sink_parquet, table_path
from styledrift.sources.workspace import scratch_path


def _read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks")


def _project_to_columns(tracks: DataFrame, model: Components) -> DataFrame:
    """Project tracks to ``pc1`` through ``pc11``, null beyond the retained components. The last component is never retained."""
    column_names = (f"pc{i}" for i in range(1, len(FEATURES)))
    return decomposition.project(tracks, model).select(
        "id", "year", *unpack_vector("coords", column_names)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of each pair of unscaled features."""
    return compute_correlations(_read_tracks(spark, data_dir), FEATURES)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal component's explained variance and whether it is retained."""
    return decomposition.explained_variance(
        spark, fit_pca(_read_tracks(spark, data_dir), FEATURES)
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings of each retained principal component."""
    return decomposition.loadings(
        spark, fit_pca(_read_tracks(spark, data_dir), FEATURES)
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each track onto the retained principal components."""
    tracks = _read_tracks(spark, data_dir)
    return _project_to_columns(tracks, fit_pca(tracks, FEATURES))


def project_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the catalogue's PCA model, then reload it to project the cleaned raw export into the same space."""
    model_df = sink_parquet(
        fit_pca(_read_tracks(spark, data_dir), FEATURES).to_frame(spark),
        scratch_path(spark, "model"),
    )
    new_tracks = filter_finite(
        clean_tracks(read_table(spark, data_dir, "raw_tracks")), FEATURES
    )
    return _project_to_columns(new_tracks, Components.from_frame(model_df))


def pca_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare explained variance ratios and component alignment with and without noise-like tracks to check for bias."""
    return decomposition.outlier_influence(_read_tracks(spark, data_dir), FEATURES)


def pca_variance_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the variance and dimensionality of each decade's track features."""
    tracks = _read_tracks(spark, data_dir).withColumn("decade", decade_of("year"))
    return decomposition.variance_by_group(tracks, FEATURES, "decade")


def svd_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest singular values, their shares and whether each is retained."""
    return decomposition.singular_spectrum(
        spark, fit_svd(_read_tracks(spark, data_dir), FEATURES)
    )


def svd_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings of each retained right singular vector."""
    return decomposition.loadings(
        spark, fit_svd(_read_tracks(spark, data_dir), FEATURES)
    )


def svd_left_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's row of the left singular matrix U, null beyond the retained components."""
    tracks = _read_tracks(spark, data_dir)
    column_names = (f"u{i}" for i in range(1, MAX_SINGULAR_VALUES + 1))
    return decomposition.with_left_singular_vectors(
        tracks, fit_svd(tracks, FEATURES)
    ).select("id", *unpack_vector("u", column_names))


def svd_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 1,000 tracks and project them onto the first two SVD components for a scatter plot."""
    tracks = _read_tracks(spark, data_dir)
    return score_sample(tracks, fit_svd(tracks, FEATURES))


def find_svd_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outlier job and return the ten noise-like tracks with the lowest first-component scores."""
    return find_outliers(
        spark, table_path(data_dir, "tracks"), scratch_path(spark, "outliers")
    )["outliers"]


def wide_vector_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal component variances and singular values of the scaled 64-dimensional embeddings."""
    moments = compute_vector_moments(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_WIDTH
    )
    return decomposition.full_spectrum(spark, moments)
