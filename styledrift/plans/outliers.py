"""Outlier study: compute the SVD of the scaled catalogue and list the noise-like tracks."""

from pyspark.sql import DataFrame, SparkSession

from styledrift.functions.vectors import unpack_vector
from styledrift.operators.decomposition import (
    MAX_SINGULAR_VALUES,
    OUTLIER_CUTOFF,
    VARIANCE_THRESHOLD,
    Components,
    with_left_singular_vectors,
    loadings,
    find_lowest_outliers,
    project,
    singular_spectrum,
    svd_from_moments,
)
from styledrift.operators.sampling import TRACK_KEY, sample_approx_n
from styledrift.plans.catalogue import load_catalogue
from styledrift.plans.reports import Reports, write_reports
from styledrift.schemas import FEATURES

# Columns needed to manually verify that an outlier is noise.
_OUTLIER_COLUMNS = (
    "id",
    "name",
    "artists",
    "first_component",
    "loudness",
    "time_signature",
    "energy",
    "danceability",
)


def score_sample(tracks: DataFrame, model: Components, n: int = 1000) -> DataFrame:
    """Sample about ``n`` rows of the stored table ``model`` was fitted on and return their first two component scores."""
    sampled = sample_approx_n(tracks, n, key=TRACK_KEY, n_rows=model.n_rows)
    return project(sampled, model, n=2).select(
        "id", *unpack_vector("coords", ("dim1", "dim2"))
    )


def find_outliers(
    spark: SparkSession,
    source: str,
    output: str,
    cutoff: float = OUTLIER_CUTOFF,
    threshold: float = VARIANCE_THRESHOLD,
    max_k: int = MAX_SINGULAR_VALUES,
) -> Reports:
    """Detect outliers in a clean catalogue using SVD.

    Writes the singular value ``spectrum``, the retained components' ``loadings``, every track's
    ``left_vectors`` row, a ``sample`` for plotting and the ten lowest-scoring ``outliers``.
    """
    tracks, moments = load_catalogue(spark, source)
    model = svd_from_moments(moments, FEATURES, threshold, max_k)
    return write_reports(
        output,
        {
            "spectrum": singular_spectrum(spark, model),
            "loadings": loadings(spark, model),
            "left_vectors": with_left_singular_vectors(tracks, model).select("id", "u"),
            "sample": score_sample(tracks, model),
            "outliers": find_lowest_outliers(tracks, model, cutoff).select(
                "rank", *_OUTLIER_COLUMNS
            ),
        },
    )
