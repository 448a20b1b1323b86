"""Novelty study: estimate an intervention's effect on track counts by distance from the era centroid."""

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from styledrift.operators.bands import Banding, band_series, count_bands, pivot_bands
from styledrift.operators.bayesian import posterior_effects, posterior_values
from styledrift.operators.centroids import (
    RECENT,
    Era,
    era_centroids,
    compute_displacement,
    compute_trajectory,
)
from styledrift.operators.decomposition import project
from styledrift.operators.features import convert_vector, vector_width
from styledrift.operators.intervention import (
    INTERVAL,
    InterventionDesign,
    interval_quantiles,
)
from styledrift.operators.novelty import get_most_typical, with_distance
from styledrift.operators.regression import fit_effects, fit_values
from styledrift.plans.catalogue import ReductionConfig, load_catalogue
from styledrift.plans.reports import Reports, log_input, write_reports
from styledrift.sources.versioned import read_current

# Point estimate and interval columns of the effects report.
ESTIMATE_COLUMNS = (
    "level",
    "level_lower",
    "level_upper",
    "slope",
    "slope_lower",
    "slope_upper",
)


@dataclass(frozen=True)
class Study:
    """Era, banding and model settings. ``bayesian`` uses posterior sampling instead of least squares."""

    era: Era = RECENT
    banding: Banding = Banding()
    design: InterventionDesign = InterventionDesign()
    interval: float = INTERVAL
    bayesian: bool = False

    def __post_init__(self):
        # Validate the interval up front to fail before any table scans.
        interval_quantiles(self.interval)


def _run_study(
    vectors: DataFrame,
    vector: str,
    width: int,
    output: str,
    study: Study,
    **extra_reports: DataFrame
) -> Reports:
    """Compute centroids, count bands and fit effects. Each step reads the previous step's materialized output."""
    reports = write_reports(
        output,
        {
            "centroids": era_centroids(vectors, vector, width, study.era),
            **extra_reports,
        },
    )
    centroids = reports["centroids"]

    scored = with_distance(vectors, centroids, vector, width)
    display_columns = [
        name
        for name in ("id", "name", "artists", "year", "distance")
        if name in scored.columns
    ]
    reports |= write_reports(
        output,
        {
            "band_counts": count_bands(scored, banding=study.banding),
            "most_typical": get_most_typical(scored.select(*display_columns)),
            "trajectory": compute_trajectory(centroids),
            "movement": compute_displacement(centroids),
        },
    )

    counts = reports["band_counts"]
    series = band_series(counts, ["distance_bin"], study.banding.max_bin)
    effects_fn, values_fn = (
        (posterior_effects, posterior_values)
        if study.bayesian
        else (fit_effects, fit_values)
    )
    return reports | write_reports(
        output,
        {
            "band_counts_wide": pivot_bands(counts, max_bin=study.banding.max_bin),
            "effects": effects_fn(
                series, ["distance_bin"], study.design, study.interval
            ),
            "fitted": values_fn(series, ["distance_bin"], study.design, study.interval),
        },
    )


def study_vectors(
    spark: SparkSession,
    source: str,
    output: str,
    study: Study = Study(),
    vector: str = "coords",
) -> Reports:
    """Run the study on a stored table with ``id``, ``year`` and a column of arrays or MLlib vectors.

    Writes the ``centroids`` with their ``trajectory`` and ``movement``, the 20 ``most_typical`` tracks, the
    ``band_counts`` and ``band_counts_wide``, and each band's ``effects`` and ``fitted`` values with their components.
    """
    vectors = read_current(spark, source)
    log_input(source, vectors.count())
    if isinstance(vectors.schema[vector].dataType, VectorUDT):
        vectors = convert_vector(vectors, vector, "array")
    return _run_study(vectors, vector, vector_width(vectors, vector), output, study)


def study_catalogue(
    spark: SparkSession,
    source: str,
    output: str,
    study: Study = Study(),
    reduction: ReductionConfig = ReductionConfig(),
) -> Reports:
    """Project a clean catalogue onto its principal components and run the study on the projections.

    Writes ``explained_variance`` and ``loadings`` in addition to the reports of ``study_vectors``.
    """
    tracks, moments = load_catalogue(spark, source)
    model = reduction.fit(moments)
    return _run_study(
        project(tracks, model),
        "coords",
        model.kept,
        output,
        study,
        **reduction.reports(spark, model)
    )


def with_band_sizes(effects: DataFrame, band_counts: DataFrame) -> DataFrame:
    """Add ``n_tracks``, the sum of each band's yearly counts, to the effects."""
    sizes = band_counts.groupBy("distance_bin").agg(
        F.sum("track_count").alias("n_tracks")
    )
    return sizes.join(effects, "distance_bin")
