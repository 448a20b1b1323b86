"""Robustness study: test the sensitivity of the novelty study's effects to its parameters.

All parameter combinations share three scans of the catalogue. A lower-dimensional projection is a prefix of a
higher-dimensional one, so one projection and one sum per year cover the whole grid, and all of a row's distances
are computed in the same pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from styledrift.functions.vectors import elements_sql, squared_distance_sql
from styledrift.operators.bands import Banding
from styledrift.operators.centroids import (
    COHORT,
    HISTORY,
    RECENT,
    Era,
    centroids_per_era,
    sum_vectors_by_period,
)
from styledrift.operators.decomposition import project
from styledrift.operators.intervention import InterventionDesign
from styledrift.operators.joins import lookup_join
from styledrift.operators.regression import fit_effects
from styledrift.plans.catalogue import ReductionConfig, load_catalogue
from styledrift.plans.novelty import ESTIMATE_COLUMNS
from styledrift.plans.reports import Reports, write_reports

_SETTING_COLUMNS = ("n_components", "baseline", "band_width")
_SERIES_KEYS = (*_SETTING_COLUMNS, "bin_index")


@dataclass(frozen=True)
class ParameterGrid:
    """Parameter values to combine. ``designs`` maps names to model designs, which usually differ in their events."""

    n_components: Sequence[int] = (3, 6, 9, 12)
    eras: Sequence[Era] = (COHORT, HISTORY, RECENT)
    band_widths: Sequence[float] = (0.5, 1.0, 2.0)
    designs: Mapping[str, InterventionDesign] = field(
        default_factory=lambda: {"peaks": InterventionDesign()}
    )


def _count_bands(vectors: DataFrame, width: int, grid: ParameterGrid) -> DataFrame:
    """Compute ``track_count`` per year and modelled band for every parameter combination."""
    centroids = centroids_per_era(
        sum_vectors_by_period(vectors, "coords", width), width, set(grid.eras)
    )
    joined = lookup_join(vectors, centroids, ["year"]).select(
        "year", "coords", inline("eras")
    )
    squared_exprs = {
        n: squared_distance_sql(elements_sql("coords", n), elements_sql("centroid", n))
        for n in grid.n_components
    }
    distance_structs = (
        f"struct({n} AS n_components, sqrt({expr}) AS distance)"
        for n, expr in squared_exprs.items()
    )
    distances = joined.selectExpr(
        "year", "baseline", f"inline(array({', '.join(distance_structs)}))"
    )
    bandings = {
        f"band_{i}": Banding(band_width)
        for i, band_width in enumerate(set(grid.band_widths))
    }
    keys = ("year", "baseline", "n_components")
    # Group by all band widths at once so that only the aggregated counts, not the input rows, are exploded per width.
    joint_counts = distances.groupBy(
        *keys,
        *(banding.band("distance").alias(name) for name, banding in bandings.items()),
    ).count()
    band_structs = (
        struct(
            lit(float(banding.width)).alias("band_width"),
            col(name).try_cast("int").alias("bin_index"),
        )
        for name, banding in bandings.items()
    )
    exploded = joint_counts.select(*keys, "count", inline(array(*band_structs))).filter(
        col("bin_index") <= Banding.max_bin
    )
    return exploded.groupBy(*_SERIES_KEYS, "year").agg(
        F.sum("count").alias("track_count")
    )


def run_robustness_study(
    spark: SparkSession, source: str, output: str, grid: ParameterGrid = ParameterGrid()
) -> Reports:
    """Run the novelty study on a clean catalogue across the parameter grid and write ``band_counts`` and ``effects``."""
    tracks, moments = load_catalogue(spark, source)
    model = ReductionConfig(n_components=max(grid.n_components)).fit(moments)
    reports = write_reports(
        output, {"band_counts": _count_bands(project(tracks, model), model.kept, grid)}
    )
    series = reports["band_counts"].withColumnRenamed("track_count", "y")
    fits = (
        fit_effects(series, _SERIES_KEYS, design).withColumn("event_set", lit(name))
        for name, design in grid.designs.items()
    )
    sizes = series.groupBy(*_SERIES_KEYS).agg(F.sum("y").alias("n_tracks"))
    effects = reduce(DataFrame.union, fits).join(sizes, list(_SERIES_KEYS))
    columns = (
        *_SETTING_COLUMNS,
        "event_set",
        "bin_index",
        "n_tracks",
        "n_years",
        *ESTIMATE_COLUMNS,
    )
    return reports | write_reports(output, {"effects": effects.select(*columns)})
