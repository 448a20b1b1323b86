"""Queries for centroid drift and track-to-centroid distances in the style feature space.

Unless a query specifies otherwise, a year's era is a rolling window of that year and the two preceding years.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from styledrift.functions.vectors import unpack_vector
from styledrift.operators import bands, centroids, novelty
from styledrift.operators.centroids import COHORT, HISTORY, RECENT, Era
from styledrift.operators.intervention import InterventionDesign
from styledrift.operators.joins import enrich_report, join_distinct
from styledrift.operators.quantiles import approximate_quantiles
from styledrift.operators.tags import join_tags
from styledrift.schemas import COORDS_WIDTH
from styledrift.sources.tables import read_table

_RECENT_ERAS = (RECENT, Era(5))


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_vectors")


def _compute_centroids(
    spark: SparkSession, data_dir: str, era: Era = RECENT
) -> DataFrame:
    return centroids.era_centroids(
        _read_vectors(spark, data_dir), "coords", COORDS_WIDTH, era
    )


def _compute_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return novelty.score_novelty(
        _read_vectors(spark, data_dir), "coords", COORDS_WIDTH
    ).select("id", "year", "distance")


def _read_track_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks").select("id", "name", "artists")


def cohort_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of the tracks released in each year."""
    return centroids.centroid_coordinates(_compute_centroids(spark, data_dir, COHORT))


def history_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative centroid of all tracks released up to and including each year."""
    return centroids.centroid_coordinates(_compute_centroids(spark, data_dir, HISTORY))


def recent_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's rolling centroids with lookbacks of two and five years."""
    window_dfs = (
        _compute_centroids(spark, data_dir, era).withColumn(
            "window_years", lit(era.lookback)
        )
        for era in _RECENT_ERAS
    )
    return centroids.centroid_coordinates(
        reduce(DataFrame.union, window_dfs), ["window_years", "year"]
    )


def centroid_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trajectory of the era centroid in the first two dimensions."""
    return centroids.compute_trajectory(_compute_centroids(spark, data_dir))


def centroid_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year displacement of the era centroid in the first two dimensions."""
    return centroids.compute_displacement(_compute_centroids(spark, data_dir))


def approx_artists_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct artist count in each year's cohort, recent and history windows."""
    eras = {
        "artists_cohort": COHORT,
        "artists_recent": RECENT,
        "artists_history": HISTORY,
    }
    return centroids.approx_distinct_per_era(
        read_table(spark, data_dir, "tracks"), "artists", eras
    )


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's distance from its era centroid and assign a distance band."""
    return bands.with_band(_compute_distances(spark, data_dir))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of distance for each year."""
    return approximate_quantiles(
        _compute_distances(spark, data_dir),
        ["year"],
        "distance",
        percents=(10, 50, 90, 99),
    )


def distance_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks by year and distance band."""
    return bands.count_bands(_compute_distances(spark, data_dir))


def band_counts_by_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly band counts across four centroid baselines to measure sensitivity to the baseline."""
    return bands.compare_eras(
        _read_vectors(spark, data_dir),
        "coords",
        COORDS_WIDTH,
        [COHORT, HISTORY, *_RECENT_ERAS],
    )


def most_typical_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 tracks closest to their era centroid."""
    report = enrich_report(
        novelty.get_most_typical(_compute_distances(spark, data_dir)),
        _read_track_titles(spark, data_dir),
    )
    return report.select("rank", "id", "name", "artists", "year", "distance")


def most_novel_tracks_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tracks farthest from their era centroid for each year."""
    report = enrich_report(
        novelty.get_most_novel(_compute_distances(spark, data_dir)),
        _read_track_titles(spark, data_dir),
    )
    return report.select("year", "rank", "id", "name", "artists", "distance")


def artist_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate centroid distance and popularity by artist."""
    tracks = read_table(spark, data_dir, "tracks").select("id", "artists", "popularity")
    return novelty.summarize_novelty(
        join_distinct(_compute_distances(spark, data_dir), tracks), "artists"
    )


def genre_centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's yearly rolling centroid and its distance from the genre's previous centroid."""
    tagged_tracks = join_tags(
        _read_vectors(spark, data_dir).drop("cluster"),
        read_table(spark, data_dir, "genre_tracks"),
    )
    genre_centroids = centroids.era_centroids(
        tagged_tracks, "coords", COORDS_WIDTH, by=["tag"]
    )
    return centroids.with_shift(genre_centroids, COORDS_WIDTH, by=["tag"]).select(
        "tag",
        "year",
        col("n_rows").alias("n_tracks"),
        *unpack_vector("centroid", "xy"),
        "shift"
    )


def genre_novelty_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's mean distance from the overall era centroid before 2000 and from 2000 onward."""
    tagged_tracks = join_tags(
        _compute_distances(spark, data_dir), read_table(spark, data_dir, "genre_tracks")
    )
    return novelty.compute_novelty_change(
        tagged_tracks, "tag", InterventionDesign.break_year
    )
