"""Sampling and binning queries that supply data for scatter plots and their legends."""

from pyspark.sql import DataFrame, SparkSession

from styledrift.operators.categories import (
    bin_date_segments,
    bin_equal_width,
    bucket_top_categories,
    scatter_sample,
)
from styledrift.operators.decomposition import fit_pca, project
from styledrift.operators.ranking import top_categories
from styledrift.operators.sampling import TRACK_KEY, sample_fraction
from styledrift.schemas import FEATURES
from styledrift.sources.tables import read_table


def _sample_component_scatter(
    spark: SparkSession, data_dir: str, category_column: str
) -> DataFrame:
    tracks = read_table(spark, data_dir, "tracks")
    return scatter_sample(
        project(tracks, fit_pca(tracks, FEATURES, k=3)), "coords", category_column
    )


def track_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the catalogue for inspection."""
    sampled = sample_fraction(read_table(spark, data_dir, "tracks"), key=TRACK_KEY)
    return sampled.select("id", "name", "artists", "year", "popularity")


def projection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the labelled vectors in three dimensions, using the sample's four largest clusters as categories."""
    return scatter_sample(read_table(spark, data_dir, "track_vectors"), "coords")


def projection_sample_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the tracks, projected onto three principal components and binned into five release periods."""
    return _sample_component_scatter(spark, data_dir, "release_date")


def projection_sample_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the tracks, projected onto three principal components and binned into five popularity ranges."""
    return _sample_component_scatter(spark, data_dir, "popularity")


def popularity_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of five equal-width popularity bins."""
    return bin_equal_width(
        read_table(spark, data_dir, "tracks").select("id", "popularity"), "popularity"
    )


def release_date_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of five periods with roughly equal numbers of distinct release dates."""
    return bin_date_segments(
        read_table(spark, data_dir, "tracks").select("id", "release_date"),
        "release_date",
    )


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 artist credits by track count."""
    return top_categories(read_table(spark, data_dir, "tracks"), "artists", n=20)


def bucket_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize tracks by artist credit, grouping all but the four most frequent credits as ``Others``."""
    bucketed = bucket_top_categories(
        read_table(spark, data_dir, "tracks"), "artists", with_sizes=True
    )
    return bucketed.select("id", "category", "category_rows")
