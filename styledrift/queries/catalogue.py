"""Queries that read, validate, clean and refresh the track catalogue."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from styledrift.operators.cleaning import (
    CleaningRules,
    cast_numeric,
    convert_unit,
    cast_track_columns,
)
from styledrift.operators.events import releases_near_events
from styledrift.operators.features import assemble_features, convert_vector, standardize
from styledrift.operators.joins import join_metadata
from styledrift.operators.summaries import (
    distinct_sorted,
    profile_dates,
    profile_numbers,
    row_count,
    summarize,
)
from styledrift.operators.upserts import FETCH_ORDER
from styledrift.plans.ingest import (
    audit_cleaning,
    validate_export,
    clean_catalogue,
    refresh_catalogue,
)
from styledrift.schemas import FEATURES, NUMERIC_COLUMNS
from styledrift.sources.delimited import sink_csv, sink_lines
from styledrift.sources.tables import read_table, sink_parquet, table_path
from styledrift.sources.workspace import scratch_path


def _read_raw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_tracks")


def read_track_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV exports, parse valid lines into string columns and quarantine malformed lines."""
    scratch_dir = scratch_path(spark, "export")
    sink_lines(read_table(spark, data_dir, "export_lines"), f"{scratch_dir}/csv")
    return validate_export(
        spark, f"{scratch_dir}/csv", f"{scratch_dir}/quarantine", line_separator="\n"
    )


def clean_track_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw export to CSV, run the cleaning job on it and return the stored, typed catalogue."""
    scratch_dir = scratch_path(spark, "clean")
    sink_csv(_read_raw_tracks(spark, data_dir), f"{scratch_dir}/csv")
    return clean_catalogue(
        spark, f"{scratch_dir}/csv", f"{scratch_dir}/tracks", "multiline-csv"
    )


def typed_raw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw tracks to their target types without filtering. Unparseable values become null."""
    return cast_track_columns(_read_raw_tracks(spark, data_dir))


def cleaning_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows removed by each cleaning rule and quarantine the rejected rows."""
    return audit_cleaning(
        spark,
        table_path(data_dir, "raw_tracks"),
        scratch_path(spark, "quarantine"),
        "parquet",
    )


def raw_number_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw numeric column: its range and its counts of missing, unparseable and non-finite values."""
    return profile_numbers(_read_raw_tracks(spark, data_dir), NUMERIC_COLUMNS)


def release_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile date precision per raw release year and flag the years within the cleaning rules' date range."""
    years = profile_dates(read_table(spark, data_dir, "raw_tracks"), "release_date")
    rules = CleaningRules()
    return years.withColumn(
        "in_range", col("year").between(rules.first_date.year, rules.last_date.year)
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source table as a sanity check on incoming data."""
    counts = (
        row_count(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "n_rows"
        )
        for name in ("raw_tracks", "tracks", "genre_tracks", "track_vectors")
    )
    return reduce(DataFrame.union, counts)


def catalogue_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's distinct release years in ascending order. Every study uses these as its time axis."""
    return distinct_sorted(read_table(spark, data_dir, "tracks"), "year")


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid raw track's features as a dense MLlib vector and read them back as arrays."""
    input_columns = [
        name for name in NUMERIC_COLUMNS if name in (*FEATURES, "duration_ms")
    ]
    typed = convert_unit(
        cast_numeric(_read_raw_tracks(spark, data_dir), input_columns),
        "duration_ms",
        "duration",
    )
    vectors = convert_vector(assemble_features(typed, FEATURES), "features", "vector")
    return convert_vector(
        sink_parquet(vectors, scratch_path(spark, "vectors")), "features", "array"
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation and range of each feature."""
    return summarize(read_table(spark, data_dir, "tracks"), FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature to unit standard deviation so that no feature dominates distances."""
    return standardize(
        read_table(spark, data_dir, "tracks").select("id", *FEATURES), FEATURES
    )


def attach_track_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored vectors and cluster labels to track metadata on ``id``."""
    metadata = read_table(spark, data_dir, "tracks").select(
        "id", "name", "artists", "popularity", "release_date"
    )
    return join_metadata(read_table(spark, data_dir, "track_vectors"), metadata)


def merge_feed_into_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each track's latest valid fetch into the catalogue and label each row with its ``origin``."""
    tracks_path = table_path(data_dir, "tracks")
    feed_path = table_path(data_dir, "track_feed")
    return refresh_catalogue(
        spark, tracks_path, feed_path, scratch_path(spark, "catalogue")
    ).drop(*FETCH_ORDER)


def event_window_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days, release count and mean track popularity for each known event's window."""
    return releases_near_events(
        read_table(spark, data_dir, "tracks"),
        read_table(spark, data_dir, "known_events"),
    )
