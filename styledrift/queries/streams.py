"""Streaming queries that each process all files in their source table from a fresh checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from styledrift.sources.tables import table_path
from styledrift.sources.workspace import scratch_path
from styledrift.streaming import feed, genres, vectors
from styledrift.streaming.runner import StreamRun, replay_table


def _build_stream_run(spark: SparkSession, data_dir: str, table: str) -> StreamRun:
    return StreamRun(spark, table_path(data_dir, table), scratch_path(spark, "stream"))


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid feed records to their target types and append each exactly once."""
    return feed.append_clean_fetches(_build_stream_run(spark, data_dir, "track_feed"))


def stream_latest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return the latest valid record for each track."""
    latest_df = feed.upsert_latest_tracks(
        _build_stream_run(spark, data_dir, "track_feed")
    )
    return latest_df.select(
        "id", "fetch_id", "name", "artists", "popularity", "release_date", "year"
    )


def stream_daily_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid, rejected and late-arriving feed records per day."""
    return feed.count_daily_fetches(_build_stream_run(spark, data_dir, "track_feed"))


def stream_novelty_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feed records with the catalogue's saved model and count them by release year and distance band."""
    return feed.count_novelty_bands(
        _build_stream_run(spark, data_dir, "track_feed"), table_path(data_dir, "tracks")
    )


def stream_recent_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each year's rolling centroid as vectors arrive."""
    return vectors.maintain_centroids(
        _build_stream_run(spark, data_dir, "track_vectors")
    )


def stream_cluster_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four style clusters with streaming k-means by replaying the stored vectors in micro-batches."""
    source_path = table_path(data_dir, "track_vectors")
    return vectors.fit_streaming_kmeans(
        replay_table(spark, source_path, "track_vectors", scratch_path(spark, "stream"))
    )


def stream_genre_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the pairwise genre association rules as tagged tracks arrive."""
    return genres.maintain_pair_rules(
        _build_stream_run(spark, data_dir, "genre_tracks")
    )
