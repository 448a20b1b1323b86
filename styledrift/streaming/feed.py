"""Streaming jobs over the feed of fetched tracks.

A fetch may be redelivered weeks later and late data must not be dropped, so these jobs set no
watermark. Jobs that count fetches keep every ``fetch_id`` in state for deduplication.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, to_date

from styledrift.operators.bands import count_bands
from styledrift.operators.centroids import era_centroids
from styledrift.operators.cleaning import clean_tracks, with_outcome
from styledrift.operators.decomposition import Components, project
from styledrift.operators.features import filter_finite
from styledrift.operators.novelty import with_distance
from styledrift.operators.upserts import latest_fetches
from styledrift.plans.catalogue import ReductionConfig, load_catalogue
from styledrift.schemas import FEATURES
from styledrift.sources.filesystem import is_finished
from styledrift.sources.tables import scan_parquet, sink_parquet
from styledrift.sources.versioned import IncrementalTable
from styledrift.streaming.runner import StreamRun


def _deduplicate_fetches(fetches_df: DataFrame) -> DataFrame:
    """Deduplicate the stream on ``fetch_id``.

    Streaming deduplication has no map-side combine, so a repeatedly redelivered fetch would send all of its
    duplicates to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["fetch_id"].to_numpy(), return_index=True)[1]
            )

    return fetches_df.mapInArrow(deduplicate_batches, fetches_df.schema).dropDuplicates(
        ["fetch_id"]
    )


def append_clean_fetches(stream: StreamRun) -> DataFrame:
    """Clean and deduplicate incoming fetches, append them to the ``fetches`` table, and return the table."""
    clean_df = _deduplicate_fetches(
        clean_tracks(stream.read("track_feed").drop("fetched_at", "loaded_at"))
    )
    output_path = stream.path("fetches")
    stream.run(clean_df.writeStream.format("parquet").option("path", output_path))
    return scan_parquet(stream.spark, output_path, clean_df.schema)


def upsert_latest_tracks(stream: StreamRun) -> DataFrame:
    """Upsert the latest clean fetch of each track into the ``tracks`` table and return the table.

    Stored rows include their fetch timestamps, so the query is stateless and a late-arriving older fetch never
    overwrites a newer one.
    """
    clean_df = clean_tracks(stream.read("track_feed"))
    table = IncrementalTable(
        stream.spark, stream.path("tracks"), latest_fetches, clean_df.schema
    )
    stream.run(clean_df.writeStream.foreachBatch(table.upsert))
    return table.read()


def count_daily_fetches(stream: StreamRun, late_after: str = "1 hour") -> DataFrame:
    """Maintain the ``daily_counts`` table: total, clean, rejected and late fetches per fetch date."""
    is_late = col("loaded_at") > col("fetched_at") + expr(f"INTERVAL {late_after}")
    flags_df = with_outcome(stream.read("track_feed")).select(
        "fetch_id",
        to_date("fetched_at").alias("fetch_date"),
        (col("outcome") == "kept").alias("clean"),
        is_late.alias("late"),
    )
    counts_df = (
        _deduplicate_fetches(flags_df)
        .groupBy("fetch_date")
        .agg(
            count("*").alias("n_fetches"),
            count_if("clean").alias("n_clean"),
            count_if(~col("clean")).alias("n_rejected"),
            count_if("late").alias("n_late"),
        )
    )
    return stream.publish(counts_df, "daily_counts")


def _load_or_fit_model(
    stream: StreamRun, catalogue_path: str
) -> tuple[Components, DataFrame]:
    """Load the catalogue's components and centroids, fitting and saving them on the first run."""
    spark = stream.spark
    if not is_finished(spark, stream.path("centroids")):
        tracks_df, moments = load_catalogue(spark, catalogue_path)
        model = ReductionConfig().fit(moments)
        sink_parquet(model.to_frame(spark), stream.path("model"))
        sink_parquet(
            era_centroids(project(tracks_df, model), "coords", model.kept),
            stream.path("centroids"),
        )
    model = Components.from_frame(
        scan_parquet(spark, stream.path("model"), Components.SCHEMA)
    )
    return model, scan_parquet(
        spark, stream.path("centroids"), "year int, centroid array<double>"
    )


def count_novelty_bands(stream: StreamRun, catalogue_path: str) -> DataFrame:
    """Maintain ``band_counts``: clean fetches per release year and band of distance to the catalogue's era centroid."""
    model, centroids_df = _load_or_fit_model(stream, catalogue_path)
    fetches_df = project(
        filter_finite(clean_tracks(stream.read("track_feed")), FEATURES), model
    )
    scored_df = with_distance(fetches_df, centroids_df, "coords", model.kept)
    counts_df = count_bands(
        _deduplicate_fetches(scored_df.select("fetch_id", "year", "distance"))
    )
    return stream.publish(
        counts_df.withColumnRenamed("track_count", "n_fetches"), "band_counts"
    )
