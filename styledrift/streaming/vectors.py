"""Streaming jobs over incoming track vectors."""

import numpy as np
from pyspark.sql import DataFrame

from styledrift.operators.centroids import (
    RECENT,
    Era,
    centroid_coordinates,
    centroids_from_sums,
    sum_vectors_by_period,
)
from styledrift.operators.clusters import assign_nearest, summarize_clusters
from styledrift.operators.kmeans import extend_kmeans
from styledrift.schemas import COORDS_WIDTH
from styledrift.sources.tables import local_frame
from styledrift.sources.versioned import VersionedTable
from styledrift.streaming.runner import StreamRun

_CENTRES_SCHEMA = "cluster int, centroid array<double>, n_rows bigint"


def maintain_centroids(
    stream: StreamRun, era: Era = RECENT, n_dims: int = COORDS_WIDTH
) -> DataFrame:
    """Maintain the ``centroids`` table. State is one vector sum per year, so years may arrive out of order."""

    def compute_centroids(sums_df: DataFrame) -> DataFrame:
        return centroid_coordinates(centroids_from_sums(sums_df, n_dims, era))

    return stream.publish(
        sum_vectors_by_period(stream.read("track_vectors"), "coords", n_dims),
        "centroids",
        compute_centroids,
    )


def fit_streaming_kmeans(
    stream: StreamRun, k: int = 4, seed: int = 1, n_dims: int = COORDS_WIDTH
) -> DataFrame:
    """Fit online k-means, maintaining ``k`` centres in the ``centres`` table as running means of their assigned rows.

    Each batch is clustered together with the stored centres, weighted by row count, and is never reread. Early
    files therefore don't lock in the result: existing clusters merge if later rows need another centre. Each batch
    starts from the previous batch's centres, so replaying it after a restart is idempotent.
    """
    table = VersionedTable(stream.spark, stream.path("centres"), _CENTRES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_rows = sorted(
            table.read(before=batch_id).filter("n_rows > 0").collect()
        )
        means = np.array([row.centroid for row in previous_rows]).reshape(-1, n_dims)
        weights = np.array([row.n_rows for row in previous_rows], dtype=int)
        fitted_centres = extend_kmeans(batch_df, "coords", means, weights, k, seed)
        batch_stats = summarize_clusters(
            assign_nearest(batch_df, "coords", fitted_centres), "coords", n_dims
        )
        remapped_labels = [
            np.square(fitted_centres - mean).sum(axis=1).argmin() for mean in means
        ]
        # With fewer than k distinct vectors so far, the extra centres are duplicates with no assigned rows.
        centres = np.resize(fitted_centres, (k, n_dims))
        sizes = np.zeros(k, dtype=int)
        for cluster, size, mean in [
            *zip(remapped_labels, weights, means),
            *zip(batch_stats.labels, batch_stats.sizes, batch_stats.means),
        ]:
            sizes[cluster] += size
            centres[cluster] += (mean - centres[cluster]) * (size / sizes[cluster])
        table.write(
            local_frame(
                stream.spark, zip(range(k), centres.tolist(), sizes), _CENTRES_SCHEMA
            ),
            batch_id,
        )

    stream.run(
        stream.read("track_vectors")
        .select("coords")
        .writeStream.foreachBatch(process_batch)
    )
    return centroid_coordinates(table.read(), ["cluster"])
