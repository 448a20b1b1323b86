"""Style clustering job: scale the features, reduce them with PCA, and cluster the tracks with k-means."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from styledrift.operators.agreement import (
    adjusted_rand_index,
    count_label_pairs,
    majority_labels,
)
from styledrift.operators.categories import scatter_sample
from styledrift.operators.clusters import assign_nearest, most_popular
from styledrift.operators.decomposition import project
from styledrift.operators.evaluation import repartition_if_few_files
from styledrift.operators.features import with_vector
from styledrift.operators.joins import lookup_join
from styledrift.operators.kmeans import (
    K_VALUES,
    best_clustering,
    sweep_kmeans,
    sweep_report,
    with_choice,
)
from styledrift.plans.catalogue import ReductionConfig, load_catalogue
from styledrift.plans.reports import Reports, write_reports
from styledrift.schemas import FEATURES
from styledrift.sources.tables import local_frame
from styledrift.sources.versioned import read_current

# Name of the report that downstream jobs read.
CLUSTERED_TRACKS = "tracks"


@dataclass(frozen=True)
class ClusterStudy:
    """Settings for dimensionality reduction, the sweep over k, and the reports."""

    reduction: ReductionConfig = ReductionConfig()
    k_values: Sequence[int] = tuple(K_VALUES)
    seed: int = 1
    tracks_per_cluster: int = 10
    sample_fraction: float = 0.001
    # The category column of the plotting sample, and the number of categories.
    sample_by: str = "cluster"
    sample_categories: int = 5


def _build_cluster_tables(
    spark: SparkSession, source: str, study: ClusterStudy
) -> dict[str, DataFrame]:
    """Build the clustered tracks and model summary tables without writing them. Takes two passes over the data."""
    tracks, moments = load_catalogue(spark, source)
    pca_model = study.reduction.fit(moments)
    fits = sweep_kmeans(
        project(tracks, pca_model),
        "coords",
        pca_model.kept,
        study.k_values,
        study.seed,
        n_rows=pca_model.n_rows,
    )
    best_fit = best_clustering(fits)
    assigned = assign_nearest(
        project(with_vector(repartition_if_few_files(tracks), FEATURES), pca_model),
        "coords",
        best_fit.centres,
    )
    sizes = [(str(cluster), int(size)) for cluster, size in enumerate(best_fit.sizes)]
    return {
        CLUSTERED_TRACKS: with_choice(
            assigned.withColumn("cluster", col("cluster").cast("string")), best_fit
        ),
        "sweep": sweep_report(spark, fits),
        "cluster_sizes": local_frame(spark, sizes, "cluster string, n_rows bigint"),
        **study.reduction.reports(spark, pca_model),
    }


def _write_cluster_outputs(
    tables: dict[str, DataFrame], output: str, study: ClusterStudy
) -> Reports:
    """Write the tables, then the reports derived from the stored tracks."""
    reports = write_reports(output, tables)
    stored_tracks = reports[CLUSTERED_TRACKS]
    sample = scatter_sample(
        stored_tracks,
        "coords",
        study.sample_by,
        study.sample_fraction,
        study.sample_categories,
    )
    top_tracks = most_popular(stored_tracks, stored_tracks, study.tracks_per_cluster)
    return reports | write_reports(output, {"top_tracks": top_tracks, "sample": sample})


def cluster_catalogue(
    spark: SparkSession, source: str, output: str, study: ClusterStudy = ClusterStudy()
) -> Reports:
    """Cluster a cleaned catalogue using the k with the best silhouette score.

    Writes ``tracks``: every row with its unscaled ``features``, its projection ``coords``, its ``cluster``,
    and the clustering's ``k`` and ``silhouette``. Also writes the ``explained_variance``, the ``loadings``,
    the ``sweep`` over k, the ``cluster_sizes``, each cluster's ``top_tracks`` and a ``sample`` for plotting.
    """
    return _write_cluster_outputs(
        _build_cluster_tables(spark, source, study), output, study
    )


def recluster_catalogue(
    spark: SparkSession,
    source: str,
    previous_path: str,
    output: str,
    study: ClusterStudy = ClusterStudy(),
) -> Reports:
    """Recluster a catalogue and compare the result with the ``(id, cluster)`` labels stored at ``previous_path``.

    Writes the same tables as ``cluster_catalogue``, but ``tracks`` is deduplicated by id and adds ``old_cluster``,
    ``inherited_cluster`` (the most common old label in the new cluster) and ``agreement`` (the adjusted Rand index
    of the two clusterings). ``label_pairs`` counts the tracks for each pair of new and old labels.
    """
    tables = _build_cluster_tables(spark, source, study)
    old_labels = (
        read_current(spark, previous_path)
        .groupBy("id")
        .agg(F.min(col("cluster").cast("string")).alias("old_cluster"))
    )
    tracks = (
        tables[CLUSTERED_TRACKS].dropDuplicates(["id"]).join(old_labels, "id", "left")
    )
    reports = write_reports(
        output, {"label_pairs": count_label_pairs(tracks, "cluster", "old_cluster")}
    )
    label_pairs = reports["label_pairs"]
    label_mapping = majority_labels(label_pairs, "cluster", "old_cluster").toDF(
        "cluster", "inherited_cluster"
    )
    agreement = (
        lit(adjusted_rand_index(label_pairs, "cluster", "old_cluster"))
        .cast("double")
        .alias("agreement")
    )
    joined = lookup_join(tracks, label_mapping, ["cluster"], "left")
    tables[CLUSTERED_TRACKS] = joined.select(
        *tracks.columns, "inherited_cluster", agreement
    )
    return reports | _write_cluster_outputs(tables, output, study)
