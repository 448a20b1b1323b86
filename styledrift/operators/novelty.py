"""Track novelty, measured as the distance from a track to its era's centroid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, median, when

from styledrift.functions.numbers import round_to_nine_decimals
from styledrift.functions.vectors import euclidean_distance
from styledrift.operators.centroids import RECENT, Era, era_centroids
from styledrift.operators.evaluation import with_columns_evaluated_once
from styledrift.operators.joins import lookup_join
from styledrift.operators.quantiles import clip_for_exact_median
from styledrift.operators.ranking import top_distinct_per_group, top_n
from styledrift.sources.workspace import materialize


def with_distance(
    df: DataFrame,
    centroids: DataFrame,
    vector_col: str,
    width: int,
    period: str = "year",
) -> DataFrame:
    """Add each row's Euclidean ``distance`` to its period's centroid; rows without a centroid are dropped."""
    joined = lookup_join(df, centroids.select(period, "centroid"), [period])
    scored = with_columns_evaluated_once(
        joined, {"distance": euclidean_distance(vector_col, "centroid", width)}
    )
    return scored.select(*df.columns, "distance")


def score_novelty(
    df: DataFrame, vector_col: str, width: int, era: Era = RECENT, period: str = "year"
) -> DataFrame:
    """Add ``distance`` to era centroids computed from ``df``. Scans the input twice without shuffling its rows."""
    return with_distance(
        df, era_centroids(df, vector_col, width, era, period), vector_col, width, period
    )


def get_most_typical(scored: DataFrame, n: int = 20, key: str = "id") -> DataFrame:
    """Return the ``n`` rows closest to their era's centroid. Duplicates are ranked separately."""
    ranked = top_n(
        scored.withColumn("_order", round_to_nine_decimals("distance")),
        ["_order", key],
        n,
    )
    return ranked.drop("_order")


def get_most_novel(
    scored: DataFrame, n: int = 10, period: str = "year", key: str = "id"
) -> DataFrame:
    """Return the ``n`` tracks per period that are farthest from their era's centroid, after deduplication."""
    tracks = scored.select(
        period, key, "distance", round_to_nine_decimals("distance").alias("_order")
    )
    return top_distinct_per_group(tracks, [period], [desc("_order"), key], n).drop(
        "_order"
    )


def summarize_novelty(scored: DataFrame, group: str) -> DataFrame:
    """Compute each group's track count, year range, mean, exact median and max distance, and mean popularity."""
    tracks = materialize(scored.select(group, "year", "distance", "popularity"))
    return (
        clip_for_exact_median(tracks, group, "distance", "narrowed")
        .groupBy(group)
        .agg(
            count("*").alias("n_tracks"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            avg("distance").alias("mean_distance"),
            median("narrowed").alias("median_distance"),
            F.max("distance").alias("max_distance"),
            avg("popularity").alias("mean_popularity"),
        )
    )


def compute_novelty_change(scored: DataFrame, group: str, break_year: int) -> DataFrame:
    """Compute each group's count and mean distance before and from ``break_year``, and the ``change`` in the mean."""
    distance_before = when(col("year") < break_year, col("distance"))
    distance_after = when(col("year") >= break_year, col("distance"))
    group_stats = scored.groupBy(group).agg(
        count(distance_before).alias("n_before"),
        count(distance_after).alias("n_after"),
        avg(distance_before).alias("mean_before"),
        avg(distance_after).alias("mean_after"),
    )
    return group_stats.withColumn("change", col("mean_after") - col("mean_before"))
