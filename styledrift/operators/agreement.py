"""Measure agreement between two labellings of the same rows using their contingency table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct


def count_label_pairs(df: DataFrame, label_col: str, other_col: str) -> DataFrame:
    """Return the contingency table ``(label_col, other_col, n_tracks)``, ignoring rows where either label is null."""
    return (
        df.select(label_col, other_col)
        .dropna()
        .groupBy(label_col, other_col)
        .agg(count("*").alias("n_tracks"))
    )


def majority_labels(counts: DataFrame, label_col: str, other_col: str) -> DataFrame:
    """Return the most frequent ``other_col`` value for each ``label_col`` value; ties go to the smallest."""
    return counts.groupBy(label_col).agg(
        min_by(other_col, struct(-col("n_tracks"), other_col)).alias(other_col)
    )


def adjusted_rand_index(
    counts: DataFrame, label_col: str, other_col: str
) -> float | None:
    """Return 1 for identical clusterings, about 0 for independent ones, or None if chance agreement is perfect."""
    group_size = F.sum("n_tracks").cast("decimal(18)").alias("n")
    groups = counts.cube(label_col, other_col).agg(
        F.grouping_id().alias("kind"), group_size
    )
    pair_totals = dict(
        groups.groupBy("kind").agg(F.sum(col("n") * (col("n") - 1))).collect()
    )
    # Counts of ordered row pairs that agree on both labels, on the first and on the second, then of all pairs.
    n_both, n_first, n_second, n_total = (
        int(pair_totals.get(grouping_id, 0)) for grouping_id in range(4)
    )
    denominator = n_total * (n_first + n_second) - 2 * n_first * n_second
    return (
        2 * (n_total * n_both - n_first * n_second) / denominator
        if denominator
        else None
    )
