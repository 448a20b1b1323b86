"""Top-n rankings. Callers end each ordering with a tie-breaking key so that results don't depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    row_number,
    spark_partition_id,
)

Ordering = Sequence[Column | str]


def top_n(df: DataFrame, order: Ordering, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank``. Each task keeps only its local top ``n``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Ordering, n: int = 10
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    For ``n`` up to 1,000, Spark applies the rank filter before the shuffle, so a hot group shuffles only ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    other_columns = [name for name in df.columns if name not in group]
    return df.select(*group, rank.alias("rank"), *other_columns).filter(
        col("rank") <= n
    )


def top_distinct_per_group(
    df: DataFrame, group: Sequence[str], order: Ordering, n: int = 10
) -> DataFrame:
    """Return the top ``n`` distinct rows of each group with a 1-based ``rank``.

    Each input partition is first filtered to its top-``n`` candidates, so only those rows are deduplicated.
    """
    local_rank = dense_rank().over(
        Window.partitionBy(*group, "_partition").orderBy(*order)
    )
    ranked = df.withColumn("_partition", spark_partition_id()).withColumn(
        "_place", local_rank
    )
    return top_n_per_group(
        ranked.filter(col("_place") <= n).select(*df.columns).distinct(),
        group,
        order,
        n,
    )


def top_categories(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent values of a column as ``(rank, value, n_rows)``, breaking ties by value."""
    return top_n(
        df.groupBy(column).agg(count("*").alias("n_rows")), [desc("n_rows"), column], n
    )
