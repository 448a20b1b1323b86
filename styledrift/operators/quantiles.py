"""Exact medians for groups of any size, and approximate quantiles."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, percentile_approx, when

from styledrift.operators.joins import lookup_join
from styledrift.sources.workspace import materialize

# Spark's exact median keeps every distinct value of a group in memory, which is safe up to this limit.
MAX_VALUES_IN_MEMORY = 20_000


def clip_for_exact_median(
    df: DataFrame, key: str, column: str, output: str
) -> DataFrame:
    """Add a clipped copy of ``column`` that has the same exact median per non-null ``key`` but fits in memory.

    For large groups, a quantile sketch finds two bounds guaranteed to bracket the median. Clipping to those
    bounds preserves the median and leaves about ``sqrt(n)`` distinct values.
    ``df`` is scanned several times, so it should be read from storage or materialized.
    """
    large_groups = materialize(
        df.groupBy(key).count().filter(col("count") > MAX_VALUES_IN_MEMORY)
    )
    max_group_size = large_groups.agg(F.max("count")).first()[0]
    value = col(column)
    if max_group_size is None:
        return df.withColumn(output, value)
    accuracy = max(math.isqrt(max_group_size), 100)
    # Twice the sketch's rank error, plus two ranks to cover both middle values of the smallest clipped group.
    margin = min(2 / accuracy + 2 / MAX_VALUES_IN_MEMORY, 0.5)
    bounds = percentile_approx(column, [0.5 - margin, 0.5 + margin], accuracy).alias(
        "_bounds"
    )
    group_bounds = (
        lookup_join(df, large_groups.select(key), [key], "semi")
        .groupBy(key)
        .agg(bounds)
    )
    lower = get("_bounds", 0)
    upper = get("_bounds", 1)
    clipped = when(value < lower, lower).when(value > upper, upper).otherwise(value)
    return (
        lookup_join(df, group_bounds, [key], "left")
        .withColumn(output, clipped)
        .drop("_bounds")
    )


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute ``n_rows`` and percentiles such as ``p90`` per group, with relative rank error at most ``rank_error``."""
    sketch = percentile_approx(
        column, [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    grouped = df.groupBy(*by).agg(count("*").alias("n_rows"), sketch.alias("quantiles"))
    return grouped.select(
        *by,
        "n_rows",
        *(get("quantiles", i).alias(f"p{p}") for i, p in enumerate(percents)),
    )
