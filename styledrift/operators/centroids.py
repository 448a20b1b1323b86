"""Compute the centroid of each era in style space and track its drift over time.

Rows are pre-aggregated to a sum and a count per period. Every centroid is then a window aggregate over that
small result, so the table is scanned once regardless of the number of periods, and all rows have equal weight.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from styledrift.functions.vectors import (
    array_sql,
    elements_sql,
    euclidean_distance,
    unpack_vector,
    vector_sum,
)
from styledrift.sources.workspace import materialize


@dataclass(frozen=True)
class Era:
    """A trailing window covering the current period and the ``lookback`` periods before it.

    A lookback of None includes all earlier periods. The frame is range-based, so missing periods don't widen it.
    """

    lookback: int | None

    def __post_init__(self):
        if self.lookback is not None and self.lookback < 0:
            raise ValueError(f"lookback must not be negative, not {self.lookback}")

    @property
    def name(self) -> str:
        """The era's label: ``cohort``, ``history`` or ``recent_<lookback>``."""
        return {0: "cohort", None: "history"}.get(
            self.lookback, f"recent_{self.lookback}"
        )

    def frame(self, window: WindowSpec) -> WindowSpec:
        """Apply this era's range frame to a window ordered by period."""
        start = Window.unboundedPreceding if self.lookback is None else -self.lookback
        return window.rangeBetween(start, Window.currentRow)


COHORT = Era(0)
HISTORY = Era(None)
RECENT = Era(2)


def sum_vectors_by_period(
    df: DataFrame,
    vector_col: str,
    width: int,
    period_col: str = "year",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``period_rows`` and vector sum ``period_sum`` per group and period. Supports streaming."""
    return df.groupBy(*by, period_col).agg(
        count("*").alias("period_rows"),
        vector_sum(vector_col, width).alias("period_sum"),
    )


def centroids_from_sums(
    sums_df: DataFrame,
    width: int,
    era: Era = RECENT,
    period_col: str = "year",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each period's ``centroid`` from the output of ``sum_vectors_by_period``.

    ``n_rows`` counts the rows in the era and ``period_rows`` those in the period itself. The first ``lookback``
    periods of each group are omitted, but their rows still contribute to later centroids.
    """
    period_window = Window.partitionBy(*by).orderBy(period_col)
    era_window = era.frame(period_window)
    elements = elements_sql("period_sum", width)
    totals = {
        f"total_{i}": expr(f"sum({element})").over(era_window)
        for i, element in enumerate(elements)
    }
    centroid = expr(array_sql(f"{total} / n_rows" for total in totals))
    return (
        sums_df.withColumns(
            {
                **totals,
                "n_rows": F.sum("period_rows").over(era_window),
                "nth": row_number().over(period_window),
            }
        )
        .filter(col("nth") > (era.lookback or 0))
        .select(*by, period_col, centroid.alias("centroid"), "n_rows", "period_rows")
    )


def era_centroids(
    df: DataFrame,
    vector_col: str,
    width: int,
    era: Era = RECENT,
    period_col: str = "year",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean vector of each period's era, per group. See ``centroids_from_sums``."""
    return centroids_from_sums(
        sum_vectors_by_period(df, vector_col, width, period_col, by),
        width,
        era,
        period_col,
        by,
    )


def centroids_per_era(sums_df: DataFrame, width: int, eras: Iterable[Era]) -> DataFrame:
    """Return each year's ``period_rows`` and an ``eras`` array of its available ``(baseline, centroid)`` structs.

    Expects the output of ``sum_vectors_by_period``.
    """
    sums_df = materialize(sums_df)
    centroid_dfs = (
        centroids_from_sums(sums_df, width, era).withColumn("baseline", lit(era.name))
        for era in eras
    )
    by_year = reduce(DataFrame.union, centroid_dfs).groupBy("year", "period_rows")
    return by_year.agg(collect_list(struct("baseline", "centroid")).alias("eras"))


def centroid_coordinates(
    centroids_df: DataFrame, keys: Sequence[str] = ("year",)
) -> DataFrame:
    """Explode centroids into long format: ``(keys, dim, value, n_rows)``, with a 1-based ``dim``."""
    exploded_df = centroids_df.select(
        *keys, "n_rows", posexplode("centroid").alias("position", "value")
    )
    return exploded_df.select(
        *keys, (col("position") + 1).alias("dim"), "value", "n_rows"
    )


def compute_trajectory(centroids_df: DataFrame, period_col: str = "year") -> DataFrame:
    """Return each centroid's first two coordinates and ``progress``, the period min-max scaled to [0, 1]."""
    min_period, max_period = (
        agg_fn(period_col).over(Window.partitionBy()) for agg_fn in (F.min, F.max)
    )
    progress = try_divide(col(period_col) - min_period, max_period - min_period)
    return centroids_df.select(
        period_col, *unpack_vector("centroid", "xy"), progress.alias("progress")
    )


def compute_displacement(
    centroids_df: DataFrame, period_col: str = "year", dims: tuple[int, int] = (0, 1)
) -> DataFrame:
    """Return the displacement ``(dx, dy)`` from the previous available centroid, not normalized by elapsed time."""
    window = Window.orderBy(period_col)
    previous_col = f"previous_{period_col}"
    coordinates = (get("centroid", dim) for dim in dims)
    deltas = (
        (value - lag(value).over(window)).alias(name)
        for name, value in zip(("dx", "dy"), coordinates)
    )
    deltas_df = centroids_df.select(
        period_col, lag(period_col).over(window).alias(previous_col), *deltas
    )
    return deltas_df.filter(col(previous_col).isNotNull())


def with_shift(
    centroids_df: DataFrame,
    width: int,
    period_col: str = "year",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``shift``, the Euclidean distance from the group's previous centroid, or null for its first period."""
    lagged_df = centroids_df.withColumn(
        "previous", lag("centroid").over(Window.partitionBy(*by).orderBy(period_col))
    )
    return lagged_df.withColumn(
        "shift", euclidean_distance("centroid", "previous", width)
    ).drop("previous")


def approx_distinct_per_era(
    df: DataFrame,
    column: str,
    eras: dict[str, Era],
    period_col: str = "year",
    precision: int = 15,
) -> DataFrame:
    """Return each period's ``n_rows`` and the approximate distinct count of ``column`` in each named era.

    Unlike exact distinct counts, HyperLogLog sketches can be merged across periods. The standard error is about
    ``1 / sqrt(2 ** precision)``, or 0.6% by default.
    """
    value_hash = when(col(column).isNotNull(), xxhash64(column))
    sketches_df = df.groupBy(period_col).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(value_hash, precision).alias("sketch"),
    )
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("sketch", True).over(era.frame(Window.orderBy(period_col)))
        ).alias(name)
        for name, era in eras.items()
    )
    return sketches_df.select(period_col, "n_rows", *estimates)
