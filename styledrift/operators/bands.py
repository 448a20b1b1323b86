"""Count rows per distance band and period, and reshape the counts between long and wide format."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    rint,
    substr,
    when,
)

from styledrift.functions.labels import band_label
from styledrift.functions.numbers import is_finite
from styledrift.functions.vectors import euclidean_distance
from styledrift.operators.centroids import Era, centroids_per_era, sum_vectors_by_period
from styledrift.operators.evaluation import with_columns_evaluated_once
from styledrift.operators.joins import lookup_join

_WIDE_PREFIX = "band_"


@dataclass(frozen=True)
class Banding:
    """Equal-width binning. Values below ``min_value`` have no band, and bands above ``max_bin`` aren't modelled."""

    width: float = 1
    min_value: float = 1
    max_bin: int = 8

    def __post_init__(self):
        if self.width <= 0:
            raise ValueError(f"width must be positive, not {self.width}")

    def band(self, column: str) -> Column:
        """Return the band index, as a double to avoid integer overflow; null below ``min_value``."""
        value = col(column)
        scaled = value / self.width
        rounded = rint(scaled)
        return when(
            (value >= self.min_value) & is_finite(value),
            rounded - (rounded > scaled).cast("double"),
        )

    def describe(self, band: Column) -> dict[str, Column]:
        """Return a band's ``bin_index`` (null on int overflow) and its ``distance_bin`` label."""
        return {
            "bin_index": band.try_cast("int"),
            "distance_bin": band_label(band, self.width),
        }


def with_band(
    df: DataFrame, column: str = "distance", banding: Banding = Banding()
) -> DataFrame:
    """Add ``bin_index`` and its ``distance_bin`` label. Non-finite values have no band."""
    return df.withColumns(banding.describe(banding.band(column)))


def count_bands(
    df: DataFrame,
    column: str = "distance",
    by: Sequence[str] = ("year",),
    banding: Banding = Banding(),
) -> DataFrame:
    """Return ``(by, bin_index, distance_bin, track_count)``, omitting empty bands. Supports streaming DataFrames."""
    banded = df.select(*by, banding.band(column).alias("band")).filter(
        col("band").isNotNull()
    )
    counts = banded.groupBy(*by, "band").agg(count("*").alias("track_count"))
    return counts.withColumns(banding.describe(col("band"))).select(
        *by, "bin_index", "distance_bin", "track_count"
    )


def filter_bands(counts: DataFrame, max_bin: int = Banding.max_bin) -> DataFrame:
    """Drop rows with nulls and keep bands 0 through ``max_bin``."""
    return counts.dropna().filter(col("bin_index").between(0, max_bin))


def pivot_bands(
    counts: DataFrame,
    keys: Sequence[str] = ("year",),
    max_bin: int = Banding.max_bin,
    fill: int | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per band (``band_0``, ``band_1``, ...); empty cells get ``fill``.

    Uses conditional aggregation, which needs one shuffle where ``pivot`` would need two.
    """
    sums = (
        expr(f"sum(if(bin_index = {band}, track_count, NULL))")
        for band in range(max_bin + 1)
    )
    band_cols = (
        coalesce(total, lit(fill)).alias(f"{_WIDE_PREFIX}{band}")
        for band, total in enumerate(sums)
    )
    return filter_bands(counts, max_bin).groupBy(*keys).agg(*band_cols)


def unpivot_bands(wide_df: DataFrame) -> DataFrame:
    """Unpivot ``pivot_bands`` output to the key columns plus ``bin_index`` and ``y``, keeping empty cells."""
    keys = [name for name in wide_df.columns if not name.startswith(_WIDE_PREFIX)]
    long_df = wide_df.unpivot(keys, None, "band", "y")
    return long_df.select(
        *keys,
        substr("band", lit(len(_WIDE_PREFIX) + 1)).cast("int").alias("bin_index"),
        "y",
    )


def band_series(
    counts: DataFrame, by: Sequence[str] = (), max_bin: int = Banding.max_bin
) -> DataFrame:
    """Return ``(by, year, bin_index, y)`` for the modelled bands, summing rows with the same key.

    Aggregating in wide format shuffles one row per year instead of one per year and band.
    """
    return unpivot_bands(pivot_bands(counts, [*by, "year"], max_bin)).filter(
        col("y").isNotNull()
    )


def band_shares(
    counts: DataFrame, by: Sequence[str] = (), max_bin: int = Banding.max_bin
) -> DataFrame:
    """Like ``band_series``, but ``y`` is the band's percentage of the yearly total, and 0 for an empty cell.

    Bands that never occur in a group are omitted, and ``y`` is null in years without a positive total.
    """
    wide_df = pivot_bands(counts, [*by, "year"], max_bin)
    total = expr(
        " + ".join(f"coalesce({_WIDE_PREFIX}{band}, 0)" for band in range(max_bin + 1))
    )
    long_df = unpivot_bands(wide_df.withColumn("total", total))
    with_year_counts = long_df.withColumn(
        "n_filled", count("y").over(Window.partitionBy(*by, "bin_index"))
    )
    share = expr("if(total > 0, 100D * coalesce(y, 0) / total, NULL)")
    return with_year_counts.filter(col("n_filled") > 0).select(
        *by, "bin_index", "year", share.alias("y")
    )


def compare_eras(
    df: DataFrame,
    vector_col: str,
    n_dims: int,
    eras: Sequence[Era],
    banding: Banding = Banding(),
) -> DataFrame:
    """Return yearly band counts for each era's baseline centroid, with each count's ``share`` of the year's rows.

    The input is scanned twice, regardless of the number of eras.
    """
    yearly_centroids = centroids_per_era(
        sum_vectors_by_period(df, vector_col, n_dims), n_dims, eras
    )
    joined = lookup_join(df, yearly_centroids, ["year"]).select(
        "year", "period_rows", vector_col, inline("eras")
    )
    scored = with_columns_evaluated_once(
        joined, {"distance": euclidean_distance(vector_col, "centroid", n_dims)}
    )
    counts = filter_bands(
        count_bands(scored, by=["baseline", "year", "period_rows"], banding=banding),
        banding.max_bin,
    )
    return counts.selectExpr(
        "baseline",
        "year",
        "bin_index",
        "track_count",
        "track_count / period_rows AS share",
    )
