"""Process yearly series with NumPy in batches, and return the results as Spark columns."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
    when,
)

from styledrift.operators.intervention import InterventionDesign

_SERIES_PER_PANEL = 64


class Panel(NamedTuple):
    """A batch of series as equal-length rows of ``years`` and ``y``; the ``present`` mask is false for padding."""

    years: np.ndarray
    y: np.ndarray
    present: np.ndarray

    @classmethod
    def from_points(cls, points: pa.ListArray) -> "Panel":
        """Build a panel from the ``points`` column of ``collect_series``."""
        lengths = points.value_lengths().to_numpy()
        present = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        years = np.full(present.shape, 1970)
        y = np.zeros(present.shape)
        years[present], y[present] = (
            column.to_numpy() for column in points.flatten().flatten()
        )
        return cls(years, y, present)

    def through(self, year: int) -> "Panel":
        """Return the panel with all observations after ``year`` masked out."""
        mask = self.present & (self.years <= year)
        return Panel(self.years, self.y * mask, mask)

    def at(self, year: int) -> np.ndarray:
        """Return each series' value in ``year``, or NaN if it is missing."""
        mask = self.present & (self.years == year)
        return np.where(mask.any(axis=1), self.y.sum(axis=1, where=mask), np.nan)

    def covers(self, design: InterventionDesign) -> np.ndarray:
        """Return a mask of the series with enough years, both in total and on each side of the break."""
        n_years = self.present.sum(axis=1)
        n_before = (self.present & (self.years < design.break_year)).sum(axis=1)
        n_shorter_side = np.minimum(n_before, n_years - n_before)
        return (n_years >= design.min_years) & (
            n_shorter_side >= design.min_years_per_side
        )


def collect_series(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into one row with a sorted array of ``(year, y)`` points, skipping null ``y`` values.

    ``points`` must have one row per series and year, so array size is bounded by the number of years, not data volume.
    """
    point = when(col("y").isNotNull(), struct("year", "y"))
    return points.groupBy(*keys).agg(sort_array(collect_list(point)).alias("points"))


def apply_per_series(
    function: Callable[[Panel], pa.ListArray], fields: Sequence[str]
) -> Column:
    """Apply ``function`` to the ``points`` of each series, returning an array of structs of doubles."""

    @arrow_udf(f"array<struct<{', '.join(f'{name}: double' for name in fields)}>>")
    def process_batch(points: pa.Array) -> pa.Array:
        chunks = (
            points.slice(start, _SERIES_PER_PANEL)
            for start in range(0, len(points), _SERIES_PER_PANEL)
        )
        return pa.concat_arrays(
            [function(Panel.from_points(chunk)) for chunk in chunks]
        )

    # The UDF is deterministic; the flag only stops Spark from evaluating it again for a filter on its result.
    return process_batch.asNondeterministic()("points")


def to_records(
    columns: dict[str, np.ndarray], present: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrices with one row per series to the Arrow array ``apply_per_series`` expects. NaN becomes null."""
    if present is None:
        present = np.ones(next(iter(columns.values())).shape, dtype=bool)
    fields = [
        pa.array(values[present], from_pandas=True) for values in columns.values()
    ]
    offsets = pa.array(np.append(0, present.sum(axis=1).cumsum()), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, list(columns))
    )


def explode_series(series: DataFrame, records: Column) -> DataFrame:
    """Explode the output of ``collect_series`` to one row per point, zipped with the matching entry of ``records``."""
    keys = [name for name in series.columns if name != "points"]
    exploded = series.withColumn("records", records).select(
        *keys, inline(arrays_zip("points", "records"))
    )
    return exploded.select(*keys, "points.*", "records.*")
