"""Single-pass computation of the count, mean and cross products of a vector column.

Scaling, correlations, principal components and singular vectors all derive from these ``width * width`` values.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, forall, size

from styledrift.functions.numbers import is_finite
from styledrift.functions.vectors import array_sql, double_sql, quoted
from styledrift.sources.tables import local_frame

MAX_GROUPS = 10_000


@dataclass(frozen=True)
class Moments:
    """The ``mean`` and ``scatter`` matrix (sum of centred outer products) of ``n`` vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(width), np.zeros((width, width)))

    @classmethod
    def from_sums(cls, origin: np.ndarray, sums: Sequence[float]) -> "Moments":
        """Build from the upper triangle of the sum of ``outer(z, z)``, where ``z = (1, *(row - origin))``."""
        products = np.zeros((len(origin) + 1,) * 2)
        products[np.triu_indices_from(products)] = sums
        products += np.triu(products, 1).T
        n, totals = products[0, 0], products[0, 1:]
        return cls(
            int(n), origin + totals / n, products[1:, 1:] - np.outer(totals, totals) / n
        )

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance matrix; zero for fewer than two rows."""
        return self.scatter / max(self.n - 1, 1)

    @property
    def unit_scale(self) -> np.ndarray:
        """The factors that scale each feature to unit sample standard deviation; 0 for constant features."""
        stddevs = np.sqrt(np.diag(self.covariance).clip(min=0))
        return np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)

    def scaled(self, factors: np.ndarray) -> "Moments":
        """Return the moments after multiplying each feature by its scale factor."""
        return Moments(
            self.n, self.mean * factors, self.scatter * np.outer(factors, factors)
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two datasets."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )


def get_first_row(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return the values of an arbitrary row, or zeros if ``df`` is empty."""
    return np.array(
        df.select(*map(quoted, columns)).first() or np.zeros(len(columns)), dtype=float
    )


def _sum_shifted_products(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], origin: np.ndarray
) -> DataFrame:
    """Sum the cross products of the columns per group, after subtracting ``origin``, a row of the table.

    Shifting avoids catastrophic cancellation and gives exact zeros for constant columns. To detect constant
    groups as well, ``varies`` flags whether any two rows in a group differ.
    """
    names = [f"x{index}" for index in range(len(columns))]
    shifted = (
        f"double({quoted(column)}) - {double_sql(offset)} AS {name}"
        for column, offset, name in zip(columns, origin, names)
    )
    terms = [*names, *(f"{a} * {b}" for i, a in enumerate(names) for b in names[i:])]
    aggregates = {
        "sums": array_sql(["double(count(*))", *(f"sum({term})" for term in terms)])
    }
    if by:
        aggregates["varies"] = "min({0}) != max({0})".format(
            f"xxhash64({', '.join(names)})"
        )
    grouped = df.selectExpr(*map(quoted, by), *shifted).groupBy(*by)
    return grouped.agg(*(expr(sql).alias(name) for name, sql in aggregates.items()))


def compute_column_moments(
    df: DataFrame, columns: Sequence[str], origin: np.ndarray | None = None
) -> Moments:
    """Compute the moments of up to about a dozen finite numeric columns using native Spark aggregates.

    If the result of ``get_first_row`` is passed as ``origin``, ``df`` is evaluated exactly once.
    """
    origin = get_first_row(df, columns) if origin is None else origin
    ((sums,),) = _sum_shifted_products(df, columns, (), origin).collect()
    return Moments.from_sums(origin, sums) if sums[0] else Moments.empty(len(columns))


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], by: str
) -> dict[object, Moments]:
    """Compute column moments for each value of ``by``, which must be a low-cardinality column such as decade."""
    origin = get_first_row(df, columns)
    rows = _sum_shifted_products(df, columns, [by], origin).take(MAX_GROUPS + 1)
    if len(rows) > MAX_GROUPS:
        raise ValueError(
            f"{by} has more than {MAX_GROUPS} values, too many to fit a model for each"
        )
    moments_by_group = {}
    for key, sums, varies in rows:
        moments = Moments.from_sums(origin, sums)
        moments_by_group[key] = Moments(
            moments.n, moments.mean, moments.scatter * varies
        )
    return moments_by_group


def compute_vector_moments(df: DataFrame, vector_col: str, width: int) -> Moments:
    """Compute the moments of a wide array column, using only rows with exactly ``width`` elements, all finite.

    One SQL aggregate per feature pair would mean thousands of aggregates, so each task computes a partial Gram
    matrix from its Arrow batches and Spark sums the results element-wise.
    """
    vectors = df.select(vector_col).filter(size(vector_col) == width)
    all_finite = forall(vector_col, lambda value: value.isNotNull() & is_finite(value))
    first_row = vectors.filter(all_finite).first()
    if first_row is None:
        return Moments.empty(width)
    origin = np.array(first_row[0], dtype=float)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = (
                batch.column(0)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, width)
            )
            rows = rows[np.isfinite(rows).all(axis=1)]
            shifted = np.column_stack([np.ones(len(rows)), rows - origin])
            products += shifted.T @ shifted
        upper_triangle = products[np.triu_indices_from(products)]
        yield pa.record_batch(
            {"cell": np.arange(len(upper_triangle)), "product": upper_triangle}
        )

    sums = (
        vectors.mapInArrow(compute_partial_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
    )
    return Moments.from_sums(
        origin, sums.toArrow().sort_by("cell").column(1).to_numpy()
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the sample covariance and Pearson correlation of each pair of columns, in alphabetical order."""
    names = sorted(columns)
    moments = compute_column_moments(df, names)
    covariance = moments.covariance
    scale = moments.unit_scale
    rows = [
        (
            names[i],
            names[j],
            covariance[i, j] if moments.n > 1 else None,
            covariance[i, j] * scale[i] * scale[j] if scale[i] and scale[j] else None,
        )
        for i, j in combinations(range(len(names)), 2)
    ]
    schema = "feature_a string, feature_b string, covariance double, correlation double"
    return local_frame(df.sparkSession, rows, schema)
