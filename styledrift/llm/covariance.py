"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

The MCD estimate is the mean and covariance of the fixed-size subset of a group with the smallest covariance
determinant. It is computed with concentration steps (Rousseeuw and Van Driessen, 1999): select the rows closest to
the current estimate, then refit. The identity matrix is added to every covariance, as in the regularized MCD of
Boudt et al. (2020), so a feature that is constant in most of a group does not make it singular. Scale each feature
so that one unit is a negligible difference.

A step never sorts or collects a group's rows. Tasks aggregate moments into narrow distance buckets (shells), and the
closest buckets are summed, with a fractional weight for the last. This tolerates any group skew without sampling.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    least,
    lit,
    log2,
    row_number,
)

from styledrift.functions.vectors import double_sql
from styledrift.llm.scratch import Store
from styledrift.operators.joins import fits_broadcast

MAX_STEPS = 30
# Convergence threshold: stop once no log-determinant decreases by more than this in a step.
TOLERANCE = 0.01
_SHELLS_PER_DOUBLING = 16
_REWEIGHTING_COVERAGE = 0.975


def chi_squared_cdf(x: float, dof: int) -> float:
    """Compute the chi-squared CDF using the power series of the lower incomplete gamma function."""
    shapes = (dof / 2 + n for n in range(int(x) + 100))
    return sum(
        math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile: the squared Mahalanobis distance covering this fraction of normal data."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class FeatureSpace:
    """Column layout for features ``x0, x1, ...``, estimated means ``m0, ...`` and covariances ``c0_0, c0_1, ...``."""

    width: int

    @property
    def pairs(self) -> list[tuple[int, int]]:
        """Index pairs of the upper triangle of the covariance matrix."""
        return list(combinations_with_replacement(range(self.width), 2))

    def _factor_sql(self, row: int, column: int) -> str:
        """Build SQL for one element of the covariance's lower Cholesky factor."""
        prior_terms = "".join(
            f" - {self._factor_sql(row, k)} * {self._factor_sql(column, k)}"
            for k in range(column)
        )
        residual = f"(c{column}_{row}{prior_terms})"
        return (
            f"sqrt{residual}"
            if row == column
            else f"({residual} / {self._factor_sql(column, column)})"
        )

    def factored(self, estimates_df: DataFrame) -> DataFrame:
        """Add the Cholesky factor columns and ``log_det``."""
        cholesky_exprs = [
            f"{self._factor_sql(j, i)} AS l{j}_{i}" for i, j in self.pairs
        ]
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in range(self.width))
        return estimates_df.selectExpr("*", *cholesky_exprs).selectExpr(
            "*", f"{log_det} AS log_det"
        )

    def with_distance(self, joined_df: DataFrame) -> DataFrame:
        """Add ``distance2``, the squared Mahalanobis distance, to points joined with a Cholesky-factored estimate."""
        for i in range(self.width):
            prior_terms = "".join(f" - l{i}_{k} * z{k}" for k in range(i))
            joined_df = joined_df.selectExpr(
                "*", f"(x{i} - m{i}{prior_terms}) / l{i}_{i} AS z{i}"
            )
        return joined_df.selectExpr(
            "*", f"{' + '.join(f'z{i} * z{i}' for i in range(self.width))} AS distance2"
        )

    def moments(self, points_df: DataFrame, *keys: str) -> DataFrame:
        """Aggregate the count ``n``, feature sums and sums of pairwise products for each key."""
        sums = [f"sum(x{i}) AS s{i}" for i in range(self.width)]
        products = [f"sum(x{i} * x{j}) AS s{i}_{j}" for i, j in self.pairs]
        return points_df.groupBy(*keys).agg(
            *map(expr, ["count(*) AS n", *sums, *products])
        )

    def estimate(self, moments_df: DataFrame, coverage: float, *keys: str) -> DataFrame:
        """Estimate mean and covariance from weighted moments of the central ``coverage`` fraction of a population."""
        # Trimming shrinks the covariance of a normal population by the consistency factor, so divide it out.
        cutoff = chi_squared_quantile(coverage, self.width)
        consistency_factor = double_sql(
            chi_squared_cdf(cutoff, self.width + 2) / coverage
        )

        def mean_sql(suffix: str) -> str:
            return f"sum(weight * s{suffix}) / sum(weight * n)"

        mean_exprs = [f"{mean_sql(str(i))} AS m{i}" for i in range(self.width)]
        covariance_exprs = [
            f"({mean_sql(f'{i}_{j}')} - {mean_sql(str(i))} * {mean_sql(str(j))}) / {consistency_factor} + {int(i == j)} AS c{i}_{j}"
            for i, j in self.pairs
        ]
        return self.factored(
            moments_df.groupBy(*keys).agg(*map(expr, mean_exprs + covariance_exprs))
        )


def _compute_initial_estimates(points_df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return two initial estimates per group: the sample mean and covariance, and medians with identity covariance."""
    moments_df = space.moments(points_df, "group").withColumns(
        {"start": lit(0), "weight": lit(1)}
    )
    # Rounding limits the number of distinct values that the exact median must buffer.
    medians = [expr(f"median(rint(4 * x{i})) / 4 AS m{i}") for i in range(space.width)]
    identity = {f"c{i}_{j}": lit(float(i == j)) for i, j in space.pairs}
    median_df = space.factored(
        points_df.groupBy("group")
        .agg(*medians)
        .withColumns({"start": lit(1), **identity})
    )
    initial_df = space.estimate(moments_df, 1.0, "group", "start").unionByName(
        median_df
    )
    return initial_df.withColumn("log_det", lit(math.inf))


def _run_concentration_step(
    distances_df: DataFrame, space: FeatureSpace, support_fraction: float
) -> DataFrame:
    """Refit each estimate on the closest ``support_fraction`` of its group's points."""
    bucket = floor(_SHELLS_PER_DOUBLING * log2(col("distance2") + 1e-3))
    buckets_df = space.moments(
        distances_df.withColumn("shell", bucket), "group", "start", "shell"
    )
    window = Window.partitionBy("group", "start")
    n_closer = F.sum("n").over(window.orderBy("shell")) - col("n")
    weight = least(
        (support_fraction * F.sum("n").over(window) - n_closer) / col("n"), lit(1.0)
    )
    return space.estimate(
        buckets_df.withColumn("weight", weight).filter("weight > 0"),
        support_fraction,
        "group",
        "start",
    )


def fit_robust_covariance(
    points_df: DataFrame, space: FeatureSpace, support_fraction: float, store: Store
) -> DataFrame:
    """Fit a reweighted, Cholesky-factored MCD estimate for each ``group``, scanning ``points_df`` once per step.

    Each estimate is robust to outliers making up as much as ``1 - support_fraction`` of its group.
    """
    estimates_df = store(_compute_initial_estimates(points_df, space))
    # The estimates are the same size at every step, so check once. In a shuffle join, Spark splits skewed groups.
    maybe_broadcast: Callable[[DataFrame], DataFrame] = (
        broadcast if fits_broadcast(estimates_df) else lambda df: df
    )

    def compute_distances(model_df: DataFrame) -> DataFrame:
        return space.with_distance(points_df.join(maybe_broadcast(model_df), "group"))

    for _ in range(MAX_STEPS):
        previous_df = estimates_df.select(
            "group", "start", col("log_det").alias("former")
        )
        estimates_df = store(
            _run_concentration_step(
                compute_distances(estimates_df), space, support_fraction
            )
        )
        comparison_df = estimates_df.join(
            maybe_broadcast(previous_df), ["group", "start"]
        )
        if not comparison_df.filter(col("former") - col("log_det") > TOLERANCE).count():
            break
    rank = row_number().over(
        Window.partitionBy("group").orderBy(F.round("log_det", 9), "start")
    )
    best_df = store(estimates_df.withColumn("place", rank).filter("place = 1"))
    inliers_df = compute_distances(best_df).filter(
        col("distance2") <= chi_squared_quantile(_REWEIGHTING_COVERAGE, space.width)
    )
    moments_df = space.moments(inliers_df, "group").withColumn("weight", lit(1))
    return maybe_broadcast(
        store(space.estimate(moments_df, _REWEIGHTING_COVERAGE, "group"))
    )
