"""PCA and SVD of scaled, uncentred features.

Spark aggregates the rows into moments; only the small square matrix is factorized on the driver. A fitted model
is applied as column expressions, so every row keeps its id and metadata and no join is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, try_divide

from styledrift.functions.vectors import dot_product_sql, quoted
from styledrift.operators.features import with_computed_vector
from styledrift.operators.moments import (
    Moments,
    compute_column_moments,
    compute_grouped_moments,
)
from styledrift.operators.ranking import top_n
from styledrift.sources.tables import local_frame

VARIANCE_THRESHOLD = 0.95
MAX_SINGULAR_VALUES = 10
# Tracks that score below this on the first singular vector are noise rather than music.
OUTLIER_CUTOFF = 7.5

_EIGENVALUE_TOLERANCE = 1e-13
_SINGULAR_VALUE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Components:
    """A PCA or SVD model fitted on ``n_rows`` rows.

    Features are multiplied by ``scale``. The rows of ``axes`` are unit vectors sorted by descending
    ``energy``, which is the variance for PCA and the squared singular value for SVD.
    The first ``kept`` axes span the reduced space.
    """

    features: tuple[str, ...]
    scale: np.ndarray
    energy: np.ndarray
    axes: np.ndarray
    kept: int
    n_rows: int

    SCHEMA = (
        "features array<string>, scale array<double>, energy array<double>, axes array<array<double>>,"
        " kept int, n_rows bigint"
    )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        arrays = (array.tolist() for array in (self.scale, self.energy, self.axes))
        return local_frame(
            spark, [(list(self.features), *arrays, self.kept, self.n_rows)], self.SCHEMA
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Components":
        """Deserialize a model from a DataFrame produced by ``to_frame``."""
        row = df.first()
        return cls(
            tuple(row.features),
            *map(np.array, (row.scale, row.energy, row.axes)),
            row.kept,
            row.n_rows,
        )


def explained_ratios(energy: np.ndarray) -> np.ndarray:
    """Return each component's fraction of the total energy, or an empty array if the total is zero."""
    return energy / energy.sum() if energy.any() else energy[:0]


def select_components(
    energy: np.ndarray,
    rule: Literal["below", "reach"],
    threshold: float = VARIANCE_THRESHOLD,
) -> int:
    """Return the number of leading components to keep, at least one.

    ``reach`` keeps the fewest components whose cumulative explained ratio reaches the threshold; ``below``
    keeps one fewer. If the threshold is never reached, all are kept.
    """
    if rule not in ("below", "reach"):
        raise ValueError(f"rule must be 'below' or 'reach', not {rule!r}")
    n_below = int(np.sum(np.cumsum(explained_ratios(energy)) < threshold))
    return min(max(n_below + (rule == "reach"), 1), len(energy))


def _normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Resolve sign ambiguity by making each axis's largest-magnitude weight positive. Ties use the first weight."""
    magnitudes = np.abs(axes)
    max_idx = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-12, axis=1
    )
    return axes * np.sign(axes[np.arange(len(axes)), max_idx])[:, None]


def principal_axes(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the covariance matrix's eigenvalues in descending order and its unit eigenvectors as rows."""
    variances, eigenvectors = np.linalg.eigh(moments.covariance)
    variances[variances < _EIGENVALUE_TOLERANCE * variances[-1]] = 0
    return variances[::-1], _normalize_signs(eigenvectors.T[::-1])


def singular_axes(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the uncentred data's singular values in descending order and its unit right singular vectors as rows.

    The sign of the first vector is chosen so that the mean score on it is positive.
    """
    variances, axes = principal_axes(moments)
    # The small stacked matrix has the same Gram matrix as the full data, and its SVD avoids squaring the condition number.
    scatter_factor = axes * np.sqrt(variances * max(moments.n - 1, 0))[:, None]
    _, singular_values, vectors = np.linalg.svd(
        np.vstack([moments.mean * np.sqrt(moments.n), scatter_factor])
    )
    singular_values[
        singular_values < _SINGULAR_VALUE_TOLERANCE * singular_values[0]
    ] = 0
    vectors = _normalize_signs(vectors)
    if vectors[0] @ moments.mean < 0:
        vectors[0] *= -1
    return singular_values, vectors


def pca_from_moments(
    moments: Moments,
    features: Sequence[str],
    threshold: float = VARIANCE_THRESHOLD,
    k: int | None = None,
    rule: Literal["below", "reach"] = "below",
) -> Components:
    """Fit PCA from precomputed moments. See ``fit_pca``."""
    if k is not None and not 1 <= k <= len(features):
        raise ValueError(f"k must lie between 1 and {len(features)}, not {k}")
    scale = moments.unit_scale
    variances, axes = principal_axes(moments.scaled(scale))
    n_components = k or select_components(variances, rule, threshold)
    return Components(tuple(features), scale, variances, axes, n_components, moments.n)


def svd_from_moments(
    moments: Moments,
    features: Sequence[str],
    threshold: float = VARIANCE_THRESHOLD,
    max_k: int = MAX_SINGULAR_VALUES,
) -> Components:
    """Fit a truncated SVD from precomputed moments. See ``fit_svd``."""
    scale = moments.unit_scale
    singular_values, axes = singular_axes(moments.scaled(scale))
    rank = min(np.count_nonzero(singular_values), max_k)
    energy = singular_values[:rank] ** 2
    n_components = select_components(energy, "reach", threshold)
    return Components(
        tuple(features), scale, energy, axes[:rank], n_components, moments.n
    )


def fit_pca(
    df: DataFrame,
    features: Sequence[str],
    threshold: float = VARIANCE_THRESHOLD,
    k: int | None = None,
    rule: Literal["below", "reach"] = "below",
) -> Components:
    """Scale the features to unit variance and fit PCA. Keep ``k`` components if given, otherwise apply ``rule``."""
    return pca_from_moments(
        compute_column_moments(df, features), features, threshold, k, rule
    )


def fit_svd(
    df: DataFrame,
    features: Sequence[str],
    threshold: float = VARIANCE_THRESHOLD,
    max_k: int = MAX_SINGULAR_VALUES,
) -> Components:
    """Scale the features to unit variance and compute the ``max_k`` largest non-zero singular values.

    Explained ratios are relative to those values only. The fewest components that reach ``threshold`` are kept.
    """
    return svd_from_moments(
        compute_column_moments(df, features), features, threshold, max_k
    )


def explained_variance(
    spark: SparkSession, model: Components, threshold: float = VARIANCE_THRESHOLD
) -> DataFrame:
    """Return each component's variance, explained ratio, and whether it is kept or needed to reach ``threshold``."""
    n_needed = select_components(model.energy, "reach", threshold)
    ratios = explained_ratios(model.energy)
    rows = [
        (component, *stats, component <= model.kept, component <= n_needed)
        for component, stats in enumerate(zip(model.energy, ratios, ratios.cumsum()), 1)
    ]
    schema = "component int, variance double, ratio double, cumulative double, kept boolean, needed boolean"
    return local_frame(spark, rows, schema)


def singular_spectrum(spark: SparkSession, model: Components) -> DataFrame:
    """Return each singular value, its fraction of the sum of squared values, and whether it is kept."""
    ratios = explained_ratios(model.energy)
    rows = [
        (component, *stats, component <= model.kept)
        for component, stats in enumerate(
            zip(np.sqrt(model.energy), ratios, ratios.cumsum()), 1
        )
    ]
    schema = "component int, singular_value double, ratio double, cumulative double, kept boolean"
    return local_frame(spark, rows, schema)


def full_spectrum(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return the PCA variances and singular values of the scaled data, or no rows if it has zero variance."""
    scaled_moments = moments.scaled(moments.unit_scale)
    variances = principal_axes(scaled_moments)[0]
    singular_values = singular_axes(scaled_moments)[0]
    ratios = explained_ratios(variances)
    rows = [
        (component, *stats)
        for component, stats in enumerate(
            zip(variances, ratios, ratios.cumsum(), singular_values), 1
        )
    ]
    schema = "component int, variance double, ratio double, cumulative double, singular_value double"
    return local_frame(spark, rows, schema)


def loadings(spark: SparkSession, model: Components, n: int | None = None) -> DataFrame:
    """Return ``(component, feature, weight)`` rows for the kept components, or for the first ``n``."""
    rows = [
        (component, feature, weight)
        for component, axis in enumerate(model.axes[: n or model.kept], 1)
        for feature, weight in zip(model.features, axis)
    ]
    return local_frame(spark, rows, "component int, feature string, weight double")


def _with_matrix_product(
    df: DataFrame, features: Sequence[str], weights: np.ndarray, output_col: str
) -> DataFrame:
    """Add ``weights @ features`` as an array column."""
    input_exprs = [quoted(name) for name in features]
    return with_computed_vector(
        df,
        input_exprs,
        lambda cols: (dot_product_sql(cols, row) for row in weights),
        output_col,
    )


def project(
    df: DataFrame, model: Components, output_col: str = "coords", n: int | None = None
) -> DataFrame:
    """Add each row's scores on the kept axes, or on the first ``n``. Rows are scaled but not centred."""
    return _with_matrix_product(
        df, model.features, model.axes[: n or model.kept] * model.scale, output_col
    )


def with_left_singular_vectors(
    df: DataFrame, model: Components, output_col: str = "u"
) -> DataFrame:
    """Add each record's row of U in the truncated SVD ``U S V'``: its scores divided by the singular values."""
    weights = model.axes * model.scale / np.sqrt(model.energy)[:, None]
    return _with_matrix_product(df, model.features, weights[: model.kept], output_col)


def _with_first_score(df: DataFrame, model: Components) -> DataFrame:
    """Add ``score``, the projection onto the first axis, or null if the model has no axes."""
    return project(df, model, "score", n=1).withColumn("score", get("score", 0))


def find_lowest_outliers(
    df: DataFrame,
    model: Components,
    cutoff: float = OUTLIER_CUTOFF,
    n: int = 10,
    key_col: str = "id",
) -> DataFrame:
    """Return the ``n`` rows that score furthest below ``cutoff`` on the first singular vector.

    Adds ``rank`` and ``first_component``, which is the score divided by the first singular value.
    """
    outliers_df = top_n(
        _with_first_score(df, model).filter(col("score") < cutoff),
        ["score", key_col],
        n,
    )
    first_singular_value = float(np.sqrt(model.energy.max(initial=0)))
    return outliers_df.withColumn(
        "first_component", try_divide("score", lit(first_singular_value))
    ).drop("score")


def outlier_influence(
    df: DataFrame, features: Sequence[str], cutoff: float = OUTLIER_CUTOFF
) -> DataFrame:
    """Compare PCA fits with and without the outliers that score below ``cutoff`` on the first singular vector.

    ``alignment`` is the absolute cosine similarity between corresponding axes; 1 means no influence.
    """
    moments = compute_column_moments(df, features)
    scored_df = _with_first_score(df, svd_from_moments(moments, features))
    full_model = pca_from_moments(moments, features)
    trimmed_model = fit_pca(scored_df.filter(col("score") >= cutoff), features)
    full_ratios, trimmed_ratios = (
        dict(enumerate(explained_ratios(model.energy)))
        for model in (full_model, trimmed_model)
    )
    rows = [
        (
            i + 1,
            full_ratios.get(i),
            trimmed_ratios.get(i),
            abs(full_model.axes[i] @ trimmed_model.axes[i]) if trimmed_ratios else None,
            full_model.n_rows - trimmed_model.n_rows,
        )
        for i in range(len(features))
    ]
    schema = "component int, ratio_all double, ratio_without double, alignment double, n_outliers bigint"
    return local_frame(df.sparkSession, rows, schema)


def variance_by_group(
    df: DataFrame,
    features: Sequence[str],
    by: str,
    threshold: float = VARIANCE_THRESHOLD,
) -> DataFrame:
    """Return each group's total variance and effective dimensionality, with features scaled over the whole table.

    ``effective_dims`` is the participation ratio of the group's PCA variances. All variance statistics are null
    for a group whose rows are identical.
    """
    moments_by_group = compute_grouped_moments(df, features, by)
    scale = sum(moments_by_group.values(), Moments.empty(len(features))).unit_scale

    def compute_stats(moments: Moments) -> tuple:
        variances, _ = principal_axes(moments.scaled(scale))
        if not variances.any():
            return None, None, None, None
        ratios = explained_ratios(variances)
        return (
            variances.sum(),
            ratios[0],
            select_components(variances, "reach", threshold),
            1 / (ratios @ ratios),
        )

    schema = (
        f"{quoted(by)} {dict(df.dtypes)[by]}, n_rows bigint, total_variance double, first_ratio double,"
        " n_needed int, effective_dims double"
    )
    return local_frame(
        df.sparkSession,
        [(key, m.n, *compute_stats(m)) for key, m in moments_by_group.items()],
        schema,
    )
