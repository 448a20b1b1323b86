"""Least-squares fits of the interrupted time series model to any number of series.

Spark aggregates and distributes the series; each task then fits its series with batched QR factorisations.
The trend, ramp and long-cycle terms are nearly collinear in short series, which rules out the normal equations.
All operators take ``points`` with the series' key columns, ``year`` and ``y``, one row per series and year.
"""

from collections.abc import Sequence
from dataclasses import replace
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    inline,
    lit,
    posexplode,
    size,
    transform,
)

from styledrift.functions.vectors import quoted
from styledrift.operators.intervention import (
    INTERVAL,
    InterventionDesign,
    interval_quantiles,
)
from styledrift.operators.series import (
    Panel,
    explode_series,
    collect_series,
    apply_per_series,
    to_records,
)

# A term is collinear if its norm is below this after projecting out the preceding terms.
_COLLINEARITY_TOLERANCE = 1e-9
# An RMSE below this is treated as numerical noise.
_MIN_RMSE = 0.001
# Relative and absolute tolerances, added together, within which a residual sum of squares ties with the minimum.
_RSS_RELATIVE_TIE, _RSS_ABSOLUTE_TIE = 1e-4, 1e-6


class _PanelFit(NamedTuple):
    """Batched fit results. Estimates are NaN for a series that can't be fitted; an omitted term has coefficient 0."""

    terms: np.ndarray
    omitted: np.ndarray
    coef: np.ndarray
    r_inverse: np.ndarray
    rss: np.ndarray
    variance: np.ndarray

    def part(self, terms: slice = slice(None)) -> np.ndarray:
        """Return the contribution of the given terms to the fitted value, per series and year."""
        return np.einsum("syt,st->sy", self.terms[:, :, terms], self.coef[:, terms])


def _fit_least_squares(panel: Panel, design: InterventionDesign) -> _PanelFit:
    design_matrix = design.matrix(panel.years) * panel.present[:, :, None]
    n_series, n_years, n_terms = design_matrix.shape
    omitted = ~design_matrix.any(axis=1) & (np.array(design.terms) == "event")

    # A pseudo-observation constrains an omitted term to 0 without affecting the rest of the fit.
    augmented = np.zeros((n_series, max(n_years, n_terms) + 1, n_terms + 1))
    augmented[:, :n_years, :-1] = design_matrix
    augmented[:, :n_years, -1] = panel.y
    augmented[:, -1, :-1] = omitted

    # With y as the last column, a single factorisation gives R, Q^T y and the residual norm.
    augmented_r = np.linalg.qr(augmented, mode="r")
    r = augmented_r[:, :-1, :-1]
    qty = augmented_r[:, :-1, -1]
    rss = augmented_r[:, -1, -1] ** 2

    residual_dof = panel.present.sum(axis=1) - (~omitted).sum(axis=1)
    is_full_rank = (
        np.abs(np.diagonal(r, axis1=1, axis2=2)) > _COLLINEARITY_TOLERANCE
    ).all(axis=1)
    can_fit = panel.covers(design) & is_full_rank & (residual_dof > 0)
    r_inverse = np.full(r.shape, np.nan)
    r_inverse[can_fit] = np.linalg.inv(r[can_fit])
    rss = np.where(can_fit, rss, np.nan)
    return _PanelFit(
        design_matrix,
        omitted,
        np.einsum("sij,sj->si", r_inverse, qty),
        r_inverse,
        rss,
        rss / residual_dof,
    )


def _critical_value(interval: float) -> float:
    """Return the two-sided normal critical value (z-score) for the given confidence level."""
    return round(NormalDist().inv_cdf(interval_quantiles(interval)[1]), 7)


def _estimate_coefficients(
    points: DataFrame, keys: Sequence[str], design: InterventionDesign
) -> DataFrame:
    """Return ``status``, ``n_years`` and ``estimates`` per series, with one ``(coef, std_err)`` estimate per term."""

    def estimate(panel: Panel) -> pa.ListArray:
        fit = _fit_least_squares(panel, design)
        std_err = np.sqrt(np.square(fit.r_inverse).sum(axis=2) * fit.variance[:, None])
        return to_records(
            {
                "coef": np.where(fit.omitted, np.nan, fit.coef),
                "std_err": np.where(fit.omitted, np.nan, std_err),
            }
        )

    series = collect_series(points, keys).select(
        *keys,
        size("points").alias("n_years"),
        apply_per_series(estimate, ["coef", "std_err"]).alias("estimates"),
    )
    return series.withColumn(
        "status", expr("if(estimates[0].coef IS NULL, 'unfit', 'ok')")
    )


def fit_coefficients(
    points: DataFrame,
    keys: Sequence[str],
    design: InterventionDesign = InterventionDesign(),
) -> DataFrame:
    """Return ``(keys, term, coef, std_err, n_years, status)`` with classical standard errors.

    A series with too few years or with collinear terms has the status ``unfit`` and null estimates. The
    event term is omitted, and null, in a series that has no event year.
    """
    exploded = _estimate_coefficients(points, keys, design).select(
        "*", posexplode("estimates").alias("position", "estimate")
    )
    term = lit(design.terms)[col("position")].alias("term")
    return exploded.select(*keys, term, "estimate.*", "n_years", "status")


def fit_effects(
    points: DataFrame,
    keys: Sequence[str],
    design: InterventionDesign = InterventionDesign(),
    interval: float = INTERVAL,
) -> DataFrame:
    """Return ``status``, ``n_years``, and the ``level`` and ``slope`` changes with confidence intervals, per series."""
    columns = []
    for term in ("level", "slope"):
        estimate = col("estimates")[design.terms.index(term)]
        coef = estimate["coef"]
        margin = _critical_value(interval) * estimate["std_err"]
        columns += [
            coef.alias(term),
            (coef - margin).alias(f"{term}_lower"),
            (coef + margin).alias(f"{term}_upper"),
        ]
    return _estimate_coefficients(points, keys, design).select(
        *keys, "status", "n_years", *columns
    )


def fit_values(
    points: DataFrame,
    keys: Sequence[str],
    design: InterventionDesign = InterventionDesign(),
    interval: float = INTERVAL,
) -> DataFrame:
    """Return each point with its ``fitted`` value, prediction interval and additive components.

    ``counterfactual`` is the fitted value without the intervention. All estimates are null in an unfit series.
    """
    z_score = _critical_value(interval)

    def predict(panel: Panel) -> pa.ListArray:
        fit = _fit_least_squares(panel, design)
        leverage = np.square(fit.terms @ fit.r_inverse).sum(axis=2)
        components = {name: fit.part(terms) for name, terms in design.parts.items()}
        margin = z_score * np.sqrt(fit.variance[:, None] * (1 + leverage))
        return to_records({"reach": margin, **components}, panel.present)

    predictions = explode_series(
        collect_series(points, keys),
        apply_per_series(predict, ["reach", *design.parts]),
    )
    counterfactual = col("trend_part") + col("cycle_part") + col("event_part")
    fitted = counterfactual + col("intervention_part")
    return predictions.select(
        *keys,
        "year",
        "y",
        fitted.alias("fitted"),
        (fitted - col("reach")).alias("fitted_lower"),
        (fitted + col("reach")).alias("fitted_upper"),
        *design.parts,
        counterfactual.alias("counterfactual"),
    )


def compute_residual_diagnostics(
    points: DataFrame,
    keys: Sequence[str],
    design: InterventionDesign = InterventionDesign(),
) -> DataFrame:
    """Return ``n_years``, ``rmse``, ``r_squared`` and the ``durbin_watson`` statistic for each fitted series.

    A Durbin-Watson statistic well below 2 indicates autocorrelated errors, and intervals that are too narrow. It
    is null when the residuals are only numerical noise. ``r_squared`` is null for a constant series.
    """

    def compute_metrics(panel: Panel) -> pa.ListArray:
        fit = _fit_least_squares(panel, design)
        y = panel.y
        present = panel.present
        n_years = present.sum(axis=1).clip(min=1)
        rmse = np.sqrt(fit.rss / n_years)
        total_ss = np.square(y - (y.sum(axis=1) / n_years)[:, None]).sum(
            axis=1, where=present
        )
        has_variance = (y != y[:, :1]).any(axis=1, where=present)
        residual_diff_ss = np.square(np.diff(y - fit.part())).sum(
            axis=1, where=present[:, 1:]
        )
        metrics = {
            "rmse": rmse,
            "r_squared": 1 - fit.rss / np.where(has_variance, total_ss, np.nan),
            "durbin_watson": residual_diff_ss
            / np.where(rmse >= _MIN_RMSE, fit.rss, np.nan),
        }
        return to_records({name: values[:, None] for name, values in metrics.items()})

    diagnostics = inline(
        apply_per_series(compute_metrics, ["rmse", "r_squared", "durbin_watson"])
    )
    return (
        collect_series(points, keys)
        .select(*keys, size("points").alias("n_years"), diagnostics)
        .dropna(subset="rmse")
    )


def scan_break_years(
    points: DataFrame,
    keys: Sequence[str],
    break_years: Sequence[int],
    design: InterventionDesign = InterventionDesign(),
) -> DataFrame:
    """Refit each series for every candidate ``break_year`` it covers, returning ``level``, ``slope`` and ``rss``.

    ``best`` flags the earliest year whose residual sum of squares is within tolerance of the series' minimum.
    """
    break_years = sorted(break_years)

    def fit_candidates(panel: Panel) -> pa.ListArray:
        fits = [
            _fit_least_squares(panel, replace(design, break_year=year))
            for year in break_years
        ]
        coef = np.stack([fit.coef for fit in fits], axis=1)
        rss = np.stack([fit.rss for fit in fits], axis=1)
        effects = {
            term: coef[:, :, design.terms.index(term)] for term in ("level", "slope")
        }
        return to_records({**effects, "rss": rss})

    series = collect_series(points, keys).select(
        *keys, apply_per_series(fit_candidates, ["level", "slope", "rss"]).alias("fits")
    )
    rss_threshold = array_min("fits.rss") * (1 + _RSS_RELATIVE_TIE) + _RSS_ABSOLUTE_TIE
    best_index = (
        array_position(transform("fits.rss", lambda rss: rss <= rss_threshold), True)
        - 1
    )
    exploded = series.withColumn("best", best_index).select(
        "*", posexplode("fits").alias("position", "fit")
    )
    return exploded.select(
        *keys,
        lit(break_years)[col("position")].alias("break_year"),
        "fit.*",
        (col("position") == col("best")).alias("best"),
    ).dropna(subset="rss")


def _predict(
    panel: Panel, design: InterventionDesign, years: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' predictions and standard errors for ``years``, or NaN if it can't be fitted."""
    fit = _fit_least_squares(panel, design)
    design_matrix = design.matrix(years) * ~fit.omitted[:, None, :]
    leverage = np.square(design_matrix @ fit.r_inverse).sum(axis=2)
    return np.matvec(design_matrix, fit.coef), np.sqrt(
        fit.variance[:, None] * (1 + leverage)
    )


def forecast_series(
    points: DataFrame,
    keys: Sequence[str],
    n_ahead: int = 5,
    design: InterventionDesign = InterventionDesign(),
    interval: float = INTERVAL,
) -> DataFrame:
    """Return the ``forecast``, its ``year``, prediction interval and backtest metrics per fitted series and ``horizon``.

    The rolling-origin backtest refits the series at each earlier year on the data up to that year. ``n_tests`` counts the
    origins whose target year was observed, and ``n_covered`` those whose interval contained the actual value. ``mae`` is
    their mean absolute error, and ``naive_mae`` that of repeating the origin's value; both are null if ``n_tests`` is 0.
    """
    z_score = _critical_value(interval)
    horizons = np.arange(1, n_ahead + 1)
    fields = [
        "year",
        "forecast",
        "reach",
        "n_tests",
        "n_covered",
        "error",
        "naive_error",
    ]

    def forecast_and_backtest(panel: Panel) -> pa.ListArray:
        latest_forecast = np.full((3, len(panel.y), n_ahead), np.nan)
        totals = np.zeros((4, len(panel.y), n_ahead))
        for origin in np.unique(
            panel.years[panel.present & (panel.years >= design.break_year)]
        ):
            predicted, std_err = _predict(
                panel.through(origin), design, origin + horizons
            )
            margin, (origin_value, *future_values) = z_score * std_err, map(
                panel.at, range(origin, origin + n_ahead + 1)
            )
            actual = np.column_stack(future_values)
            is_valid_origin = ~np.isnan(predicted + origin_value[:, None])
            latest_forecast = np.where(
                is_valid_origin,
                np.broadcast_arrays(origin + horizons, predicted, margin),
                latest_forecast,
            )
            abs_error = np.abs(actual - predicted)
            metrics = [
                np.ones_like(abs_error),
                abs_error <= margin + _MIN_RMSE,
                abs_error,
                np.abs(actual - origin_value[:, None]),
            ]
            totals += np.where(is_valid_origin & ~np.isnan(actual), metrics, 0)
        return to_records(dict(zip(fields, [*latest_forecast, *totals])))

    forecasts = collect_series(points, keys).select(
        *keys,
        posexplode(apply_per_series(forecast_and_backtest, fields)).alias(
            "position", "row"
        ),
    )
    return (
        forecasts.select(*keys, "position", "row.*")
        .dropna(subset="forecast")
        .selectExpr(
            *map(quoted, keys),
            "position + 1 AS horizon",
            "int(year) AS year",
            "forecast",
            "forecast - reach AS forecast_lower",
            "forecast + reach AS forecast_upper",
            "int(n_tests) AS n_tests",
            "int(n_covered) AS n_covered",
            "try_divide(error, n_tests) AS mae",
            "try_divide(naive_error, n_tests) AS naive_mae",
        )
    )
