"""Fit a Bayesian interrupted time series model to any number of series.

Implements the additive model of Taylor and Letham, "Forecasting at Scale" (2018): the ``InterventionDesign``
terms with normal priors, plus a piecewise linear trend whose changepoints have a Laplace prior. Expressing
that prior as a normal scale mixture (Park and Casella, 2008) lets a Gibbs sampler draw all coefficients
jointly, so successive draws are nearly independent. Spark distributes the series, and each task samples them in
vectorized batches. Every series uses the same random numbers, so its result depends only on its own points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, size, when

from styledrift.operators.intervention import (
    INTERVAL,
    InterventionDesign,
    years_to_epoch_days,
    interval_quantiles,
)
from styledrift.operators.series import (
    Panel,
    explode_series,
    collect_series,
    apply_per_series,
    to_records,
)
from styledrift.session import get_shuffle_partitions

# The priors allow fitting short series; the extra uncertainty shows up as wider credible intervals.
SHORT_SERIES_DESIGN = InterventionDesign(min_years=4)

# A chain whose split R-hat exceeds this threshold has not converged.
MAX_R_HAT = 1.05

# Lower bound on the noise. Without it, a series that the model fits exactly would have an improper posterior.
_NOISE_FLOOR = 1e-4


@dataclass(frozen=True)
class SamplerConfig:
    """Prior scales and chain length for the Gibbs sampler.

    Scales apply to ``y`` divided by its maximum absolute value and time normalized to [0, 1]. The small
    ``changepoint_scale`` regularizes the trend so that it can't absorb the intervention effect. Each sample
    is one full iteration, which draws the coefficients, the changepoint variances and the noise.
    """

    trend_scale: float = 5.0
    effect_scale: float = 10.0
    noise_scale: float = 0.5
    changepoint_scale: float = 0.001
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    n_samples: int = 500
    warmup_steps: int = 100
    seed: int = 0


class _Posterior(NamedTuple):
    """Posterior draws along the last axis, in units of ``y``. ``columns @ coef`` gives the fitted value draws."""

    columns: np.ndarray
    coef: np.ndarray
    noise: np.ndarray
    per_unit: np.ndarray


def _build_scaled_design_matrix(
    panel: Panel, design: InterventionDesign, sampler: SamplerConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix, scaled so its coefficients have unit-scale priors, and each term's scale factor.

    The design terms come first, followed by the changepoint features.
    """
    present = panel.present
    series_idx = np.arange(len(panel.y))[:, None]
    n_years = present.sum(axis=1, keepdims=True)
    days = years_to_epoch_days(panel.years)
    time = (days - days[:, :1]) / (days[series_idx, n_years - 1] - days[:, :1])

    terms = design.matrix(panel.years)
    trend_idx = design.terms.index("trend")
    slope_idx = design.terms.index("slope")
    term_scales = np.full((len(terms), terms.shape[2]), sampler.effect_scale)
    term_scales[:, design.parts["trend_part"]] = sampler.trend_scale
    term_scales[:, slope_idx] /= terms[:, :, slope_idx].std(
        axis=1, ddof=1, where=present
    )
    terms[:, :, slope_idx] -= terms[:, :, slope_idx].mean(
        axis=1, keepdims=True, where=present
    )
    terms[:, :, trend_idx] = time

    # Place changepoints at evenly spaced observations in the early part of each series; short series get fewer.
    last_idx = (n_years * sampler.changepoint_range).astype(int) - 1
    n_active = last_idx.clip(0, sampler.n_changepoints)
    ordinals = np.arange(1, sampler.n_changepoints + 1)
    positions = np.where(
        ordinals <= n_active,
        np.rint(ordinals * last_idx / n_active.clip(min=1)),
        n_years - 1,
    )
    changepoint_features = (
        time[:, :, None] - time[series_idx, positions.astype(int)][:, None, :]
    ).clip(min=0)

    design_matrix = np.concatenate(
        [
            terms * term_scales[:, None, :],
            changepoint_features * sampler.changepoint_scale,
        ],
        axis=2,
    )
    return design_matrix * present[:, :, None], term_scales


def _sample_laplace_variances(
    values: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the latent normal variances of standard Laplace values. Their reciprocals are inverse Gaussian."""
    magnitude = np.abs(values)
    half_chi_square = rng.standard_normal(magnitude.shape[1]) ** 2 / 2
    root = (
        magnitude
        + half_chi_square
        + np.sqrt(half_chi_square * (half_chi_square + 2 * magnitude))
    )
    return np.where(
        rng.random(magnitude.shape[1]) * (root + magnitude) <= root,
        root,
        magnitude**2 / root,
    )


def _sample_posterior(
    panel: Panel, design: InterventionDesign, sampler: SamplerConfig
) -> _Posterior:
    design_matrix, term_scales = _build_scaled_design_matrix(panel, design, sampler)
    n_series, n_padded, n_columns = design_matrix.shape
    max_abs_y = np.abs(panel.y).max(axis=1, keepdims=True)
    y_scale = np.where(max_abs_y > 0, max_abs_y, 1)
    y = panel.y / y_scale

    gram = design_matrix.mT @ design_matrix
    xty = np.vecmat(y, design_matrix)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    gram_sqrt = (
        eigenvectors * np.sqrt(eigenvalues.clip(min=0))[:, None, :]
    ) @ eigenvectors.mT

    rng, noise_rng = np.random.default_rng(sampler.seed).spawn(2)
    n_steps = sampler.warmup_steps + sampler.n_samples
    dof = panel.present.sum(axis=1) - 1
    chi_squares = np.square(noise_rng.standard_normal((n_padded, n_steps))).cumsum(
        axis=0
    )[dof - 1]

    changepoint_cols = slice(len(design.terms), None)
    diag_idx = np.arange(n_columns)
    variances = np.ones((n_series, n_columns))
    noise = np.full((n_series, 1), sampler.noise_scale)
    ridge = gram.copy()
    coef_draws = []
    noise_draws = []
    for step in range(n_steps):
        # Perturbing both the data and the prior, then solving the ridge equations, gives an exact coefficient draw.
        ridge[:, diag_idx, diag_idx] = (
            gram[:, diag_idx, diag_idx] + noise**2 / variances
        )
        data_perturbation, prior_perturbation = rng.standard_normal((2, n_columns))
        perturbation = (
            gram_sqrt @ data_perturbation
            + noise / np.sqrt(variances) * prior_perturbation
        )
        coef = np.linalg.solve(ridge, (xty + noise * perturbation)[:, :, None])[:, :, 0]
        coef_draws.append(coef)
        noise_draws.append(noise)

        variances[:, changepoint_cols] = _sample_laplace_variances(
            coef[:, changepoint_cols], rng
        )

        # Metropolis-Hastings step: propose the noise from its likelihood and accept on the half-normal prior ratio.
        rss = np.square(y - np.matvec(design_matrix, coef)).sum(axis=1, keepdims=True)
        proposal = np.sqrt(rss / chi_squares[:, step, None])
        accepted = np.log(rng.random()) < (noise**2 - proposal**2) / (
            2 * sampler.noise_scale**2
        )
        noise = np.where(accepted & (proposal > _NOISE_FLOOR), proposal, noise)

    post_warmup = (
        np.stack(chain[-sampler.n_samples :], axis=2)
        for chain in (coef_draws, noise_draws)
    )
    return _Posterior(
        design_matrix,
        *(draws * y_scale[:, :, None] for draws in post_warmup),
        term_scales
    )


def _split_r_hat(draws: np.ndarray) -> np.ndarray:
    """Compute the Gelman-Rubin statistic over the two halves of each chain. Values near 1 indicate convergence."""
    half = draws.shape[1] // 2
    halves = draws[:, : 2 * half].reshape(-1, 2, half)
    between_var = halves.mean(axis=2).var(axis=1, ddof=1)
    within_var = halves.var(axis=2, ddof=1).mean(axis=1)
    return np.sqrt((half - 1) / half + between_var / within_var)


def _summarize_posteriors(
    summarize: Callable[[Panel, _Posterior], Sequence[np.ndarray]],
    fields: Sequence[str],
    design: InterventionDesign,
    sampler: SamplerConfig,
    per_point: bool,
) -> Column:
    """Sample and summarize the posterior of each series that spans the intervention. Other series get nulls."""

    def process_panel(panel: Panel) -> pa.ListArray:
        is_eligible = panel.covers(design)
        stats = np.full(
            (len(fields), len(is_eligible), panel.y.shape[1] if per_point else 1),
            np.nan,
        )
        if is_eligible.any():
            eligible_panel = Panel(*(array[is_eligible] for array in panel))
            stats[:, is_eligible] = summarize(
                eligible_panel, _sample_posterior(eligible_panel, design, sampler)
            )
        return to_records(
            dict(zip(fields, stats)), panel.present if per_point else None
        )

    return apply_per_series(process_panel, fields)


def _gather_and_repartition_series(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key, then run ``collect_series``, so that sampling uses every core.

    Spark would otherwise size partitions by bytes, which underestimates this CPU-bound work.
    """
    return collect_series(
        points.repartition(get_shuffle_partitions(points.sparkSession), *keys), keys
    )


def posterior_effects(
    points: DataFrame,
    keys: Sequence[str],
    design: InterventionDesign = SHORT_SERIES_DESIGN,
    interval: float = INTERVAL,
    sampler: SamplerConfig = SamplerConfig(),
) -> DataFrame:
    """Like ``regression.fit_effects``, but return posterior means, credible intervals and the ``r_hat`` diagnostic.

    Besides ``ok`` and ``unfit``, the status may be ``unconverged`` or ``underdetermined``; both still report estimates.
    An underdetermined series has no more years than the model has terms, so its estimates mostly reflect the priors.
    """
    quantiles = interval_quantiles(interval)

    def summarize(_: Panel, posterior: _Posterior) -> list[np.ndarray]:
        term_indices = map(design.terms.index, ("level", "slope"))
        effect_draws = [
            posterior.coef[:, idx] * posterior.per_unit[:, idx, None]
            for idx in term_indices
        ]
        stats = [
            stat
            for draws in effect_draws
            for stat in (draws.mean(axis=1), *np.quantile(draws, quantiles, axis=1))
        ]
        return [
            stat[:, None]
            for stat in (*stats, np.maximum(*map(_split_r_hat, effect_draws)))
        ]

    fields = [
        "level",
        "level_lower",
        "level_upper",
        "slope",
        "slope_lower",
        "slope_upper",
        "r_hat",
    ]
    summaries = inline(
        _summarize_posteriors(summarize, fields, design, sampler, per_point=False)
    )
    effects_df = _gather_and_repartition_series(points, keys).select(
        *keys, size("points").alias("n_years"), summaries
    )
    status = (
        when(col("level").isNull(), "unfit")
        .when(col("r_hat") > MAX_R_HAT, "unconverged")
        .when(col("n_years") <= len(design.terms), "underdetermined")
        .otherwise("ok")
    )
    return effects_df.select(*keys, status.alias("status"), "n_years", *fields)


def posterior_values(
    points: DataFrame,
    keys: Sequence[str],
    design: InterventionDesign = SHORT_SERIES_DESIGN,
    interval: float = INTERVAL,
    sampler: SamplerConfig = SamplerConfig(),
) -> DataFrame:
    """Like ``regression.fit_values``, but return posterior means and the posterior predictive interval."""
    quantiles = interval_quantiles(interval)

    def summarize(panel: Panel, posterior: _Posterior) -> list[np.ndarray]:
        normal_draws = np.random.default_rng(sampler.seed).standard_normal(
            (panel.y.shape[1], sampler.n_samples)
        )
        bounds = np.quantile(
            posterior.columns @ posterior.coef + posterior.noise * normal_draws,
            quantiles,
            axis=2,
        )
        contributions = posterior.columns * posterior.coef.mean(axis=2)[:, None, :]
        components = {
            name: contributions[:, :, terms].sum(axis=2)
            for name, terms in design.parts.items()
        }
        # The slope term was centred for its prior. Assign the resulting offset and the changepoints to the trend.
        offset = components["intervention_part"][:, :1].copy()
        components["intervention_part"] -= offset
        components["trend_part"] += offset + contributions[
            :, :, len(design.terms) :
        ].sum(axis=2)
        fitted = contributions.sum(axis=2)
        return [
            fitted,
            *bounds,
            *components.values(),
            fitted - components["intervention_part"],
        ]

    fields = ["fitted", "fitted_lower", "fitted_upper", *design.parts, "counterfactual"]
    return explode_series(
        _gather_and_repartition_series(points, keys),
        _summarize_posteriors(summarize, fields, design, sampler, per_point=True),
    )
