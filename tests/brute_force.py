"""Single-machine reference implementations of the numeric algorithms, written for clarity and independent of the library."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

import numpy as np

from styledrift.queries.catalogue_sql import CLEAN_TRACK_CATALOGUE
from styledrift.schemas import FEATURES
from tests.helpers import run_sql

Z_80 = 1.2815516
PEAK_YEARS = (1966, 1993)
TERMS = [
    "intercept",
    "trend",
    "level",
    "slope",
    "event",
    "sin1",
    "cos1",
    "sin2",
    "cos2",
    "sin3",
    "cos3",
]


class TrackArrays(NamedTuple):
    ids: list[str]
    years: np.ndarray
    values: np.ndarray


def _load_arrays(data_dir: str, sql: str, n_dims: int) -> TrackArrays:
    rows = run_sql(data_dir, sql).rows
    rows = [row for row in rows if np.isfinite(row[2]).all()]
    values = np.array([row[2] for row in rows]).reshape(-1, n_dims)
    return TrackArrays(
        [row[0] for row in rows], np.array([row[1] for row in rows], dtype=int), values
    )


def features(data_dir: str, table: str = "tracks") -> TrackArrays:
    """Load feature vectors from a table or subquery, dropping rows with non-finite values."""
    feature_exprs = ", ".join(f"{name}::DOUBLE" for name in FEATURES)
    return _load_arrays(
        data_dir, f"SELECT id, year, [{feature_exprs}] FROM {table}", len(FEATURES)
    )


def cleaned_features(data_dir: str) -> TrackArrays:
    return features(data_dir, f"({CLEAN_TRACK_CATALOGUE})")


def load_vectors(data_dir: str) -> TrackArrays:
    return _load_arrays(data_dir, "SELECT id, year, coords FROM track_vectors", 8)


def unit_scale(x: np.ndarray) -> np.ndarray:
    return np.array(
        [1 / column.std(ddof=1) if len(set(column)) > 1 else 0.0 for column in x.T]
    )


def _normalize_signs(axes: np.ndarray) -> np.ndarray:
    return np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    ).reshape(axes.shape)


def compute_pca(scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variances and axes of the principal components."""
    covariance = (
        np.cov(scaled.T) if len(scaled) > 1 else np.zeros((scaled.shape[1],) * 2)
    )
    variances, axes = np.linalg.eigh(covariance)
    return variances[::-1].clip(min=0), _normalize_signs(axes.T[::-1])


def n_components_for_threshold(energy: np.ndarray) -> int:
    return next(
        (
            n
            for n in range(1, len(energy) + 1)
            if energy[:n].sum() >= 0.95 * energy.sum()
        ),
        0,
    )


def select_principal_axes(x: np.ndarray) -> np.ndarray:
    variances, axes = compute_pca(x * unit_scale(x))
    return axes[: max(n_components_for_threshold(variances) - 1, 1)]


def project(x: np.ndarray, fitted_to: np.ndarray) -> np.ndarray:
    return (x * unit_scale(fitted_to)) @ select_principal_axes(fitted_to).T


def compute_svd(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ten non-zero singular values of the scaled data and their right singular vectors."""
    scaled = x * unit_scale(x)
    if not scaled.any():
        return np.empty(0), np.empty((0, x.shape[1]))
    _, singular_values, axes = np.linalg.svd(scaled, full_matrices=False)
    rank = min(np.linalg.matrix_rank(scaled), 10)
    axes = _normalize_signs(axes[:rank])
    axes[0] *= np.sign((scaled @ axes[0]).mean())
    return singular_values[:rank], axes


def compute_centroids(
    years: np.ndarray, coords: np.ndarray, lookback: int | None = 2
) -> dict[int, np.ndarray]:
    distinct_years = sorted(set(years.tolist()))
    max_lag = np.inf if lookback is None else lookback
    return {
        year: coords[(year - max_lag <= years) & (years <= year)].mean(axis=0)
        for year in distinct_years[lookback:]
    }


def count_bands(
    years: np.ndarray, coords: np.ndarray, centroids: dict | None = None
) -> Counter:
    """Count rows per ``(year, band)``, excluding band 0."""
    centroids = compute_centroids(years, coords) if centroids is None else centroids
    rows = zip(years.tolist(), coords)
    keys = (
        (year, int(np.linalg.norm(x - centroids[year])))
        for year, x in rows
        if year in centroids
    )
    return Counter(key for key in keys if key[1] >= 1)


class RegressionResult(NamedTuple):
    terms: dict[str, np.ndarray]
    coef: dict[str, float]
    std_err: dict[str, float]
    residuals: np.ndarray
    leverage: np.ndarray
    variance: float


def _to_epoch_days(years: np.ndarray) -> np.ndarray:
    return np.array([(date(year, 1, 1) - date(1970, 1, 1)).days for year in years])


def build_model_terms(
    years: np.ndarray, break_year: int = 2000, events: Iterable = PEAK_YEARS
) -> dict[str, np.ndarray]:
    t = years - break_year
    fourier_terms = [
        trig_fn(2 * np.pi * j * _to_epoch_days(years) / 14610)
        for j in (1, 2, 3)
        for trig_fn in (np.sin, np.cos)
    ]
    return dict(
        zip(
            TERMS,
            [
                t * 0 + 1,
                t,
                t >= 0,
                np.maximum(t, 0),
                np.isin(years, events),
                *fourier_terms,
            ],
        )
    )


def fit_ols(
    series: dict[int, float], break_year: int = 2000, events: Iterable = PEAK_YEARS
) -> RegressionResult | None:
    """Fit OLS via the pseudo-inverse, with years in ascending order. Return None if the series cannot be fitted."""
    years = np.array(sorted(series))
    t = years - break_year
    if len(years) < 20 or (t < 0).sum() < 2 or (t >= 0).sum() < 2:
        return None
    terms = build_model_terms(years, break_year, events)
    if not terms["event"].any():
        del terms["event"]
    design = np.array(list(terms.values()), dtype=float).T
    y = np.array([series[year] for year in years], dtype=float)
    if np.linalg.matrix_rank(design) < len(terms):
        return None
    pseudo_inverse = np.linalg.pinv(design)
    residuals = y - design @ (pseudo_inverse @ y)
    variance = residuals @ residuals / (len(y) - len(terms))
    std_err = np.sqrt(variance * np.diag(pseudo_inverse @ pseudo_inverse.T))
    coef = dict(zip(terms, pseudo_inverse @ y))
    std_err = dict(zip(terms, std_err))
    return RegressionResult(
        terms, coef, std_err, residuals, np.diag(design @ pseudo_inverse), variance
    )


def compute_forecasts(
    series: dict[int, float], origin: int
) -> dict[int, tuple[float, float]] | None:
    """Return the forecast and 80% prediction interval half-width per horizon.

    Trains on the years up to and including ``origin``. Returns None if the series cannot be fitted.
    """
    fit = fit_ols({year: y for year, y in series.items() if year <= origin})
    if fit is None:
        return None
    future_terms = build_model_terms(origin + np.arange(1, 6))
    future_design = np.array([future_terms[term] for term in fit.terms], dtype=float).T
    leverage = np.square(
        future_design
        @ np.linalg.pinv(np.array(list(fit.terms.values()), dtype=float).T)
    ).sum(axis=1)
    return dict(
        enumerate(
            zip(
                future_design @ list(fit.coef.values()),
                Z_80 * np.sqrt(fit.variance * (1 + leverage)),
            ),
            1,
        )
    )


def sample_posterior(
    years: np.ndarray, y: np.ndarray, changepoint_scale: float
) -> dict[str, np.ndarray]:
    """Sample the posterior of the level and slope using importance resampling instead of MCMC.

    Changepoint deltas and the noise scale are drawn independently of the data, then resampled by posterior weight.
    The remaining coefficients are conditionally Gaussian.
    """
    rng = np.random.default_rng(0)
    n_proposals = 400_000
    terms = build_model_terms(years)
    time = (_to_epoch_days(years) - _to_epoch_days(years)[0]) / np.ptp(
        _to_epoch_days(years)
    )
    slope_std = terms["slope"].std(ddof=1)
    terms.update(trend=time, slope=(terms["slope"] - terms["slope"].mean()) / slope_std)
    prior_scales = np.array([5, 5] + [10] * 9)
    u, singular_values, vt = np.linalg.svd(
        np.array(list(terms.values()), dtype=float).T * prior_scales
    )

    last_index = int(0.8 * len(years)) - 1
    changepoints = time[
        np.linspace(0, last_index, min(25, last_index) + 1).round().astype(int)[1:]
    ]
    deltas = rng.laplace(scale=changepoint_scale, size=(n_proposals, len(changepoints)))
    residuals = (y / y.max() - deltas @ np.maximum(time - changepoints[:, None], 0)) @ u
    sigma = rng.uniform(0.001, 0.08, size=(n_proposals, 1))
    variances = (
        sigma**2 + np.pad(singular_values, (0, len(years) - len(singular_values))) ** 2
    )
    log_weights = (
        -0.5 * (residuals**2 / variances + np.log(variances)).sum(axis=1)
        - 2 * sigma[:, 0] ** 2
    )
    weights = np.exp(log_weights - log_weights.max())
    indices = rng.choice(n_proposals, 50_000, p=weights / weights.sum())

    residuals = residuals[indices, :11]
    sigma = sigma[indices]
    variances = variances[indices, :11]
    rotated_coef = rng.normal(
        residuals * singular_values / variances, sigma / np.sqrt(variances)
    )
    coef = dict(zip(TERMS, (rotated_coef @ vt * prior_scales * y.max()).T))
    return {"level": coef["level"], "slope": coef["slope"] / slope_std}


def group_by_series(points: Iterable[tuple]) -> dict[tuple, dict[int, float]]:
    """Group ``(*key, year, y)`` rows into series. A null ``y`` creates the series but adds no data point."""
    series = defaultdict(dict)
    for *key, year, y in points:
        series[tuple(key)].update({} if y is None else {year: y})
    return {key: dict(sorted(values.items())) for key, values in series.items()}


def estimate_effects(
    points: Iterable[tuple], events: Iterable = PEAK_YEARS
) -> list[tuple]:
    """Return ``(*key, n_years, level, lower, upper, slope, lower, upper)`` for each series."""
    rows = []
    for key, series in group_by_series(points).items():
        fit = fit_ols(series, events=events)
        term_signs = [
            (term, sign) for term in ("level", "slope") for sign in (0, -1, 1)
        ]
        estimates = (
            fit and fit.coef[term] + sign * Z_80 * fit.std_err[term]
            for term, sign in term_signs
        )
        rows.append((*key, len(series), *estimates))
    return rows


def estimate_band_effects(years: np.ndarray, coords: np.ndarray) -> list[tuple]:
    counts = count_bands(years, coords)
    return estimate_effects(
        (f"{band} - {band + 1}", year, n)
        for (year, band), n in counts.items()
        if band <= 8
    )


def estimate_band_effects_with_sizes(
    years: np.ndarray, coords: np.ndarray
) -> list[tuple]:
    """Return the rows of ``estimate_band_effects`` with each band's row count inserted after its label."""
    sizes = Counter()
    for (_, band), n in count_bands(years, coords).items():
        sizes[f"{band} - {band + 1}"] += n
    return [
        (label, sizes[label], *rest)
        for label, *rest in estimate_band_effects(years, coords)
    ]


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([np.square(x - centre).sum(axis=1) for centre in centres], axis=1)


def run_lloyd(x: np.ndarray, centres: np.ndarray, max_iter: int = 20) -> np.ndarray:
    for _ in range(max_iter):
        labels = squared_distances(x, centres).argmin(axis=1)
        new_centres = np.array(
            [
                x[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centres)
            ]
        )
        centres, max_shift = (
            new_centres,
            np.linalg.norm(new_centres - centres, axis=1).max(),
        )
        if max_shift <= 1e-4:
            break
    return centres


def best_kmeans_cost(x: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest cost across ``n_init`` independent k-means++ runs on the full dataset."""
    costs = []
    for rng in np.random.default_rng(0).spawn(n_init):
        centres = [rng.choice(x)]
        while (
            len(centres) < k
            and (min_sq_distances := squared_distances(x, centres).min(axis=1)).any()
        ):
            centres.append(rng.choice(x, p=min_sq_distances / min_sq_distances.sum()))
        costs.append(
            squared_distances(x, run_lloyd(x, np.array(centres))).min(axis=1).sum()
        )
    return min(costs)


def compute_silhouettes(x: np.ndarray, labels: Iterable) -> np.ndarray:
    """Return each row's silhouette score, using pairwise squared Euclidean distances."""
    _, cluster_ids, sizes = np.unique(
        list(labels), return_inverse=True, return_counts=True
    )
    scores = np.zeros(len(x))
    for i, cluster in enumerate(cluster_ids):
        if sizes[cluster] > 1 and len(sizes) > 1:
            distance_sums = np.bincount(cluster_ids, np.square(x - x[i]).sum(axis=1))
            a = distance_sums[cluster] / (sizes[cluster] - 1)
            b = np.delete(distance_sums / sizes, cluster).min()
            scores[i] = (b - a) / max(a, b) if a != b else 0
    return scores
