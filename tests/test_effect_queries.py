"""Test the time series queries against a per-series pseudo-inverse (OLS) reference implementation."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from styledrift.queries import effects, streams
from styledrift.queries.catalogue_sql import MERGE_FEED_INTO_CATALOGUE
from styledrift.queries.effects_sql import ITS_DESIGN_TERMS
from styledrift.queries.genres_sql import TRACK_TAGS
from styledrift.queries.streams_sql import STREAM_CLEAN_FEED
from styledrift.schemas import FEATURES
from tests import brute_force
from tests.brute_force import TERMS, Z_80
from tests.helpers import assert_rows_equal, run_sql

# Over twenty consecutive years the design terms are nearly collinear, so both solvers lose some precision.
TOLERANCE = 1e-6


@pytest.fixture
def points(data_dir):
    return run_sql(
        data_dir, f"SELECT market_id, bin_index, year, y FROM ({ITS_DESIGN_TERMS})"
    ).rows


@pytest.fixture
def fits(points):
    return [
        (key, series, brute_force.fit_ols(series))
        for key, series in brute_force.group_by_series(points).items()
    ]


def test_its_coefficients(result_of, fits):
    expected = [
        (
            *key,
            term,
            fit and fit.coef.get(term),
            fit and fit.std_err.get(term),
            len(series),
            "ok" if fit else "unfit",
        )
        for key, series, fit in fits
        for term in TERMS
    ]
    assert_rows_equal(result_of(effects.its_coefficients), expected, TOLERANCE)


def test_its_effects(result_of, points):
    expected = [
        (*row[:2], "unfit" if row[3] is None else "ok", *row[2:])
        for row in brute_force.estimate_effects(points)
    ]
    assert_rows_equal(result_of(effects.its_effects), expected, TOLERANCE)


def test_its_fitted_values(result_of, fits):
    def predict_with_interval(fit, i, y):
        margin = Z_80 * np.sqrt(fit.variance * (1 + fit.leverage[i]))
        return [y - fit.residuals[i] + sign * margin for sign in (0, -1, 1)]

    expected = [
        (*key, year, y, *(predict_with_interval(fit, i, y) if fit else [None] * 3))
        for key, series, fit in fits
        for i, (year, y) in enumerate(series.items())
    ]
    assert_rows_equal(result_of(effects.its_fitted_values), expected, TOLERANCE)


def test_its_components(result_of, fits):
    expected = []
    for key, series, fit in fits:
        for i, year in enumerate(series if fit else ()):
            term_groups = (TERMS[:2], TERMS[5:], ["event"], ["level", "slope"])
            components = [
                sum(
                    (fit.coef[t] * fit.terms[t][i] for t in group if t in fit.coef), 0.0
                )
                for group in term_groups
            ]
            expected.append((*key, year, *components, sum(components[:3])))
    assert_rows_equal(result_of(effects.its_components), expected, TOLERANCE)


def test_its_residual_checks(result_of, fits):
    expected = []
    for key, series, fit in fits:
        if fit:
            rss = fit.residuals @ fit.residuals
            tss = np.var(list(series.values())) * len(series)
            rmse = np.sqrt(rss / len(series))
            durbin_watson = (
                np.square(np.diff(fit.residuals)).sum() / rss if rmse >= 0.001 else None
            )
            expected.append(
                (*key, len(series), rmse, 1 - rss / tss if tss else None, durbin_watson)
            )
    assert_rows_equal(result_of(effects.its_residual_checks), expected, TOLERANCE)


def test_its_break_year_scan(result_of, points):
    expected = []
    for key, series in brute_force.group_by_series(points).items():
        fits = {
            year: fit
            for year in range(1995, 2006)
            if (fit := brute_force.fit_ols(series, year))
        }
        rss = {year: fit.residuals @ fit.residuals for year, fit in fits.items()}
        best_year = min(
            (year for year in rss if rss[year] <= 1.0001 * min(rss.values()) + 1e-6),
            default=None,
        )
        for year, fit in fits.items():
            expected.append(
                (
                    *key,
                    year,
                    fit.coef["level"],
                    fit.coef["slope"],
                    rss[year],
                    year == best_year,
                )
            )
    assert_rows_equal(result_of(effects.its_break_year_scan), expected, TOLERANCE)


def test_its_share_effects(result_of, points):
    band_counts, totals = Counter(), Counter()
    for market, band, year, y in points:
        band_counts[market, band, year] += y
        totals[market, year] += y
    shares = [
        (
            market,
            band,
            year,
            100 * band_counts[market, band, year] / total if total > 0 else None,
        )
        for market, band in {point[:2] for point in points}
        for (total_market, year), total in totals.items()
        if total_market == market
    ]
    assert_rows_equal(
        result_of(effects.its_share_effects),
        brute_force.estimate_effects(shares),
        TOLERANCE,
    )


def test_genre_release_effects(result_of, data_dir):
    sql = f"SELECT tag, year, count(DISTINCT id) FROM tracks JOIN {TRACK_TAGS} USING (id) GROUP BY ALL"
    expected = brute_force.estimate_effects(run_sql(data_dir, sql).rows)
    assert_rows_equal(result_of(effects.genre_release_effects), expected, TOLERANCE)


def test_feature_trend_effects(result_of, data_dir):
    _, years, x = brute_force.features(data_dir)
    points = [
        (feature, measure, year, y)
        for year in set(years.tolist())
        for feature, values in zip(FEATURES, x[years == year].T)
        for measure, y in (
            ("mean", values.mean()),
            ("spread", values.std(ddof=1) if len(values) > 1 else None),
        )
    ]
    assert_rows_equal(
        result_of(effects.feature_trend_effects), brute_force.estimate_effects(points)
    )


def test_bayesian_band_effects_match_ols_on_long_series(result_of, fits):
    rows = {row[:2]: row for row in result_of(effects.bayesian_band_effects).collect()}
    assert rows.keys() == {key for key, _, _ in fits}
    for key, series, fit in fits:
        row, n_before = rows[key], sum(year < 2000 for year in series)
        assert row.n_years == len(series)
        assert (
            (row.status != "unfit")
            == (min(n_before, len(series) - n_before) >= 2)
            == (None not in tuple(row))
        )
        assert (row.status == "ok") == (
            row.status != "unfit" and row.r_hat <= 1.05 and len(series) > len(TERMS)
        )
        if fit and len(series) >= 50 and fit.variance > 1e-6:
            assert row.r_hat < 1.05
            for term in ("level", "slope"):
                assert row[term] == pytest.approx(
                    fit.coef[term], abs=0.5 * fit.std_err[term]
                )
                width = row[f"{term}_upper"] - row[f"{term}_lower"]
                assert width == pytest.approx(2 * Z_80 * fit.std_err[term], rel=0.25)


def test_bayesian_fitted_values_match_ols_on_long_series(result_of, points, fits):
    rows = result_of(effects.bayesian_fitted_values).collect()
    assert_rows_equal([row[:4] for row in rows], points)
    residuals = brute_force.group_by_series(
        (*row[:3], row.y - row.fitted) for row in rows if row.fitted is not None
    )
    for key, series, fit in fits:
        if fit and len(series) >= 50 and fit.variance > 1e-6:
            assert list(residuals[key].values()) == pytest.approx(
                fit.residuals, abs=0.2 * np.sqrt(fit.variance)
            )


def test_bayesian_novelty_effects_match_ols_on_long_series(spark, sample_dir):
    _, years, x = brute_force.features(sample_dir)
    expected = sorted(
        brute_force.estimate_band_effects(years, brute_force.project(x, x))
    )
    rows = sorted(effects.bayesian_novelty_effects(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [ols_row[:2] for ols_row in expected]
    long_series = [
        (row, ols_row) for row, ols_row in zip(rows, expected) if row.n_years >= 50
    ]
    assert long_series
    for row, ols_row in long_series:
        assert row[2:5] == pytest.approx(
            ols_row[2:5], abs=0.15 * (ols_row[4] - ols_row[3])
        )
        assert row[5:8] == pytest.approx(
            ols_row[5:8], abs=0.15 * (ols_row[7] - ols_row[6])
        )


def test_bayesian_stored_vector_effects_match_ols_on_long_series(result_of, data_dir):
    _, years, coords = brute_force.load_vectors(data_dir)
    expected = sorted(brute_force.estimate_band_effects_with_sizes(years, coords))
    rows = sorted(result_of(effects.bayesian_stored_vector_effects).collect())
    assert [row[:3] for row in rows] == [ols_row[:3] for ols_row in expected]
    for row, ols_row in zip(rows, expected):
        if row.n_years >= 50:
            assert row.status == "ok"
            assert row[4:7] == pytest.approx(
                ols_row[3:6], abs=0.15 * (ols_row[5] - ols_row[4])
            )
            assert row[7:10] == pytest.approx(
                ols_row[6:9], abs=0.15 * (ols_row[8] - ols_row[7])
            )


def test_forecast_band_counts(result_of, fits):
    expected = []
    for key, series, fit in fits:
        forecasts_by_origin = {
            origin: forecasts
            for origin in series
            if fit and (forecasts := brute_force.compute_forecasts(series, origin))
        }
        for horizon in range(1, 6) if fit else ():
            backtests = [
                (
                    abs(series[origin + horizon] - value),
                    margin,
                    abs(series[origin + horizon] - series[origin]),
                )
                for origin, forecasts in forecasts_by_origin.items()
                for value, margin in [forecasts[horizon]]
                if origin + horizon in series
            ]
            value, margin = forecasts_by_origin[max(series)][horizon]
            n_covered = sum(
                int(abs_error <= error_bound + 0.001)
                for abs_error, error_bound, _ in backtests
            )
            mean_errors = (
                np.mean(backtests, axis=0)[[0, 2]] if backtests else (None, None)
            )
            forecast = (max(series) + horizon, value, value - margin, value + margin)
            expected.append(
                (*key, horizon, *forecast, len(backtests), n_covered, *mean_errors)
            )
    assert_rows_equal(result_of(effects.forecast_band_counts), expected, 10 * TOLERANCE)


def test_novelty_robustness_study(result_of, data_dir):
    _, years, x = brute_force.features(data_dir)
    scaled = x * brute_force.unit_scale(x)
    coords = scaled @ brute_force.compute_pca(scaled)[1].T
    in_window = "make_date(year, 1, 1) BETWEEN ds + lower_window AND ds + upper_window"
    event_years = run_sql(
        data_dir, f"SELECT DISTINCT year FROM tracks JOIN known_events ON {in_window}"
    ).rows
    counts = Counter()
    for n_components, (baseline, lookback) in product(
        (3, 6, 9, 12), {"cohort": 0, "history": None, "recent_2": 2}.items()
    ):
        for year, centroid in brute_force.compute_centroids(
            years, coords[:, :n_components], lookback
        ).items():
            distances = np.linalg.norm(
                coords[years == year, :n_components] - centroid, axis=1
            )
            for width_tenths in (5, 10, 20):
                bands = (distances[distances >= 1] / (width_tenths / 10)).astype(int)
                counts.update(
                    (n_components, baseline, width_tenths, band, year)
                    for band in bands[bands <= 8].tolist()
                )
    points = [(*key, n) for key, n in counts.items()]
    sizes = {
        key: sum(series.values())
        for key, series in brute_force.group_by_series(points).items()
    }
    expected = [
        (*row[:3], name, row[3], sizes[row[:4]], *row[4:])
        for name, events in {
            "peaks": brute_force.PEAK_YEARS,
            "calendar": [year for (year,) in event_years],
        }.items()
        for row in brute_force.estimate_effects(points, events)
    ]
    assert_rows_equal(result_of(effects.novelty_robustness_study), expected, TOLERANCE)


def test_refresh_to_novelty_effects(result_of, data_dir):
    expected = []
    for (month,) in run_sql(
        data_dir, "SELECT DISTINCT date_trunc('month', loaded_at)::DATE FROM track_feed"
    ).rows:
        feed_sql = (
            f"(FROM track_feed WHERE date_trunc('month', loaded_at) <= DATE '{month}')"
        )
        snapshot_sql = f"({MERGE_FEED_INTO_CATALOGUE.replace('track_feed', feed_sql)})"
        ((n_rows,),) = run_sql(data_dir, f"SELECT count(*) FROM {snapshot_sql}").rows
        _, years, x = brute_force.features(data_dir, snapshot_sql)
        band_effects = brute_force.estimate_band_effects_with_sizes(
            years, brute_force.project(x, x)
        )
        expected += [(month, n_rows, *row) for row in band_effects]
    assert_rows_equal(
        result_of(effects.refresh_to_novelty_effects), expected, TOLERANCE
    )


def test_stored_vector_effects(result_of, data_dir):
    _, years, coords = brute_force.load_vectors(data_dir)
    assert_rows_equal(
        result_of(effects.stored_vector_effects),
        brute_force.estimate_band_effects(years, coords),
        TOLERANCE,
    )


@pytest.mark.parametrize(
    ("query", "read"),
    [
        (effects.catalogue_novelty_effects, brute_force.features),
        (effects.raw_to_novelty_effects, brute_force.cleaned_features),
    ],
)
def test_novelty_effects(result_of, data_dir, query, read):
    _, years, x = read(data_dir)
    assert_rows_equal(
        result_of(query),
        brute_force.estimate_band_effects(years, brute_force.project(x, x)),
        TOLERANCE,
    )


def test_raw_to_clustered_band_counts(result_of, data_dir):
    _, years, x = brute_force.cleaned_features(data_dir)
    counts = brute_force.count_bands(years, brute_force.project(x, x))
    expected = [
        (year, band, f"{band} - {band + 1}", n)
        for (year, band), n in counts.items()
        if band <= 8
    ]
    assert_rows_equal(result_of(effects.raw_to_clustered_band_counts), expected)


def test_stream_novelty_bands(result_of, data_dir):
    _, years, x = brute_force.features(data_dir)
    feed_features = brute_force.features(data_dir, f"({STREAM_CLEAN_FEED})")
    centroids = brute_force.compute_centroids(years, brute_force.project(x, x))
    counts = brute_force.count_bands(
        feed_features.years,
        brute_force.project(feed_features.values, fitted_to=x),
        centroids,
    )
    expected = [
        (year, band, f"{band} - {band + 1}", n) for (year, band), n in counts.items()
    ]
    assert_rows_equal(result_of(streams.stream_novelty_bands), expected)
