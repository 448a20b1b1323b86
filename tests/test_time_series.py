from datetime import date

import numpy as np
import pytest

from styledrift.operators import bayesian, regression
from styledrift.operators.intervention import InterventionDesign, with_design_terms
from styledrift.operators.series import Panel
from tests import brute_force
from tests.helpers import assert_rows_equal, get_physical_plan

YEARS = np.arange(1943, 2021)
TRUE_COEFFICIENTS = {
    "intercept": 200.0,
    "trend": 2.0,
    "level": 30.0,
    "slope": 5.0,
    "event": 12.0,
    "sin1": 8.0,
}
SIGNAL = InterventionDesign().matrix(YEARS) @ [
    TRUE_COEFFICIENTS.get(term, 0) for term in InterventionDesign().terms
]


@pytest.fixture
def points(frame):
    def build(*series, years=YEARS):
        rows = [
            (series_id, int(year), float(y))
            for series_id, values in enumerate(series)
            for year, y in zip(years, values)
        ]
        return frame(rows, "series int, year int, y double")

    return build


def generate_noisy_series(n_series):
    return SIGNAL + np.random.default_rng(0).normal(
        scale=10, size=(n_series, len(YEARS))
    )


def test_design_terms_match_between_spark_and_numpy(points):
    design = InterventionDesign(
        1990,
        (date(1965, 12, 30), date(1980, 1, 2), date(2001, 1, 4)),
        (-1, 2),
        3000.5,
        2,
    )
    rows = sorted(with_design_terms(points(SIGNAL), design).collect())
    assert [row.year for row in rows if row.event] == [1966, 1980]
    assert np.array([row[4:] for row in rows]) == pytest.approx(
        design.matrix(YEARS)[:, 2:]
    )


def test_recovers_true_coefficients(points):
    fit = regression.fit_coefficients(points(SIGNAL), ["series"])
    assert_rows_equal(
        fit.select("term", "coef", "status"),
        [
            (term, TRUE_COEFFICIENTS.get(term, 0.0), "ok")
            for term in InterventionDesign().terms
        ],
    )


def test_standard_errors_without_events_or_cycles(points):
    design = InterventionDesign(events=(), cycle_order=0, min_years=6)
    fit = regression.fit_coefficients(
        points([1, 3, 2, 10, 14, 15], years=range(1997, 2003)), ["series"], design
    )
    expected = [
        ("level", 7.5, 2.179449),
        ("slope", 2.0, 1.224745),
        ("event", None, None),
    ]
    assert_rows_equal(
        fit.where("term NOT IN ('intercept', 'trend')").select(
            "term", "coef", "std_err"
        ),
        expected,
        1e-6,
    )


@pytest.mark.parametrize(
    "years",
    [
        range(1990, 2009),
        range(1999, 2021),
        range(1970, 2001),
        [1966, 1993, *range(2000, 2021)],
    ],
    ids=["short", "one year before", "one year after", "event equals the years before"],
)
def test_series_that_cannot_be_fitted_are_marked_unfit(points, years):
    effects = regression.fit_effects(points(SIGNAL, years=years), ["series"])
    assert_rows_equal(effects, [(0, "unfit", len(years), *[None] * 6)])


def test_filtering_fit_results_evaluates_udf_once(points):
    values = regression.fit_values(points(SIGNAL), ["series"]).where("fitted > 0")
    effects = regression.fit_effects(points(SIGNAL), ["series"]).where("status = 'ok'")
    assert [
        get_physical_plan(df).count("ArrowEvalPython") for df in (values, effects)
    ] == [1, 1]


@pytest.mark.parametrize("fit", [regression.fit_effects, bayesian.posterior_effects])
@pytest.mark.parametrize("interval", [0.8, 0.95])
def test_intervals_achieve_nominal_coverage(points, fit, interval):
    rows = fit(
        points(*generate_noisy_series(600)), ["series"], interval=interval
    ).collect()
    for term in ("level", "slope"):
        assert np.mean([row[term] for row in rows]) == pytest.approx(
            TRUE_COEFFICIENTS[term], rel=0.04
        )
        covered = [
            row[f"{term}_lower"] <= TRUE_COEFFICIENTS[term] <= row[f"{term}_upper"]
            for row in rows
        ]
        assert np.mean(covered) == pytest.approx(interval, abs=0.05)


@pytest.mark.parametrize("fit", [regression.fit_values, bayesian.posterior_values])
def test_components_sum_to_fitted_values_and_intervals_cover_holdout(points, fit):
    train, holdout = np.split(generate_noisy_series(200), 2)
    values = fit(points(*train), ["series"]).toPandas().sort_values(["series", "year"])
    assert values[list(InterventionDesign().parts)].sum(
        axis=1
    ).to_numpy() == pytest.approx(values.fitted.to_numpy())
    assert (values.fitted - values.counterfactual).to_numpy() == pytest.approx(
        values.intervention_part.to_numpy()
    )
    assert (values.intervention_part[values.year < 2000] == 0).all()
    assert (values.event_part[~values.year.isin([1966, 1993])] == 0).all()
    assert values.intervention_part[values.year == 2010].mean() == pytest.approx(
        30 + 10 * 5, rel=0.05
    )
    covered = (values.fitted_lower <= holdout.ravel()) & (
        holdout.ravel() <= values.fitted_upper
    )
    assert covered.mean() == pytest.approx(0.8, abs=0.03)


@pytest.mark.parametrize(
    ("n_years", "changepoint_scale"), [(78, 0.001), (78, 0.02), (24, 0.02)]
)
def test_sampler_matches_importance_sampling(points, n_years, changepoint_scale):
    year_slice = slice(None) if n_years == len(YEARS) else slice(-n_years - 10, -10)
    years = YEARS[year_slice]
    y = (generate_noisy_series(1)[0] + 1.5 * (YEARS - 1970).clip(min=0))[year_slice]
    sampler = bayesian.SamplerConfig(
        changepoint_scale=changepoint_scale, n_samples=20_000
    )
    row = bayesian.posterior_effects(
        points(y, years=years), ["series"], sampler=sampler
    ).first()
    for term, draws in brute_force.sample_posterior(
        years, y, changepoint_scale
    ).items():
        expected = [draws.mean(), *np.quantile(draws, [0.1, 0.9])]
        actual = [row[term], row[f"{term}_lower"], row[f"{term}_upper"]]
        assert actual == pytest.approx(expected, abs=0.08 * draws.std())


def test_each_posterior_sample_comes_from_a_separate_sampler_step():
    panel = Panel(
        YEARS[None], generate_noisy_series(1), np.ones((1, len(YEARS)), dtype=bool)
    )
    noise = bayesian._sample_posterior(
        panel, InterventionDesign(), bayesian.SamplerConfig()
    ).noise
    assert noise.size == 500 and len(np.unique(noise)) > 490


def test_status_flags_underdetermined_and_unconverged_posteriors(points):
    short_series_row = bayesian.posterior_effects(
        points(generate_noisy_series(1)[0], years=range(1995, 2005)), ["series"]
    ).first()
    assert (
        short_series_row.status == "underdetermined"
        and short_series_row.level is not None
    )
    short_chain_configs = [
        bayesian.SamplerConfig(n_samples=4, warmup_steps=0, seed=seed)
        for seed in range(8)
    ]
    rows = [
        bayesian.posterior_effects(
            points(*generate_noisy_series(1)), ["series"], sampler=sampler
        ).first()
        for sampler in short_chain_configs
    ]
    assert {(row.status, row.r_hat > bayesian.MAX_R_HAT) for row in rows} == {
        ("ok", False),
        ("unconverged", True),
    }


def test_posterior_is_independent_of_other_series(points):
    short_series_df = points(
        generate_noisy_series(1)[0, -40:], years=YEARS[-40:]
    ).selectExpr("-1 AS series", "year", "y")
    expected = bayesian.posterior_effects(short_series_df, ["series"]).collect()
    combined_effects = bayesian.posterior_effects(
        short_series_df.union(points(*generate_noisy_series(80))), ["series"]
    )
    assert_rows_equal(combined_effects.where("series = -1"), expected, 1e-5)


def test_wider_changepoint_prior_captures_trend_change(points):
    changepoint_df = points(
        generate_noisy_series(1)[0] + 15 * (YEARS - 1970).clip(min=0)
    )
    narrow_prior_fit, wide_prior_fit = (
        bayesian.posterior_effects(
            changepoint_df,
            ["series"],
            sampler=bayesian.SamplerConfig(changepoint_scale=scale),
        ).first()
        for scale in (0.001, 0.05)
    )
    assert narrow_prior_fit.slope_lower > TRUE_COEFFICIENTS["slope"]
    assert wide_prior_fit.slope == pytest.approx(TRUE_COEFFICIENTS["slope"], abs=1.5)


@pytest.mark.parametrize("constant", [0, 7])
def test_constant_series_has_zero_effects(points, constant):
    row = bayesian.posterior_effects(
        points([constant] * len(YEARS)), ["series"]
    ).first()
    assert row[3:9] == pytest.approx([0] * 6, abs=0.01)


@pytest.mark.parametrize("fit", [regression.fit_effects, bayesian.posterior_effects])
def test_rejects_out_of_range_interval(points, fit):
    with pytest.raises(ValueError, match="interval"):
        fit(points(SIGNAL), ["series"], interval=95)
