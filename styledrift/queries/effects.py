"""Interrupted time series queries that estimate level and slope changes in yearly metrics at the year 2000."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from styledrift.functions.dates import year_start_date
from styledrift.functions.numbers import round_to_nine_decimals
from styledrift.operators import bands, regression
from styledrift.operators.bayesian import (
    SHORT_SERIES_DESIGN,
    posterior_effects,
    posterior_values,
)
from styledrift.operators.events import with_event_calendar
from styledrift.operators.intervention import InterventionDesign, with_design_terms
from styledrift.operators.summaries import summarize
from styledrift.operators.tags import join_tags
from styledrift.plans.novelty import (
    ESTIMATE_COLUMNS,
    Study,
    study_catalogue,
    study_vectors,
    with_band_sizes,
)
from styledrift.plans.revisions import run_revision_study
from styledrift.plans.robustness import ParameterGrid, run_robustness_study
from styledrift.plans.staged import (
    Chain,
    build_clustered_novelty_stages,
    build_novelty_stages,
    run_stages,
)
from styledrift.schemas import FEATURES
from styledrift.sources.tables import read_table, scan_parquet, sink_parquet, table_path
from styledrift.sources.workspace import scratch_path

_SERIES_KEYS = ("market_id", "bin_index")
_BAYESIAN_CONFIG = Study(design=SHORT_SERIES_DESIGN, bayesian=True)


def _load_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return bands.band_series(
        read_table(spark, data_dir, "market_counts"), ["market_id"]
    )


def stored_vector_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the novelty study on the stored vectors and return each distance band's effects."""
    reports = study_vectors(
        spark, table_path(data_dir, "track_vectors"), scratch_path(spark, "study")
    )
    return reports["effects"].drop("status")


def bayesian_stored_vector_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the novelty study on the stored vectors with the Bayesian model and return each band's size and effects."""
    reports = study_vectors(
        spark,
        table_path(data_dir, "track_vectors"),
        scratch_path(spark, "study"),
        _BAYESIAN_CONFIG,
    )
    return with_band_sizes(reports["effects"], reports["band_counts"]).select(
        "distance_bin", "n_tracks", "n_years", "status", *ESTIMATE_COLUMNS
    )


def catalogue_novelty_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the novelty study on the catalogue's principal components and return each distance band's effects."""
    reports = study_catalogue(
        spark, table_path(data_dir, "tracks"), scratch_path(spark, "study")
    )
    return reports["effects"].drop("status")


def bayesian_novelty_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the novelty study on the catalogue with the Bayesian model and return each distance band's effects."""
    reports = study_catalogue(
        spark,
        table_path(data_dir, "tracks"),
        scratch_path(spark, "study"),
        _BAYESIAN_CONFIG,
    )
    return reports["effects"].select(
        "distance_bin", "n_years", *ESTIMATE_COLUMNS, "r_hat", "status"
    )


def refresh_to_novelty_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalogue from the feed in monthly batches and return the effects for each version."""
    tracks_path = table_path(data_dir, "tracks")
    feed_path = table_path(data_dir, "track_feed")
    return run_revision_study(
        spark, tracks_path, feed_path, scratch_path(spark, "revisions")
    )


def novelty_robustness_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate band effects for 72 combinations of component count, centroid baseline, band width and events."""
    designs = {
        "peaks": InterventionDesign(),
        "calendar": with_event_calendar(
            InterventionDesign(), read_table(spark, data_dir, "known_events")
        ),
    }
    output_dir = scratch_path(spark, "robustness")
    effects = run_robustness_study(
        spark,
        table_path(data_dir, "tracks"),
        output_dir,
        ParameterGrid(designs=designs),
    )["effects"]
    rescaled_df = effects.withColumn(
        "band_width", F.round(10 * col("band_width")).cast("int")
    )
    return rescaled_df.withColumnRenamed("band_width", "width_tenths")


def raw_to_novelty_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export and run the novelty study as restartable stages, then return the effects."""
    output_dir = scratch_path(spark, "stages")
    run_stages(
        spark,
        build_novelty_stages(
            table_path(data_dir, "raw_tracks"), output_dir, Chain("parquet")
        ),
        output_dir,
    )
    return scan_parquet(spark, f"{output_dir}/study/effects").drop("status")


def raw_to_clustered_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cluster and analyse the raw export as restartable stages, then return counts for the modelled bands."""
    output_dir = scratch_path(spark, "stages")
    run_stages(
        spark,
        build_clustered_novelty_stages(
            table_path(data_dir, "raw_tracks"), output_dir, Chain("parquet")
        ),
        output_dir,
    )
    return bands.filter_bands(scan_parquet(spark, f"{output_dir}/study/band_counts"))


def pivot_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each market's yearly counts to one column per distance band, leaving missing counts null."""
    return bands.pivot_bands(
        read_table(spark, data_dir, "market_counts"), ["market_id", "year"]
    )


def unpivot_band_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pivoted counts to Parquet and unpivot them into time series with nullable and zero-filled counts."""
    unpivoted_df = bands.unpivot_bands(
        sink_parquet(pivot_band_counts(spark, data_dir), scratch_path(spark, "wide"))
    )
    y_filled = coalesce("y", lit(0)).alias("y_filled")
    return unpivoted_df.select(
        *_SERIES_KEYS, "year", year_start_date("year").alias("ds"), "y", y_filled
    )


def its_design_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervention, event and Fourier terms for each observation in each market's series."""
    design = InterventionDesign()
    design_df = with_design_terms(_load_market_series(spark, data_dir), design)
    fourier_terms = (
        round_to_nine_decimals(name).alias(name)
        for name in design.terms[design.parts["cycle_part"]]
    )
    return design_df.select(
        *_SERIES_KEYS, "year", "ds", "y", "step", "ramp", "event", *fourier_terms
    )


def its_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate least-squares coefficients and standard errors for each market and band."""
    return regression.fit_coefficients(
        _load_market_series(spark, data_dir), _SERIES_KEYS
    )


def its_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate level and slope changes for each market and band, with 80% confidence intervals."""
    return regression.fit_effects(_load_market_series(spark, data_dir), _SERIES_KEYS)


def its_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed count with its fitted value and 80% prediction interval."""
    fitted_df = regression.fit_values(
        _load_market_series(spark, data_dir), _SERIES_KEYS
    )
    return fitted_df.select(
        *_SERIES_KEYS, "year", "y", "fitted", "fitted_lower", "fitted_upper"
    )


def its_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend, cycle, event and intervention components and the no-intervention counterfactual."""
    fitted_df = regression.fit_values(
        _load_market_series(spark, data_dir), _SERIES_KEYS
    )
    return fitted_df.dropna(subset="trend_part").select(
        *_SERIES_KEYS, "year", *InterventionDesign().parts, "counterfactual"
    )


def its_residual_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goodness-of-fit and residual autocorrelation diagnostics for each series."""
    return regression.compute_residual_diagnostics(
        _load_market_series(spark, data_dir), _SERIES_KEYS
    )


def its_break_year_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each series for every break year from 1995 to 2005 to validate the choice of 2000."""
    return regression.scan_break_years(
        _load_market_series(spark, data_dir), _SERIES_KEYS, range(1995, 2006)
    )


def its_share_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects on each band's percentage share of its market, avoiding bias from growth and missing counts."""
    shares = bands.band_shares(
        read_table(spark, data_dir, "market_counts"), ["market_id"]
    )
    return regression.fit_effects(shares, _SERIES_KEYS).drop("status")


def forecast_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast counts five years ahead for each market and band, with rolling-origin backtest results."""
    return regression.forecast_series(
        _load_market_series(spark, data_dir), _SERIES_KEYS
    )


def bayesian_band_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posterior level and slope changes for each market and band, with 80% credible intervals."""
    return posterior_effects(_load_market_series(spark, data_dir), _SERIES_KEYS)


def bayesian_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed count with its Bayesian fitted value, 80% predictive interval and additive components."""
    return posterior_values(_load_market_series(spark, data_dir), _SERIES_KEYS)


def genre_release_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects on each genre's yearly release count."""
    track_years = read_table(spark, data_dir, "tracks").select("id", "year")
    tagged_tracks = join_tags(track_years, read_table(spark, data_dir, "genre_tracks"))
    release_counts = tagged_tracks.groupBy("tag", "year").agg(count("*").alias("y"))
    return regression.fit_effects(release_counts, ["tag"]).drop("status")


def feature_trend_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects on each audio feature's yearly mean and standard deviation."""
    yearly_stats = summarize(
        read_table(spark, data_dir, "tracks"), FEATURES, ["year"]
    ).withColumnRenamed("std_dev", "spread")
    series_df = yearly_stats.unpivot(
        ["feature", "year"], ["mean", "spread"], "measure", "y"
    )
    return regression.fit_effects(series_df, ["feature", "measure"]).drop("status")
