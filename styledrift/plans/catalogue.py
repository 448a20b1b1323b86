"""Catalogue loading and PCA configuration shared by all models."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from styledrift.operators.decomposition import (
    VARIANCE_THRESHOLD,
    Components,
    explained_variance,
    loadings,
    pca_from_moments,
)
from styledrift.operators.features import filter_finite
from styledrift.operators.moments import Moments, compute_column_moments, get_first_row
from styledrift.plans.reports import log_input
from styledrift.schemas import FEATURES
from styledrift.sources.versioned import read_current


class Catalogue(NamedTuple):
    """The tracks that are valid model input, and the moments of their features."""

    tracks: DataFrame
    moments: Moments


@dataclass(frozen=True)
class ReductionConfig:
    """PCA settings: keep ``n_components`` if set, else the components before cumulative variance reaches ``threshold``."""

    threshold: float = VARIANCE_THRESHOLD
    n_components: int | None = None

    def fit(self, moments: Moments) -> Components:
        """Fit PCA to a catalogue's scaled features, using their moments."""
        return pca_from_moments(moments, FEATURES, self.threshold, self.n_components)

    def reports(self, spark: SparkSession, model: Components) -> dict[str, DataFrame]:
        """Return the explained variance and loadings tables of the fitted model."""
        return {
            "explained_variance": explained_variance(spark, model, self.threshold),
            "loadings": loadings(spark, model),
        }


def load_catalogue(spark: SparkSession, source: str) -> Catalogue:
    """Read a cleaned or refreshed table and drop rows with an infinite feature, which cleaning does not remove.

    A single pass computes the moments and the logged input row count.
    """
    source_df = read_current(spark, source)
    observation = Observation()
    tracks = filter_finite(source_df, FEATURES)
    observed_tracks = filter_finite(
        source_df.observe(observation, count("*").alias("n_rows")), FEATURES
    )
    moments = compute_column_moments(
        observed_tracks, FEATURES, get_first_row(tracks, FEATURES)
    )
    log_input(source, observation.get["n_rows"])
    return Catalogue(tracks, moments)
