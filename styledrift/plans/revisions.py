"""Revision study: refresh a catalogue in monthly batches and track how the novelty study's estimates change."""

from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, lit, to_date, trunc

from styledrift.plans.ingest import build_refreshed_catalogue
from styledrift.plans.novelty import (
    ESTIMATE_COLUMNS,
    Study,
    study_catalogue,
    with_band_sizes,
)
from styledrift.plans.staged import Stage, run_stages
from styledrift.schemas import SCHEMAS
from styledrift.sources.tables import local_frame, scan_parquet, sink_parquet
from styledrift.sources.versioned import read_current

_REVISIONS_SCHEMA = (
    "load_month date, catalogue_rows bigint, distance_bin string, n_tracks bigint, n_years int, "
    + ", ".join(f"{name} double" for name in ESTIMATE_COLUMNS)
)


class MonthlyBatch(NamedTuple):
    """The feed rows loaded in one month. If the row count grows, a resumed job reprocesses the month."""

    feed: str
    month: date
    n_rows: int

    @property
    def name(self) -> str:
        """The month formatted as ``YYYY-MM``, e.g. ``2021-03``."""
        return f"{self.month:%Y-%m}"


def _list_monthly_batches(spark: SparkSession, feed: str) -> list[MonthlyBatch]:
    by_month = read_current(spark, feed, SCHEMAS["track_feed"]).groupBy(
        trunc(to_date("loaded_at"), "month")
    )
    return sorted(MonthlyBatch(feed, *row) for row in by_month.count().collect())


def _write_catalogue(spark: SparkSession, source: str, output: str) -> DataFrame:
    return sink_parquet(read_current(spark, source), output)


def _apply_monthly_batch(
    spark: SparkSession, source: str, output: str, delivery: MonthlyBatch
) -> DataFrame:
    start, end = (
        add_months(lit(delivery.month), n).cast("timestamp_ntz") for n in (0, 1)
    )
    feed = read_current(spark, delivery.feed, SCHEMAS["track_feed"])
    return sink_parquet(
        build_refreshed_catalogue(
            source, feed.filter((feed.loaded_at >= start) & (feed.loaded_at < end))
        ),
        output,
    )


def _read_monthly_effects(
    spark: SparkSession, month_dir: str, month: date
) -> DataFrame:
    effects, counts = (
        scan_parquet(spark, f"{month_dir}/study/{name}")
        for name in ("effects", "band_counts")
    )
    version_columns = lit(month), lit(
        scan_parquet(spark, f"{month_dir}/catalogue").count()
    )
    return with_band_sizes(effects, counts).select(
        *version_columns, "distance_bin", "n_tracks", "n_years", *ESTIMATE_COLUMNS
    )


def run_revision_study(
    spark: SparkSession,
    source: str,
    feed: str,
    output: str,
    study: Study = Study(),
    resume: bool = False,
) -> DataFrame:
    """Upsert the feed into the catalogue one load month at a time and run the novelty study on each version.

    Each month's directory, e.g. ``2021-03``, holds its ``catalogue``, built from the previous stored version, and
    its ``study`` reports. Writes and returns the ``revisions`` table, which contains the effects for all months.
    With ``resume``, the job continues after the last completed stage.
    """
    batches = _list_monthly_batches(spark, feed)
    stages = [Stage("start", _write_catalogue, source)]
    version = "start"
    for batch in batches:
        stages.append(
            Stage(
                f"{batch.name}/catalogue",
                _apply_monthly_batch,
                f"{output}/{version}",
                (batch,),
            )
        )
        version = stages[-1].name
        stages.append(
            Stage(
                f"{batch.name}/study", study_catalogue, f"{output}/{version}", (study,)
            )
        )
    run_stages(spark, stages, output, resume=resume)
    monthly_effects = (
        _read_monthly_effects(spark, f"{output}/{batch.name}", batch.month)
        for batch in batches
    )
    return sink_parquet(
        reduce(
            DataFrame.union, monthly_effects, local_frame(spark, [], _REVISIONS_SCHEMA)
        ),
        f"{output}/revisions",
    )
