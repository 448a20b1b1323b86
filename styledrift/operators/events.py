"""Match track releases to the date windows in an event calendar."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    year,
)

from styledrift.functions.dates import year_start_date
from styledrift.operators.intervention import InterventionDesign

_DAYS_PER_BUCKET = 128


def build_event_spans(events_df: DataFrame) -> DataFrame:
    """Convert ``(holiday, ds, lower_window, upper_window)`` rows into non-overlapping date spans per event.

    ``first_day`` and ``last_day`` are days since the Unix epoch.
    """
    epoch_day = unix_date("ds").cast("bigint")
    spans_df = events_df.select(
        "holiday",
        (epoch_day + col("lower_window")).alias("first_day"),
        (epoch_day + col("upper_window")).alias("last_day"),
    )
    preceding_rows = (
        Window.partitionBy("holiday")
        .orderBy("first_day", "last_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_day = greatest(
        "first_day", F.max("last_day").over(preceding_rows) + 1
    )
    return spans_df.withColumn("first_day", first_uncovered_day).filter(
        col("first_day") <= col("last_day")
    )


def with_event_calendar(
    design: InterventionDesign, events_df: DataFrame
) -> InterventionDesign:
    """Return a copy of ``design`` with its events replaced by the years whose 1 January is in any event window."""
    min_day, max_day = (
        lit((day - date(1970, 1, 1)).days) for day in (date.min, date.max)
    )
    spans_df = build_event_spans(events_df).filter(
        (col("first_day") <= max_day) & (col("last_day") >= min_day)
    )
    clamped_bounds = greatest("first_day", min_day), least("last_day", max_day)
    years = sequence(
        *(year(date_from_unix_date(day.cast("int"))) for day in clamped_bounds)
    )
    year_starts_df = spans_df.withColumn("year", explode(years)).withColumn(
        "start", year_start_date("year")
    )
    matched_df = (
        year_starts_df.filter("unix_date(start) BETWEEN first_day AND last_day")
        .select("start")
        .distinct()
    )
    return replace(
        design,
        events=tuple(sorted(row.start for row in matched_df.collect())),
        event_window=(0, 0),
    )


def releases_near_events(tracks_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return each event's ``n_days`` and the count and mean popularity of the tracks released on those days.

    Tracks are pre-aggregated by day, then joined to the event spans on a date bucket, which turns the range
    join into an equi-join.
    """
    daily_df = (
        tracks_df.groupBy(unix_date("release_date").alias("day"))
        .agg(count("*").alias("n_tracks"), F.sum("popularity").alias("popularity"))
        .withColumn("bucket", floor(col("day") / _DAYS_PER_BUCKET))
    )
    spans_df = build_event_spans(events_df)
    buckets = sequence(
        *(floor(col(bound) / _DAYS_PER_BUCKET) for bound in ("first_day", "last_day"))
    )
    releases_df = (
        spans_df.withColumn("bucket", explode(buckets))
        .join(daily_df, "bucket")
        .filter(col("day").between(col("first_day"), col("last_day")))
        .select("holiday", "n_tracks", "popularity")
    )
    span_lengths_df = spans_df.selectExpr(
        "holiday", "last_day - first_day + 1 AS n_days", "0L AS n_tracks"
    )
    return (
        span_lengths_df.unionByName(releases_df, allowMissingColumns=True)
        .groupBy("holiday")
        .agg(
            F.sum("n_days").alias("n_days"),
            F.sum("n_tracks").alias("n_tracks"),
            try_divide(F.sum("popularity"), F.sum("n_tracks")).alias("mean_popularity"),
        )
    )
