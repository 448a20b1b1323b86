"""Upsert a feed of re-fetched tracks into a catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, lit, max_by, struct, when

# Ordering columns for the fetches of a track; the greatest is the latest.
FETCH_ORDER = ("fetched_at", "fetch_id")


def latest_fetches(fetches: DataFrame, key: str = "id") -> DataFrame:
    """Return the row with the latest ``fetched_at`` for each key, breaking ties by the largest ``fetch_id``.

    Partial aggregation lets each task shuffle one row per track, however often the track was fetched.
    """
    latest = max_by(struct(*fetches.columns), struct(*FETCH_ORDER))
    return fetches.groupBy(key).agg(latest.alias("newest")).select("newest.*")


def upsert_fetches(
    catalogue: DataFrame, fetches: DataFrame, key: str = "id"
) -> DataFrame:
    """Upsert fetches into the catalogue, keeping the latest row for each key.

    Catalogue rows carry the ``FETCH_ORDER`` columns of their source fetch, or nulls, so a late-arriving older fetch
    never overwrites them. ``origin`` is ``updated`` for a key in both inputs, ``inserted`` for one only in ``fetches``,
    and ``kept`` otherwise. Both inputs go through one aggregation, which also deduplicates the catalogue.
    """
    payload = struct(*(name for name in catalogue.columns if name != key)).alias(
        "track"
    )
    existing = catalogue.select(key, payload, lit(False).alias("fetched"))
    incoming = fetches.select(key, payload, lit(True).alias("fetched"))
    latest = max_by("track", struct(*(f"track.{name}" for name in FETCH_ORDER)))
    origin = (
        when(bool_and("fetched"), "inserted")
        .when(bool_or("fetched"), "updated")
        .otherwise("kept")
    )
    merged = (
        existing.union(incoming)
        .groupBy(key)
        .agg(latest.alias("track"), origin.alias("origin"))
    )
    return merged.select(key, "track.*", "origin").select(*catalogue.columns, "origin")
