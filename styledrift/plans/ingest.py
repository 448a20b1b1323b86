"""Jobs that ingest exports and re-fetched tracks into the typed catalogue."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from styledrift.operators.cleaning import (
    OUTCOMES,
    CleaningRules,
    clean_tracks,
    with_outcome,
)
from styledrift.operators.upserts import upsert_fetches
from styledrift.plans.reports import log_input
from styledrift.schemas import RAW_COLUMNS, SCHEMAS
from styledrift.sources.delimited import scan_validated_csv
from styledrift.sources.exports import ExportFormat, read_export
from styledrift.sources.tables import sink_parquet
from styledrift.sources.versioned import VersionedTable, read_current

_REFRESHED_SCHEMA = f"{SCHEMAS['tracks']}, fetched_at timestamp_ntz, fetch_id bigint"


def validate_export(
    spark: SparkSession, source: str, quarantine: str, line_separator: str | None = None
) -> DataFrame:
    """Read a directory of CSV exports, write malformed lines to ``quarantine`` and return the valid records."""
    valid_records, malformed_lines = scan_validated_csv(
        spark, source, RAW_COLUMNS, line_separator
    )
    sink_parquet(malformed_lines, quarantine)
    return valid_records


def clean_catalogue(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: ExportFormat = "csv",
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Clean a raw export, overwrite the Parquet table at ``output``, and return the table read back from storage."""
    observation = Observation()
    raw = read_export(spark, source, source_format).observe(
        observation, count("*").alias("n_rows")
    )
    catalogue = sink_parquet(clean_tracks(raw, rules), output)
    log_input(source, observation.get["n_rows"])
    return catalogue


def audit_cleaning(
    spark: SparkSession,
    source: str,
    quarantine: str,
    source_format: ExportFormat = "csv",
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Quarantine the rows that cleaning rejects, with their ``outcome``, and return each outcome's count and share."""
    raw = read_export(spark, source, source_format)
    rejected = sink_parquet(
        with_outcome(raw, rules).filter(col("outcome") != "kept"), quarantine
    )
    n_rows = raw.count()
    log_input(source, n_rows)
    counts = {outcome: count_if(col("outcome") == outcome) for outcome in OUTCOMES}
    counts["kept"] = n_rows - count("*")
    rows = (
        struct(lit(outcome).alias("outcome"), n.alias("row_count"))
        for outcome, n in counts.items()
    )
    return rejected.select(inline(array(*rows))).withColumn(
        "share", try_divide("row_count", lit(n_rows))
    )


def build_refreshed_catalogue(source: str, feed: DataFrame) -> DataFrame:
    """Return the catalogue at ``source``, which may have been refreshed before, with the cleaned feed upserted."""
    return upsert_fetches(
        read_current(feed.sparkSession, source, _REFRESHED_SCHEMA), clean_tracks(feed)
    )


def refresh_catalogue(
    spark: SparkSession, source: str, feed: str, output: str
) -> DataFrame:
    """Upsert the cleaned feed into the catalogue and write the result as a new version of ``output``.

    ``source`` may be ``output`` itself. Earlier versions are never modified, so an interrupted run can't leave a partial update.
    """
    merged = build_refreshed_catalogue(
        source, read_current(spark, feed, SCHEMAS["track_feed"])
    )
    return VersionedTable(spark, output, merged.schema).write(merged)
