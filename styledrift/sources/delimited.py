"""Lossless CSV readers and writers, and a validating reader that quarantines malformed lines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_csv,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from styledrift.functions.vectors import quoted, unpack_vector
from styledrift.sources.workspace import materialize

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is a literal character.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD_PATTERN = r'[^,"][^,]*+'
_FIELD_PATTERN = f"(?:{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})?+"
# Also allows text after a closing quote, as in "Heroes" live.
_LENIENT_FIELD_PATTERN = f"(?:{_QUOTED_FIELD_PATTERN})?+(?:{_UNQUOTED_FIELD_PATTERN})?+"


class CsvValidationResult(NamedTuple):
    """An export's parsed records and its malformed lines as ``(file_name, line_text)`` rows."""

    records: DataFrame
    damaged: DataFrame


def scan_csv(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Read CSV files as string columns, taking column names from the header.

    Every file's header is validated, so a file with a different column order fails instead of being misread.
    """
    defaults = {
        "header": "true",
        "inferSchema": "false",
        "enforceSchema": "false",
        **_CSV_OPTIONS,
    }
    return spark.read.options(**(defaults | options)).csv(path)


def sink_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, preserving values exactly."""
    df.write.options(header="true", **_CSV_OPTIONS).csv(path)


def sink_lines(lines: DataFrame, path: str, lines_per_part: int = 500_000) -> None:
    """Restore archived ``(file_name, line_no, line_text)`` rows as CSV files in a new directory.

    Each archived file becomes a ``file_name=...`` partition. Large files are split into parts that each start with
    the header line, so that no single task has to write an entire file.
    """
    part = expr(f"greatest(line_no - 2, 0) div {lines_per_part}").alias("part")
    file_parts = lines.select("file_name", part).distinct()
    headers = lines.filter("line_no = 1").join(file_parts, "file_name")
    (
        lines.filter("line_no > 1")
        .select("*", part)
        .unionByName(headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", "line_text")
        .write.partitionBy("file_name", "part")
        .text(path)
    )


def _has_field_count(line: Column, field_pattern: str, n_fields: int) -> Column:
    return line.rlike(rf"^{field_pattern}(?:,{field_pattern}){{{n_fields - 1}}}\z")


def _split_leniently(line: Column) -> Column:
    """Split a line into fields. A field with text after its closing quote is treated as unquoted and kept verbatim."""

    def parse_field(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return nullif(
            when(field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
                field
            ),
            lit(""),
        )

    return transform(
        regexp_extract_all(
            concat(line, lit(",")), lit(f"({_LENIENT_FIELD_PATTERN}),"), 1
        ),
        parse_field,
    )


def scan_validated_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    line_separator: str | None = None,
) -> CsvValidationResult:
    """Read CSV files with a header matching ``columns`` and one record per line, quarantining malformed lines.

    A line is malformed if it has the wrong field count or an unclosed quote, or if its file lacks the expected
    header, since its fields then can't be mapped to columns. Spark's CSV source silently repairs unclosed quotes,
    so lines are read as text and validated before parsing. Empty lines are skipped and empty fields
    become null.
    """
    text_df = spark.read.text(path, lineSep=line_separator)
    file_name = col(
        "file_name" if "file_name" in text_df.columns else "_metadata.file_name"
    )
    lines = text_df.filter(col("value") != "").select(
        file_name.cast("string").alias("file_name"),
        col("_metadata.file_path").alias("file_path"),
        col("value").alias("line_text"),
    )
    line = col("line_text")
    is_header = line.rlike(
        "^" + ",".join(rf'"?\Q{name}\E"?' for name in columns) + r"\z"
    )
    is_strict_record = _has_field_count(line, _FIELD_PATTERN, len(columns)) & ~is_header
    remaining_lines = materialize(lines.filter(~is_strict_record))

    # File splits have no line numbers, so exactly one line matching the header is removed from each file.
    headers = materialize(
        remaining_lines.filter(is_header)
        .groupBy("file_name", "file_path")
        .agg(F.min(line))
    )
    file_has_header = lit(True)
    if headers.count() < len(text_df.inputFiles()):
        file_has_header = col("file_path").isin(headers.select("file_path"))
    is_parseable = (
        _has_field_count(line, _LENIENT_FIELD_PATTERN, len(columns)) & file_has_header
    )

    schema = ", ".join(f"{quoted(name)} string" for name in columns)
    strict_df = lines.filter(is_strict_record & file_has_header).select(
        from_csv(line, schema, _CSV_OPTIONS).alias("record")
    )
    lenient_df = (
        remaining_lines.filter(is_parseable)
        .exceptAll(headers)
        .select(_split_leniently(line).alias("fields"))
    )
    records = strict_df.select("record.*").union(
        lenient_df.select(*unpack_vector("fields", columns))
    )
    malformed_lines = remaining_lines.filter(~is_parseable).union(
        lines.filter(~file_has_header & is_strict_record)
    )
    return CsvValidationResult(
        records, malformed_lines.select("file_name", "line_text")
    )
