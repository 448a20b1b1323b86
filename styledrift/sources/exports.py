"""Reader for raw, string-typed exports in CSV or Parquet format."""

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from styledrift.sources.delimited import scan_csv
from styledrift.sources.tables import scan_parquet

# ``multiline-csv`` allows line breaks within values, but its files can't be split across tasks.
ExportFormat = Literal["csv", "multiline-csv", "parquet"]
EXPORT_FORMATS = get_args(ExportFormat)


def read_export(
    spark: SparkSession, path: str, export_format: ExportFormat
) -> DataFrame:
    """Read an export. Columns are resolved by name, so any column order and extra columns are allowed."""
    if export_format not in EXPORT_FORMATS:
        raise ValueError(
            f"export_format must be one of {EXPORT_FORMATS}, not {export_format!r}"
        )
    if export_format == "parquet":
        return scan_parquet(spark, path)
    return scan_csv(spark, path, multiLine=export_format == "multiline-csv")
