"""Batch and streaming Parquet I/O, and small local DataFrames built from fitted models."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from styledrift.schemas import SCHEMAS
from styledrift.sources.filesystem import is_file, is_safe_to_overwrite


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a catalogue table with its declared schema."""
    return scan_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Passing a schema avoids the job that infers it from the footers."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and read it back, so downstream steps don't recompute it.

    Refuses to overwrite anything but a Spark table, so a mistyped path can't delete unrelated files.
    """
    if mode == "overwrite" and not is_safe_to_overwrite(df.sparkSession, path):
        raise FileExistsError(
            f"{path} holds something other than a table written by Spark"
        )
    # Coalesce local DataFrames, which Spark would otherwise write as one small file per core.
    (df.coalesce(1) if df.isLocal() else df).write.mode(mode).parquet(path)
    return scan_parquet(df.sparkSession, path, df.schema)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, with at most ``files_per_batch`` files per micro-batch."""
    if is_file(spark, path):
        # The file source treats a plain path as a directory, but a glob like {name} can match a single file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Uses Arrow so later scans don't need Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([list(column) for column in columns], names=struct.names), struct
    )
