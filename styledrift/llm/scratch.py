"""Materialize intermediate tables of the corpus operators to shared storage so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from styledrift.sources.filesystem import temporary_folder
from styledrift.sources.tables import scan_parquet
from styledrift.sources.workspace import scratch_path, get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Shuffle files are deleted eagerly so they don't accumulate across steps."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
    return scan_parquet(df.sparkSession, path, df.schema)


def materialize_result(df: DataFrame, name: str) -> DataFrame:
    """Materialize a table that must outlive the operator call because the returned DataFrame reads from it."""
    return _write_and_reload(df, scratch_path(df.sparkSession, name))


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a temporary directory, which is deleted on exit."""
    with temporary_folder(spark, get_checkpoint_dir(spark), name) as temp_dir:
        yield lambda df: _write_and_reload(df, f"{temp_dir}/{uuid.uuid4().hex}")
