"""SparkSession setup for the CLI and helpers for inspecting session configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # HotSpot doesn't JIT-compile methods over 8000 bytes, a limit that unrolled vector arithmetic can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("styledrift").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE won't resize: the configured value or a core-based default."""
    cores = spark.sparkContext.defaultParallelism
    # A cluster may still be acquiring executors, so use at least Spark's default of 200 partitions.
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
        or (cores if is_local(spark) else max(cores, 200))
    )
