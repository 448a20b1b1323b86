"""Shared source, trigger and checkpoint handling for streaming jobs."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor
from pyspark.sql.streaming import DataStreamWriter

from styledrift.functions.hashing import hash_to_uniform
from styledrift.schemas import SCHEMAS
from styledrift.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from styledrift.sources.filesystem import is_finished
from styledrift.sources.tables import scan_parquet, stream_parquet
from styledrift.sources.versioned import VersionedTable

# Deduplication state grows with every fetch, so use RocksDB to keep it on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's Parquet ``source`` and the ``output`` directory for its results and checkpoint.

    Without a trigger ``interval``, such as ``"5 minutes"``, the job processes the available files and returns.
    Rerunning it with the same ``output`` resumes after the last committed batch.
    """

    spark: SparkSession
    source: str
    output: str
    files_per_batch: int = 1000
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the output directory."""
        return f"{self.output}/{name}"

    def read(self, table_name: str) -> DataFrame:
        """Read the source as a stream, using the declared schema of ``table_name``."""
        return stream_parquet(
            self.spark, self.source, SCHEMAS[table_name], self.files_per_batch
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Start a streaming query and block until it terminates."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # The query copies the session config at startup, so the defaults can be unset afterwards.
        with _QUERY_START_LOCK, _temporary_conf_defaults(
            self.spark,
            {
                **_STATE_STORE_SETTINGS,
                SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark)),
            },
        ):
            query = (
                writer.option("checkpointLocation", self.path("checkpoint"))
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def publish(
        self,
        agg_df: DataFrame,
        name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Run a streaming aggregation, write ``transform(agg_df)`` after each batch, and return the latest result."""
        table = VersionedTable(self.spark, self.path(name), transform(agg_df).schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.write(transform(batch_df), batch_id)

        self.run(agg_df.writeStream.outputMode("complete").foreachBatch(write_batch))
        return table.read()


def replay_table(
    spark: SparkSession, source: str, table_name: str, output: str, n_batches: int = 3
) -> StreamRun:
    """Return a ``StreamRun`` that replays a stored table in about ``n_batches`` micro-batches.

    A multi-file table is streamed in place. A single file is first split up by one partitioned write.
    """
    source_df = scan_parquet(spark, source, SCHEMAS[table_name])
    if len(source_df.inputFiles()) == 1 and not source_df.isEmpty():
        partition_id = floor(hash_to_uniform("_metadata.row_index", seed=0) * n_batches)
        if not is_finished(spark, f"{output}/replay"):
            source_df.withColumn("part", partition_id).write.partitionBy(
                "part"
            ).parquet(f"{output}/replay")
        source = f"{output}/replay/part=*"
        source_df = scan_parquet(spark, source, SCHEMAS[table_name])
    return StreamRun(
        spark,
        source,
        output,
        files_per_batch=max(1, math.ceil(len(source_df.inputFiles()) / n_batches)),
    )
