"""Versioned Parquet tables with atomic updates.

Each write goes to its own numbered directory, and readers only see directories that Spark has committed.
Old versions are retained because a reader may still be using them.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from styledrift.sources.filesystem import list_committed_tables, is_finished
from styledrift.sources.tables import local_frame, scan_parquet, sink_parquet

_VERSION_DIR_PATTERN = re.compile(r"version-(\d+)")


def _read_parquet_dirs(
    spark: SparkSession, paths: list[str], schema: StructType | str | None
) -> DataFrame:
    if schema is None:
        if not paths:
            raise FileNotFoundError("The table has no finished version yet")
        return spark.read.parquet(*paths)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else local_frame(spark, [], schema)
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table that is replaced atomically: an interrupted write leaves either the previous or the new version.

    ``schema`` is only required to read the table as empty before its first version is committed.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None

    def folder(self, version: int) -> str:
        """Return the directory path for ``version``."""
        return f"{self.path}/version-{version:09d}"

    def versions(self, before: float = math.inf) -> list[int]:
        """List committed versions in ascending order, optionally only those below ``before``."""
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, list_committed_tables(self.spark, self.path)
        )
        return sorted(
            int(match[1]) for match in matches if match and int(match[1]) < before
        )

    def is_finished(self, version: float) -> bool:
        """Return whether ``version`` is committed. Unlike ``versions``, this needs no directory listing."""
        return 0 <= version < math.inf and is_finished(
            self.spark, self.folder(int(version))
        )

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (the next version by default) and read it back.

        Committed versions are never rewritten, so replaying a micro-batch is idempotent.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        if self.is_finished(version):
            # A stateful query only commits its state when the batch is evaluated.
            df.write.format("noop").mode("append").save()
        else:
            sink_parquet(df, self.folder(version))
        return _read_parquet_dirs(self.spark, [self.folder(version)], self.schema)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed version, optionally among those below ``before``."""
        latest = (
            [before - 1] if self.is_finished(before - 1) else self.versions(before)[-1:]
        )
        return _read_parquet_dirs(
            self.spark, list(map(self.folder, latest)), self.schema
        )


def read_current(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a plain Parquet table, or the latest committed version of a versioned table.

    Raises FileNotFoundError if the path has no data files, which Spark would otherwise read as an empty table.
    """
    versioned_table = VersionedTable(spark, path, schema)
    if versioned_table.versions():
        return versioned_table.read()
    df = scan_parquet(spark, path, schema or "unread int")
    if not df.inputFiles():
        raise FileNotFoundError(
            f"{path} holds neither data files nor a finished version"
        )
    return df if schema else scan_parquet(spark, path)


class IncrementalTable:
    """A merge-on-read table that accepts small batches of changes without a full rewrite.

    ``combine`` reduces rows to one per key, such as the latest record or the sum, and must give the same result
    regardless of how the rows are batched. Reads merge the latest snapshot with the deltas written since, and
    the table is compacted into a new snapshot every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        schema: StructType | str | None = None,
        compact_every: int = 20,
    ):
        self._copies = VersionedTable(spark, f"{path}/full", schema)
        self._changes = VersionedTable(spark, f"{path}/changes", schema)
        self._combine = combine
        self._compact_every = compact_every

    def upsert(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch exactly once, even if it is replayed, and return its combined rows."""
        delta_df = self._changes.write(self._combine(batch_df), batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            self._copies.write(self.read(before=batch_id + 1), batch_id)
        return delta_df

    def _versions_to_read(self, before: float) -> tuple[Sequence[int], Sequence[int]]:
        """Return the latest snapshot version, if any, and later deltas. Contiguous batch IDs avoid a listing."""
        # The latest expected snapshot may be the one about to be written, so also try the previous one.
        for batch_id in (before, before - 1) if before < math.inf else ():
            first_delta = batch_id - batch_id % self._compact_every
            snapshot, deltas = [first_delta - 1] if first_delta else [], range(
                first_delta, before
            )
            if all(map(self._copies.is_finished, snapshot)) and all(
                map(self._changes.is_finished, deltas)
            ):
                return snapshot, deltas
        snapshot = self._copies.versions(before)[-1:]
        return snapshot, [
            version
            for version in self._changes.versions(before)
            if version > max(snapshot, default=-1)
        ]

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state before the given batch ID."""
        snapshot, deltas = self._versions_to_read(before)
        paths = [
            *map(self._copies.folder, snapshot),
            *map(self._changes.folder, deltas),
        ]
        df = _read_parquet_dirs(self._changes.spark, paths, self._changes.schema)
        return self._combine(df) if len(paths) > 1 else df
