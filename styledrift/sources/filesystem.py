"""File system utilities for commit markers and metadata files, built on Spark's Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Spark writes this marker once all output files are committed.
_SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` was committed, based on its ``_SUCCESS`` marker."""
    filesystem, marker_path = _resolve_hadoop_path(spark, f"{path}/{_SUCCESS_MARKER}")
    return filesystem.exists(marker_path)


def is_safe_to_overwrite(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is missing, an empty directory, or a fully or partially written Spark table."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return True

    def has_match(pattern: str) -> bool:
        return len(filesystem.globStatus(hadoop_path.suffix(f"/{pattern}")) or ()) > 0

    return filesystem.isDirectory(hadoop_path) and (
        has_match(f"{{{_SUCCESS_MARKER},_temporary,part-*}}") or not has_match("*")
    )


def list_committed_tables(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the committed tables directly under ``path``."""
    filesystem, pattern = _resolve_hadoop_path(spark, f"{path}/*/{_SUCCESS_MARKER}")
    return [
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(pattern) or ()
    ]


def fingerprint_files(spark: SparkSession, path: str) -> str | None:
    """Return a hash that changes when a data file under ``path`` is added, removed or rewritten.

    Only file paths, sizes and modification times are hashed, so no file is opened. Returns None if no files exist.
    """
    filesystem, pattern = _resolve_hadoop_path(spark, path)
    if not filesystem.globStatus(pattern):
        return None
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(text.encode())


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it on exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the file system for ``path``, such as ``file`` or ``hdfs``."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()
