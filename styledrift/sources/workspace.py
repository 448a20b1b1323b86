"""Intermediate data, kept in the shared folder named by ``spark.checkpoint.dir`` to survive lost executors."""

import atexit
import shutil
import tempfile
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

from styledrift.session import is_local
from styledrift.sources.filesystem import get_scheme

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_local_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory for a local-mode session, deleted on process exit."""
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="styledrift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        checkpoint_dir = configured_dir or _get_local_temp_dir(spark)
        sc.setCheckpointDir(checkpoint_dir)
    checkpoint_dir = configured_dir or sc.getCheckpointDir()
    if not is_local(spark) and get_scheme(spark, checkpoint_dir) == "file":
        warnings.warn(
            f"{CHECKPOINT_DIR_KEY} is the local path {checkpoint_dir}, so every machine must mount it.",
            stacklevel=2,
        )
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
