"""Helpers for writing a job's output tables."""

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from styledrift.sources.tables import sink_parquet

# A job's materialized output tables, keyed by report name.
Reports = dict[str, DataFrame]

logger = logging.getLogger(__name__)


def write_reports(output: str, tables: Mapping[str, DataFrame]) -> Reports:
    """Overwrite ``output/<name>`` with each table as Parquet and return DataFrames that read the written files.

    Most reports are too small to saturate a cluster, so the writes are submitted concurrently.
    """
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(sink_parquet),
                df,
                f"{output}/{name}",
            )
            for name, df in tables.items()
        }
    reports = {name: future.result() for name, future in futures.items()}
    logger.info("Wrote %s to %s", ", ".join(reports), output)
    return reports


def log_input(source: str, n_rows: int) -> None:
    """Log a job's input row count."""
    logger.info("Read %d rows from %s", n_rows, source)
