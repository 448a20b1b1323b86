"""Predefined queries over a data directory containing the ``styledrift.schemas`` tables as Parquet.

Each query takes ``(spark, data_dir)`` and returns one DataFrame. Intermediate tables are written to a new path
under the shared checkpoint directory. Where a result can be expressed in SQL, the matching ``_sql`` module
provides an independent DuckDB reference implementation that the tests compare against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from styledrift.queries import (
    catalogue,
    charts,
    components,
    drift,
    effects,
    genres,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]
