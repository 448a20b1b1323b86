"""Helpers that keep expensive per-row expressions evaluated once, JIT-compiled and parallelized."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from styledrift.functions.vectors import quoted


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but downstream operators reuse the values instead of re-evaluating the expressions.

    Catalyst inlines a column's expression into every filter and aggregate that uses it, and whole-stage codegen
    fuses a stage into one method, which HotSpot won't JIT-compile above 8000 bytes. Passing the values through
    a single-row generator prevents the inlining and starts a new method.
    """
    computed_df = df.withColumns(dict(columns))
    column_names = computed_df.columns
    passthrough_cols = (quoted(name) for name in column_names if name not in columns)
    barrier_df = computed_df.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(map(quoted, columns))})))"
    )
    return barrier_df.selectExpr(*map(quoted, column_names))


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition a mid-sized scan whose low file count may leave most cores idle. Other scans are unchanged.

    Common Parquet writers put up to a million rows in one row group, which only a single task can read. The
    check lists the input files but doesn't read any rows.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_files = 0 < 3 * len(df.inputFiles()) <= n_cores
    return (
        df.repartition(n_cores)
        if has_few_files and 1 < df.rdd.getNumPartitions() <= n_cores
        else df
    )
