"""Helpers for comparing Spark results with expected rows."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import compress
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame


class SqlResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def run_sql(data_dir: str | Path, sql: str) -> SqlResult:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        connection.execute(sql)
        return SqlResult(
            [column[0] for column in connection.description], connection.fetchall()
        )


def _sort_key(row: Sequence) -> tuple:
    """Return a key that sorts by exact values first, so that floating-point error cannot misalign rows."""
    values = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    float_mask = [isinstance(value, float) and math.isfinite(value) for value in values]
    exact_values = [
        "" if is_float else repr(value) for value, is_float in zip(values, float_mask)
    ]
    return exact_values, [round(value, 5) for value in compress(values, float_mask)]


def _to_builtin(value):
    return value.tolist() if hasattr(value, "tolist") else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted((tuple(map(_to_builtin, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.rows)


def assert_sample_of(sample: Sequence, population: Sequence, fraction: float) -> None:
    """Assert that the sample is drawn without replacement and is within five standard deviations of its expected size."""
    assert not Counter(sample) - Counter(population)
    stddev = math.sqrt(len(population) * fraction * (1 - fraction))
    assert abs(len(sample) - fraction * len(population)) <= 5 * stddev


def assert_duplicates_sampled_together(
    sample: Sequence, population: Sequence, fraction: float
) -> None:
    """Assert that distinct values are sampled at the given fraction, each with all of its duplicates."""
    assert_sample_of(set(sample), set(population), fraction)
    assert Counter(sample).items() <= Counter(population).items()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
