"""Validation and rounding of floating-point columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < float("inf")


def round_to_nine_decimals(column: str) -> Column:
    """Round to nine decimals so that floating-point error from summation order does not affect tie-breaking.

    Unlike ``F.round``, this does not allocate a decimal object per row. Adding 0.0 normalizes negative zero.
    """
    return rint(col(column) * 1e9) / 1e9 + 0.0
