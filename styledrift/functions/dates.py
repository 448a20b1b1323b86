"""Conversions between dates, years and decades."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, make_date, pmod


def year_start_date(year: str) -> Column:
    """Return 1 January of the year, the date that represents it in a time series."""
    return make_date(year, lit(1), lit(1))


def decade_of(year: str) -> Column:
    """Round the year down to a multiple of ten."""
    return col(year) - pmod(year, lit(10))
