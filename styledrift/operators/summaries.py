"""Counts, ranges and profiles of tables, each computed in one scan with partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnan,
    lit,
    posexplode,
    when,
    year,
)

from styledrift.functions.numbers import is_finite
from styledrift.functions.parsing import is_year_only, parse_date
from styledrift.functions.vectors import array_sql, quoted
from styledrift.operators.cleaning import cast_numeric
from styledrift.operators.evaluation import with_columns_evaluated_once
from styledrift.sources.tables import local_frame


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``n_rows``."""
    return df.agg(count("*").alias("n_rows"))


def distinct_sorted(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column in ascending order."""
    return df.select(column).distinct().orderBy(column)


def value_range(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with a column's ``min_value`` and ``max_value``."""
    return df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))


def count_by_group(df: DataFrame, column: str) -> DataFrame:
    """Return ``n_rows`` for each value of a column, ordered by value."""
    return df.groupBy(column).agg(count("*").alias("n_rows")).orderBy(column)


def summarize(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each feature's 1-based ``position``, count, mean, sample standard deviation and range, per group."""
    statistics = (
        f"struct(count({value}) AS n_rows, avg({value}) AS mean, stddev_samp({value}) AS std_dev,"
        f" min({value}) AS min_value, max({value}) AS max_value)"
        for value in (f"double({quoted(name)})" for name in features)
    )
    aggregated = df.groupBy(*by).agg(expr(array_sql(statistics)).alias("statistics"))
    return aggregated.select(*by, posexplode("statistics")).select(
        *by,
        lit(list(features))[col("pos")].alias("feature"),
        (col("pos") + 1).alias("position"),
        "col.*",
    )


def profile_numbers(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing, NaN, infinite, finite and unparseable values per string column, with the finite range."""
    unpivoted = raw.unpivot([], list(columns), "column_name", "text").withColumn(
        "value", col("text")
    )
    text, value = col("text"), col("value")
    conditions = {
        "n_missing": text.isNull() | (text == ""),
        "n_nan": isnan(value),
        "n_infinite": F.abs(value) == float("inf"),
        "n_finite": is_finite(value),
        "n_unreadable": (text != "") & value.isNull(),
    }
    finite_value = when(is_finite(value), value)
    profile = (
        cast_numeric(unpivoted, ["value"])
        .groupBy("column_name")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
    column_names = local_frame(
        raw.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names.join(profile, "column_name", "left").fillna(0, list(conditions))


def profile_dates(raw: DataFrame, column: str) -> DataFrame:
    """Profile a column of date strings by year: row count, distinct dates, date range and year-only row count.

    Strings are aggregated before parsing, so each distinct value is parsed once.
    """
    dates = with_columns_evaluated_once(
        raw.groupBy(column).count(), {"date": parse_date(column)}
    )
    return (
        dates.filter(col("date").isNotNull())
        .groupBy(year("date").alias("year"))
        .agg(
            F.sum("count").alias("n_rows"),
            count_distinct("date").alias("n_dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum(when(is_year_only(column), col("count")).otherwise(0)).alias(
                "n_year_only"
            ),
        )
    )
