"""Cast raw, string-typed track exports and filter out invalid rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import batched
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when, year

from styledrift.functions.parsing import parse_date, parse_number
from styledrift.functions.vectors import quoted
from styledrift.operators.evaluation import with_columns_evaluated_once
from styledrift.schemas import NUMERIC_COLUMNS

MILLISECONDS_PER_MINUTE = 60_000

# Possible cleaning outcomes for a raw row, in rule evaluation order.
OUTCOMES = ("bad_date", "incomplete", "spoken_word", "kept")

_PARSERS_PER_METHOD = 5


@dataclass(frozen=True)
class CleaningRules:
    """The valid release date range and the thresholds for detecting spoken-word tracks."""

    first_date: date = date(1920, 1, 1)
    last_date: date = date(2020, 12, 31)
    spoken_instrumentalness: float = 0.001
    spoken_speechiness: float = 0.75

    def spoken_word(self) -> Column:
        """Return a predicate on typed rows that matches vocal, speech-heavy tracks such as audiobooks."""
        is_vocal = col("instrumentalness") < self.spoken_instrumentalness
        return is_vocal & (col("speechiness") > self.spoken_speechiness)


def cast_numeric(
    df: DataFrame, columns: Sequence[str], dtype: str = "float"
) -> DataFrame:
    """Cast string columns to a numeric type. Unparseable values become null."""
    for batch in batched(columns, _PARSERS_PER_METHOD):
        df = with_columns_evaluated_once(
            df, {name: parse_number(name, dtype) for name in batch}
        )
    return df


def cast_date(df: DataFrame, column: str) -> DataFrame:
    """Cast a string column to dates. Unparseable values and invalid dates become null."""
    return with_columns_evaluated_once(df, {column: parse_date(column)})


def convert_unit(
    df: DataFrame,
    source_col: str,
    target_col: str,
    divisor: float = MILLISECONDS_PER_MINUTE,
) -> DataFrame:
    """Replace ``source_col`` with ``target_col = source_col / divisor``, computed in double precision."""
    return df.withColumn(target_col, col(source_col).cast("double") / divisor).drop(
        source_col
    )


def filter_date_range(df: DataFrame, column: str, start: date, end: date) -> DataFrame:
    """Keep rows dated between ``start`` and ``end``, inclusive."""
    return df.filter(col(column).between(start, end))


def _is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    checks_by_type = {
        "string": "{} != ''",
        "float": "NOT isnan({})",
        "double": "NOT isnan({})",
    }
    dtypes = dict(df.dtypes)
    conditions = [f"{quoted(name)} IS NOT NULL" for name in columns]
    conditions += [
        checks_by_type[dtypes[name]].format(quoted(name))
        for name in columns
        if dtypes[name] in checks_by_type
    ]
    return expr(" AND ".join(conditions))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or empty string in any ``subset`` column (default: all). Infinity is allowed."""
    return df.filter(_is_complete(df, subset or df.columns))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null. NaN and empty strings are kept."""
    return df.filter(col(column).isNotNull())


def exclude_matching(df: DataFrame, *conditions: Column) -> DataFrame:
    """Drop rows that match all conditions, or where the combined predicate evaluates to null."""
    return df.filter(~reduce(and_, conditions))


def cast_track_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the raw track columns and derive ``duration`` in minutes and the release ``year``."""
    numeric_df = convert_unit(
        cast_numeric(raw_df, NUMERIC_COLUMNS), "duration_ms", "duration"
    )
    return cast_date(numeric_df, "release_date").withColumn(
        "year", year("release_date")
    )


def clean_tracks(
    raw_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the typed rows that are in the date range, complete and not spoken word. Does not deduplicate."""
    in_range_df = filter_date_range(
        cast_track_columns(raw_df), "release_date", rules.first_date, rules.last_date
    )
    return exclude_matching(drop_incomplete(in_range_df), rules.spoken_word())


def with_outcome(
    raw_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the raw rows with an ``outcome`` column recording how ``clean_tracks`` would handle each one."""
    typed_df = cast_track_columns(raw_df.withColumn("original", struct("*")))
    outcome = (
        when(
            ~col("release_date")
            .between(rules.first_date, rules.last_date)
            .eqNullSafe(True),
            "bad_date",
        )
        .when(~_is_complete(typed_df, typed_df.columns), "incomplete")
        .when(rules.spoken_word(), "spoken_word")
        .otherwise("kept")
    )
    return typed_df.select("original.*", outcome.alias("outcome"))
