"""Parse numbers, dates and lists from strings. Malformed input returns null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, when

from styledrift.functions.vectors import quoted

# Letters that identify Java literals such as 1.5f, 2d and 0x1p3, which a cast would otherwise accept.
_JAVA_LITERAL_LETTERS = "dDfFxX"

_TIME_PATTERN = r"(?:[01]?\d|2[0-4]):[0-5]\d(?::[0-6]\d(?:[.,]\d+)?)?(?: ?(?:Z|UTC|GMT|[+-]\d\d(?::?\d\d)?))?"
_DATE_PATTERN = (
    rf"^\s*(?!0000)\d{{4}}(?:-\d\d?(?:-\d\d?(?:(?: +|T){_TIME_PATTERN})?)?)?\s*\z"
)
_YEAR_ONLY_PATTERN = r"^\s*\d{4}\s*\z"

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long lists.
_QUOTED_STRING_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_STRING_LIST_PATTERN = rf"^\s*+\[\s*+(?:{_QUOTED_STRING_PATTERN}\s*+(?:,\s*+{_QUOTED_STRING_PATTERN}\s*+)*+)?\]\s*+\z"


def parse_number(column: str, dtype: str = "float") -> Column:
    """Parse decimal or scientific notation, ``NaN`` or ``Infinity``, ignoring leading and trailing spaces."""
    text = quoted(column)
    has_letter_sql = " OR ".join(
        f"contains({text}, '{letter}')" for letter in _JAVA_LITERAL_LETTERS
    )
    return expr(
        f"if(({has_letter_sql}) AND NOT contains(lower({text}), 'inf'), NULL, try_cast({text} AS {dtype}))"
    )


def parse_date(column: str) -> Column:
    """Parse ``1987``, ``1987-06`` or ``1987-06-05``. Month and day default to 1; a time after the day is ignored."""
    text = col(column)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_year_only(column: str) -> Column:
    """Check whether a date string contains only a year."""
    return col(column).rlike(_YEAR_ONLY_PATTERN)


def parse_list(column: str) -> Column:
    """Parse a JSON array of single- or double-quoted strings.

    The format is validated first because ``from_json`` alone would coerce numbers, nulls and nested values to
    strings and would ignore text after the closing bracket.
    """
    text = col(column)
    return when(text.rlike(_STRING_LIST_PATTERN), from_json(text, "array<string>"))
