"""Arithmetic on ``array<double>`` columns.

Spark interprets higher-order functions element by element but compiles plain arithmetic, so vectors of a
known, modest width are unrolled. Wide expressions are written as SQL text, which reaches the JVM in one
call instead of one call per operator.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, get, lit, size, sqrt, when, zip_with

# Above this many terms, the generated code is too large for the JVM to JIT-compile efficiently.
MAX_UNROLLED_TERMS = 192


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    """Format a finite double as a SQL literal without loss of precision."""
    return f"{float(value)!r}D"


def array_sql(elements: Iterable[str]) -> str:
    """Build a SQL array from the given SQL expressions."""
    return f"array({', '.join(elements)})"


def matrix_sql(rows: Iterable[Iterable[float]]) -> str:
    """Format a matrix as a SQL array of arrays."""
    return array_sql(array_sql(map(double_sql, row)) for row in rows)


def elements_sql(vector: str, width: int) -> list[str]:
    """Build SQL for each of the first ``width`` elements of an array column. Out-of-bounds elements are null."""
    return [f"get({quoted(vector)}, {index})" for index in range(width)]


def squared_distance_sql(left: Sequence[str], right: Iterable[str]) -> str:
    """Build SQL for the squared Euclidean distance between two lists of SQL expressions."""
    return " + ".join(
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
    )


def dot_product_sql(values: Sequence[str], weights: Iterable[float]) -> str:
    """Build SQL for the weighted sum of a list of SQL expressions."""
    return " + ".join(
        f"{value} * {double_sql(weight)}"
        for value, weight in zip(values, weights, strict=True)
    )


def vector_sum(vector: str, width: int) -> Column:
    """Return an aggregate expression for the element-wise sum of an array column."""
    return expr(array_sql(f"sum({element})" for element in elements_sql(vector, width)))


def euclidean_distance(left: str, right: str, width: int | None = None) -> Column:
    """Return the Euclidean distance between two array columns, or null if either is null or their lengths differ.

    Passing a ``width`` of up to ``MAX_UNROLLED_TERMS`` enables codegen; vectors of any other length then return null.
    """
    if width is None or width > MAX_UNROLLED_TERMS:
        squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    squared_distance = expr(
        squared_distance_sql(elements_sql(left, width), elements_sql(right, width))
    )
    return when((size(left) == width) & (size(right) == width), sqrt(squared_distance))


def unpack_vector(vector: str, names: Iterable[str]) -> list[Column]:
    """Extract the leading elements of an array as named columns. Out-of-bounds elements are null."""
    return [get(vector, index).alias(name) for index, name in enumerate(names)]
