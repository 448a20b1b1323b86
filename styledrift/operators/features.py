"""Assemble feature columns into vectors and standardize them."""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size

from styledrift.functions.vectors import array_sql, double_sql, quoted
from styledrift.operators.cleaning import drop_incomplete, filter_not_null
from styledrift.operators.evaluation import with_columns_evaluated_once


def with_vector(
    df: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Add an ``array<double>`` of the columns, in the given order."""
    return df.withColumn(
        output_col, F.expr(array_sql(f"double({quoted(name)})" for name in columns))
    )


def with_computed_vector(
    df: DataFrame,
    input_exprs: Sequence[str],
    build_exprs: Callable[[list[str]], Iterable[str]],
    output_col: str,
) -> DataFrame:
    """Add an array column of the long SQL expressions that ``build_exprs`` generates over shared ``input_exprs``.

    An element is null if any of its inputs is null. Inputs are evaluated once and their nulls propagate as NaN.
    This avoids a null check per operation, which halves the generated code and keeps it small enough to JIT-compile.
    """
    temp_names = [f"_input_{position}" for position in range(len(input_exprs))]
    input_cols = {
        name: coalesce(F.expr(sql), lit(math.nan))
        for sql, name in zip(input_exprs, temp_names)
    }
    elements = F.expr(
        array_sql(f"nanvl({expr}, NULL)" for expr in build_exprs(temp_names))
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(df, input_cols),
        {output_col: elements.cast("array<double>")},
    ).drop(*temp_names)


def assemble_features(
    df: DataFrame, columns: Sequence[str], id_col: str = "id"
) -> DataFrame:
    """Return ``(id, features)`` for rows with a non-null id and no null or NaN in ``columns``."""
    valid_df = drop_incomplete(filter_not_null(df, id_col), columns)
    return with_vector(valid_df, columns).select(id_col, "features")


def filter_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where none of the columns is null, NaN or infinite."""
    return df.filter(
        " AND ".join(f"abs({quoted(name)}) < double('Infinity')" for name in columns)
    )


def convert_vector(
    df: DataFrame, column: str, to: Literal["vector", "array"]
) -> DataFrame:
    """Convert a column between ``array<double>`` and the dense vector type of MLlib."""
    converters = {"vector": array_to_vector, "array": vector_to_array}
    if to not in converters:
        raise ValueError(f"to must be 'vector' or 'array', not {to!r}")
    return df.withColumn(column, converters[to](col(column)))


def vector_width(df: DataFrame, vector_col: str) -> int:
    """Return the length of the first vector, or 1 for an empty DataFrame, where any width is valid."""
    first_row = df.select(size(vector_col)).first()
    return first_row[0] if first_row else 1


def standardize(
    df: DataFrame, columns: Sequence[str], center: bool = False
) -> DataFrame:
    """Divide each column by its sample standard deviation. Constant columns become 0.

    Values are only mean-centred if ``center`` is set, so signs and zeros are preserved by default.
    """
    value_exprs = [f"double({quoted(name)})" for name in columns]
    stddevs, offsets = df.selectExpr(
        # Detect constant columns by min and max, since merging partial aggregates can leave a stddev of 1e-17.
        array_sql(
            f"if(min({value}) < max({value}), stddev_samp({value}), 0D)"
            for value in value_exprs
        ),
        array_sql(f"avg({value})" if center else "0D" for value in value_exprs),
    ).first()
    scaled_exprs = (
        f"({value} - {double_sql(offset)}) / {double_sql(stddev)}" if stddev else "0D"
        for value, stddev, offset in zip(value_exprs, stddevs, offsets)
    )
    return df.withColumns(dict(zip(columns, map(F.expr, scaled_exprs))))
