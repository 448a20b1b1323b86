"""Bucket a numeric, date or string column into a few categories, for chart colours and group-bys."""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    map_from_arrays,
    sort_array,
    when,
)
from pyspark.sql.types import DateType, NumericType

from styledrift.functions.numbers import is_finite
from styledrift.functions.vectors import unpack_vector
from styledrift.operators.cleaning import filter_not_null
from styledrift.operators.ranking import top_categories
from styledrift.operators.sampling import TRACK_KEY, sample_fraction
from styledrift.operators.summaries import value_range
from styledrift.sources.workspace import materialize

OTHERS = "Others"

ColumnKind = Literal["date", "number", "label"]


def _assign_bin(
    column: str, edges: Sequence, label_format: str
) -> tuple[Column, Column]:
    """Return the index and label of each value's half-open bin. The last bin has no upper bound."""
    if not edges:
        return lit(None).cast("int"), lit(None).cast("string")
    value = col(column)
    index = when(value.isNull(), None)
    for position, upper in enumerate(edges[1:-1]):
        index = index.when(value < lit(upper), position)
    index = index.otherwise(len(edges) - 2)
    return index, get(
        lit([label_format.format(*interval) for interval in pairwise(edges)]), index
    )


def bin_equal_width(df: DataFrame, column: str, n: int = 5) -> DataFrame:
    """Add ``bin_index`` and ``bin_label`` for ``n`` equal-width bins over the column's finite range.

    The maximum, NaN and all values of a constant column go to the last bin.
    """
    low, high = value_range(df.filter(is_finite(col(column))), column).first()
    edges = (
        []
        if low is None
        else [float(low) + i * ((float(high) - float(low)) / n) for i in range(n + 1)]
    )
    index, label = _assign_bin(column, edges, "{:.2f}-{:.2f}")
    return df.withColumns({"bin_index": index, "bin_label": label})


def bin_date_segments(df: DataFrame, column: str, n: int = 5) -> DataFrame:
    """Add ``segment`` and ``segment_label`` for ``n`` periods with the same number of distinct dates.

    The last segment takes the remainder. Collecting the distinct dates is safe because their number is bounded
    by the date range, regardless of the row count.
    """
    dates_df = (
        df.select(column)
        .distinct()
        .agg(sort_array(collect_list(column)).alias("dates"))
    )
    positions = [
        *(f"{i} * int(size(dates) div {n})" for i in range(n)),
        "size(dates) - 1",
    ]
    edges = dates_df.selectExpr(
        *(f"get(dates, {position})" for position in positions)
    ).first()
    index, label = _assign_bin(
        column, [edge for edge in edges if edge is not None], "{} - {}"
    )
    return df.withColumns({"segment": index, "segment_label": label})


def bucket_top_categories(
    df: DataFrame, column: str, n: int = 5, with_sizes: bool = False
) -> DataFrame:
    """Add ``category``: the value as a string if it is among the ``n - 1`` most frequent, otherwise ``Others``.

    ``with_sizes`` also adds the row count ``category_rows``, without shuffling on the low-cardinality category.
    """
    labeled_df = df.withColumn("category", col(column).cast("string"))
    top_rows = top_categories(
        filter_not_null(labeled_df, "category"), "category", n - 1
    ).collect()
    counts = Counter({row.category: row.n_rows for row in top_rows})
    category = col("category")
    bucketed_df = labeled_df.withColumn(
        "category", when(category.isin(list(counts)), category).otherwise(OTHERS)
    )
    if not with_sizes:
        return bucketed_df
    counts[OTHERS] += df.count() - counts.total()
    count_map = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
    return bucketed_df.withColumn("category_rows", count_map[category].cast("bigint"))


def _infer_column_kind(df: DataFrame, column: str) -> ColumnKind:
    """Infer the column kind from its data type. Numeric cluster IDs are treated as labels."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, DateType):
        return "date"
    return (
        "number"
        if isinstance(data_type, NumericType) and column != "cluster"
        else "label"
    )


def categorize(
    df: DataFrame, column: str, n: int = 5, kind: ColumnKind | None = None
) -> DataFrame:
    """Add a ``category`` with at most ``n`` values: date segments, numeric bins or the most frequent labels."""
    match kind or _infer_column_kind(df, column):
        case "date":
            return (
                bin_date_segments(df, column, n)
                .drop("segment")
                .withColumnRenamed("segment_label", "category")
            )
        case "number":
            return (
                bin_equal_width(df, column, n)
                .drop("bin_index")
                .withColumnRenamed("bin_label", "category")
            )
        case "label":
            return bucket_top_categories(df, column, n)
    raise ValueError(f"kind must be one of {get_args(ColumnKind)}, not {kind!r}")


def scatter_sample(
    df: DataFrame,
    vector_col: str,
    by: str = "cluster",
    fraction: float = 0.1,
    n: int = 5,
    seed: int = 42,
    key_cols: Sequence[str] = TRACK_KEY,
    kind: ColumnKind | None = None,
) -> DataFrame:
    """Sample rows for a scatter plot as ``(id, by, x, y, z, category)``.

    Rows with a null ``by`` value are dropped. Categories are computed from the sample, not the full table.
    """
    sample_df = sample_fraction(filter_not_null(df, by), fraction, seed, key_cols)
    return categorize(
        materialize(sample_df.select("id", by, *unpack_vector(vector_col, "xyz"))),
        by,
        n,
        kind,
    )
