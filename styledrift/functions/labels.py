"""Human-readable labels for itemsets and distance bands."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, concat, lit, sort_array


def itemset_label(items: str, separator: str = " , ") -> Column:
    """Join the items into a single string, sorted in code-point order."""
    return array_join(sort_array(items), separator)


def band_label(band: Column, width: float = 1) -> Column:
    """Format the bounds of a fixed-width band, e.g. ``3 - 4``. Return null for a null band."""

    def format_bound(index: Column) -> Column:
        as_float = (index * float(width)).cast("string")
        return (
            coalesce((index * width).try_cast("bigint").cast("string"), as_float)
            if width % 1 == 0
            else as_float
        )

    return concat(format_bound(band), lit(" - "), format_bound(band + 1))
