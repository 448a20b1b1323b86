"""Frequent itemset mining over weighted baskets.

Many tracks have identical tag lists, so duplicate baskets are aggregated into one row with a ``weight``
before parsing or mining. After that scan, the cost depends on the number of distinct baskets rather than
the row count. MLlib's FP-Growth is not used because it does not support weights, grouping or a size limit.

A basket table has the columns ``items`` (sorted and deduplicated) and ``weight``, plus any grouping
columns. An itemset table has ``items``, ``freq``, ``n_baskets`` and ``support``, plus the grouping columns.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    posexplode,
    sort_array,
    transform,
    try_divide,
)

from styledrift.functions.hashing import hash_to_uniform
from styledrift.functions.labels import itemset_label
from styledrift.functions.parsing import parse_list
from styledrift.operators.joins import lookup_join, measure_table
from styledrift.operators.ranking import top_n_per_group
from styledrift.sources.workspace import materialize

MIN_SUPPORT = 0.005
SIZE_NAMES = {1: "singles", 2: "pairs", 3: "triples"}

# Once the number of subsets per row is within these limits, all remaining itemset sizes are counted in one pass.
MEAN_SUBSETS_PER_ROW = 128
MAX_SUBSETS_PER_ROW = 16_384


def to_baskets(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Build a basket table from a column of arrays or string-encoded lists.

    Empty lists count as baskets. Nulls and unparseable strings are dropped.
    """
    items = (
        parse_list(column)
        if dict(df.dtypes)[column] == "string"
        else array_compact(column)
    )
    weighted = df.groupBy(*by, column).agg(F.count("*").alias("weight"))
    baskets = weighted.select(
        *by, sort_array(array_distinct(items)).alias("items"), "weight"
    )
    # Filter after materializing, or Spark would push the predicate below the aggregate and parse every row.
    return materialize(baskets).filter(col("items").isNotNull())


def count_baskets(baskets: DataFrame) -> int:
    """Return the total basket weight, which is the number of source rows represented."""
    return baskets.agg(F.sum("weight")).first()[0] or 0


def _with_totals(df: DataFrame, baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``n_baskets``, the total basket weight of each row's group."""
    if not by:
        return df.withColumn("n_baskets", lit(count_baskets(baskets)).cast("bigint"))
    return lookup_join(
        df, baskets.groupBy(*by).agg(F.sum("weight").alias("n_baskets")), by
    )


def _with_support(counts: DataFrame) -> DataFrame:
    return counts.withColumn("support", try_divide("freq", "n_baskets"))


def _intersect_items(items: str, allowed: Column | str) -> Column:
    """Return the sorted intersection. The shorter array goes second because Spark hashes that one for each row."""
    return sort_array(array_intersect(allowed, items))


def enumerate_subsets(items: str, max_size: int | None = None) -> Column:
    """Return the non-empty subsets of an array, preserving element order within each subset."""

    def extend_subsets(subsets: Column, item: Column) -> Column:
        extendable = (
            subsets
            if max_size is None
            else F.filter(subsets, lambda subset: F.size(subset) < max_size)
        )
        extended = transform(extendable, lambda subset: array_append(subset, item))
        return concat(subsets, array(array(item)), extended)

    return aggregate(items, F.slice(array(items), 1, 0), extend_subsets)


def _can_enumerate_subsets(branches: DataFrame, max_size: int | None) -> bool:
    """Check that enumerating subsets of ``rest`` up to ``max_size`` stays within the mean and max per-row limits."""
    length = F.size("rest")
    upper_bound = (
        F.pow(2, length)
        if max_size is None
        else least(F.pow(2, length), F.pow(length, max_size))
    )
    mean_subsets, max_subsets = branches.agg(
        avg(upper_bound), F.max(upper_bound)
    ).first()
    return max_subsets is None or (
        mean_subsets <= MEAN_SUBSETS_PER_ROW and max_subsets <= MAX_SUBSETS_PER_ROW
    )


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    by: Sequence[str] = (),
    max_size: int | None = None,
) -> DataFrame:
    """Return every non-empty itemset that meets ``min_support`` within its group, with its exact count.

    Itemsets grow by one item per iteration. A branch pairs a frequent ``prefix`` with the remaining items
    (``rest``) of a basket containing it. Each iteration prunes items that don't extend the prefix to a frequent
    itemset, which limits the blow-up from long baskets, then merges duplicate branches. Hot items cause no skew
    because counts use partial aggregation and a prefix's baskets are never collected in a single task.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must lie above 0 and at most at 1, not {min_support}"
        )
    group_cols = [*by, "n_baskets"]

    def count_frequent(occurrences: DataFrame, *keys: str) -> DataFrame:
        counts = occurrences.groupBy(*group_cols, *keys).agg(
            F.sum("weight").alias("freq")
        )
        return _with_support(counts).filter(col("support") >= min_support)

    branches = _with_totals(baskets, baskets, by).select(
        *group_cols,
        F.slice("items", 1, 0).alias("prefix"),
        col("items").alias("rest"),
        "weight",
    )
    results = []
    for size in count(1):
        extensions = count_frequent(
            branches.withColumn("item", explode("rest")), "prefix", "item"
        )
        level_itemsets = extensions.withColumn(
            "items", array_append("prefix", col("item"))
        )
        if size == max_size:
            results.append(level_itemsets)
            break

        allowed_items = extensions.groupBy(*by, "prefix").agg(
            collect_set("item").alias("allowed")
        )
        branches = materialize(
            lookup_join(branches, allowed_items, [*by, "prefix"])
            .groupBy(
                *group_cols, "prefix", _intersect_items("rest", "allowed").alias("rest")
            )
            .agg(F.sum("weight").alias("weight"))
        )
        max_suffix_size = max_size and max_size - size + 1
        if _can_enumerate_subsets(branches, max_suffix_size):
            suffixes = branches.withColumn(
                "ending", explode(enumerate_subsets("rest", max_suffix_size))
            )
            results.append(
                count_frequent(
                    suffixes.withColumn("items", concat("prefix", "ending")), "items"
                )
            )
            break

        results.append(level_itemsets)
        branches = branches.select(
            "*", posexplode("rest").alias("position", "item")
        ).select(
            *group_cols,
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("rest", col("position") + 2, F.size("rest")).alias("rest"),
            "weight",
        )
    return reduce(
        DataFrame.union,
        (df.select(*by, "items", "freq", "n_baskets", "support") for df in results),
    )


def approximate_itemsets(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    relative_error: float = 0.16,
    failure_probability: float = 1e-6,
    seed: int = 42,
) -> DataFrame:
    """Run ``frequent_itemsets`` on a random sample sized by the target accuracy rather than the table size.

    Weights are scaled by the sampling fraction and stochastically rounded, so most rare baskets are dropped and
    common ones keep their proportion. By the Chernoff bound, for an itemset near or above the threshold, the
    probability that its support is off by more than ``relative_error`` is below ``failure_probability``.
    """
    sample_size = (
        3 * math.log(2 / failure_probability) / (relative_error**2 * min_support)
    )
    fraction = sample_size / max(count_baskets(baskets), sample_size)
    sampled_weight = floor(
        F.sum("weight") * fraction + hash_to_uniform("items", seed=seed)
    ).alias("weight")
    return frequent_itemsets(
        materialize(baskets.groupBy("items").agg(sampled_weight).filter("weight > 0")),
        min_support,
    )


def prune_baskets(
    baskets: DataFrame, items: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Restrict baskets to the given ``item`` values, which must be distinct, and merge the resulting duplicates."""
    allowed_items, is_small = measure_table(items.select("item"))
    if is_small:
        pruned = baskets.withColumn(
            "kept",
            _intersect_items("items", allowed_items.agg(collect_list("item")).scalar()),
        )
    else:
        merged = baskets.groupBy(*by, "items").agg(F.sum("weight").alias("weight"))
        matched_items = merged.withColumn("item", explode("items")).join(
            allowed_items, "item"
        )
        pruned = matched_items.groupBy(*merged.columns).agg(
            sort_array(collect_list("item")).alias("kept")
        )
    return pruned.groupBy(*by, col("kept").alias("items")).agg(
        F.sum("weight").alias("weight")
    )


def count_pairs(
    baskets: DataFrame, items: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(items, freq)`` for singles and pairs of the given ``item`` values, with no support threshold.

    Intended for frequent items, whose number is bounded by the mean basket length divided by the minimum support.
    """
    occurrences = prune_baskets(baskets, items, by).withColumn(
        "items", explode(enumerate_subsets("items", 2))
    )
    return occurrences.groupBy(*by, "items").agg(F.sum("weight").alias("freq"))


def label_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format itemsets for display as ``(tags, n_tags, freq, support)``."""
    tags = itemset_label("items").alias("tags")
    n_tags = F.size("items").alias("n_tags")
    return itemsets.select(*by, tags, n_tags, "freq", "support")


def top_itemsets(itemsets: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent itemsets in each ``scope``: all, singles, pairs and triples."""
    size_name = get(lit(list(SIZE_NAMES.values())), col("n_tags") - 1)
    scope = explode(array_compact(array(lit("all"), size_name))).alias("scope")
    scoped_itemsets = label_itemsets(itemsets).select(scope, "tags", "freq")
    return top_n_per_group(scoped_itemsets, ["scope"], [desc("freq"), "tags"], n)


def top_itemsets_by_size(
    itemsets: DataFrame, by: Sequence[str] = (), n: int = 20
) -> DataFrame:
    """Return the ``n`` most frequent itemsets of each size in each group."""
    return top_n_per_group(
        label_itemsets(itemsets, by), [*by, "n_tags"], [desc("freq"), "tags"], n
    )
