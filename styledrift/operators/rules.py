"""Derive single-consequent association rules from an itemset table, and filter, apply and compare them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    array_remove,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    size,
    try_divide,
    when,
)

from styledrift.operators.itemsets import MIN_SUPPORT, count_pairs, frequent_itemsets
from styledrift.operators.joins import broadcast_if_small, lookup_join
from styledrift.operators.ranking import top_n
from styledrift.sources.workspace import materialize

MIN_CONFIDENCE = 0.4
MAX_EDGES = 50


def association_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the single-consequent rules as ``(antecedent, consequent, freq, support, confidence, lift)``.

    ``itemsets`` is scanned three times, so it should be stored or materialized.
    """
    candidates = (
        itemsets.filter(size("items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
    )
    antecedents = itemsets.selectExpr("items AS antecedent", "freq AS antecedent_freq")
    consequents = itemsets.filter(size("items") == 1).selectExpr(
        "items[0] AS consequent", "support AS base_rate"
    )
    confidence = col("freq") / col("antecedent_freq")
    return (
        candidates.join(antecedents, "antecedent")
        .filter(confidence >= min_confidence)
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "freq",
            "support",
            confidence.alias("confidence"),
            (confidence / col("base_rate")).alias("lift"),
        )
    )


def get_first_rules(rules: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` rules, ordered by antecedent, then consequent."""
    return top_n(rules, ["antecedent", "consequent"], n)


def filter_pair_rules(rules: DataFrame) -> DataFrame:
    """Return the rules with a single-item antecedent, as ``(source, target, freq, confidence, lift)``."""
    pair_rules = rules.filter(size("antecedent") == 1)
    return pair_rules.selectExpr(
        "antecedent[0] AS source", "consequent AS target", "freq", "confidence", "lift"
    )


def mine_pair_rules(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine the pair rules of a basket table, skipping itemsets of more than two items."""
    itemsets = materialize(frequent_itemsets(baskets, min_support, max_size=2))
    return filter_pair_rules(association_rules(itemsets, min_confidence))


def get_strongest_edges(
    pair_rules: DataFrame, min_confidence: float = MIN_CONFIDENCE, n: int = MAX_EDGES
) -> DataFrame:
    """Return the top ``n`` pair rules by confidence, as graph edges."""
    edges = pair_rules.filter(col("confidence") >= min_confidence).drop("freq")
    return top_n(edges, [desc("confidence"), "source", "target"], n)


def sweep_thresholds(
    baskets: DataFrame, permilles: Sequence[int], percents: Sequence[int]
) -> DataFrame:
    """Count the itemsets and rules for each combination of support and confidence thresholds, mining only once."""
    itemsets = materialize(frequent_itemsets(baskets, min(permilles) / 1000))
    rules = association_rules(itemsets, min(percents) / 100)
    rules_and_itemsets = rules.selectExpr(
        "support", "confidence", "size(antecedent) AS n_given"
    ).unionByName(
        itemsets.selectExpr("support", "0 AS n_given"), allowMissingColumns=True
    )
    count_exprs = []
    for permille in permilles:
        is_frequent = f"support >= {permille}D / 1000"
        for percent in percents:
            meets_thresholds = f"{is_frequent} AND confidence >= {percent}D / 100"
            count_exprs.append(
                f"struct({permille} AS support_permille, {percent} AS confidence_percent,"
                f" count_if({is_frequent} AND n_given = 0) AS n_sets, count_if({meets_thresholds}) AS n_rules,"
                f" count_if({meets_thresholds} AND n_given = 1) AS n_pair_rules)"
            )
    return rules_and_itemsets.selectExpr(f"inline(array({', '.join(count_exprs)}))")


def suggest_items(
    tagged: DataFrame, rules: DataFrame, key: str = "id", item: str = "tag"
) -> DataFrame:
    """Apply rules to ``(key, item)`` rows to suggest missing items, with their highest ``confidence`` and ``n_rules``.

    Only items that occur in a rule are collected per key, so array size is bounded by the number of frequent items.
    Rules are joined on the first item of their antecedent, so each is evaluated at most once per key.
    """
    rules = materialize(rules)
    rule_items = rules.select(
        explode(array_append("antecedent", col("consequent"))).alias(item)
    ).distinct()
    items_per_key = (
        lookup_join(tagged, rule_items, [item], "semi")
        .groupBy(key)
        .agg(collect_set(item).alias("held"))
    )
    keyed_rules = rules.selectExpr(
        "antecedent[0] AS first_item", "antecedent", "consequent", "confidence"
    )
    # If the rules are too large to broadcast, both sides are plain shuffles, so AQE can split skewed partitions.
    return (
        items_per_key.withColumn("first_item", explode("held"))
        .join(broadcast_if_small(keyed_rules), "first_item")
        .filter(~array_contains("held", col("consequent")))
        .filter(
            (size("antecedent") == 1) | (size(array_except("antecedent", "held")) == 0)
        )
        .groupBy(key, col("consequent").alias(item))
        .agg(F.max("confidence").alias("confidence"), count("*").alias("n_rules"))
    )


def compare_rules_by_era(
    baskets: DataFrame,
    is_after: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Compare the pair rules of two eras, defined by the boolean grouping column ``is_after``.

    Every rule that meets the thresholds in either era gets its count and confidence in both, and a ``status`` of
    ``lasting``, ``faded`` or ``new``.
    """
    eras = {"before": False, "after": True}
    totals = dict(baskets.groupBy(is_after).sum("weight").collect())
    n_baskets = {era: lit(totals.get(flag, 0)) for era, flag in eras.items()}
    freq_per_era = [
        F.sum(when(col(is_after) == flag, col("freq")).otherwise(0)).alias(
            f"freq_{era}"
        )
        for era, flag in eras.items()
    ]
    is_frequent = {
        era: try_divide(f"freq_{era}", n_baskets[era]) >= min_support for era in eras
    }

    occurrences = baskets.select(
        is_after, explode("items").alias("item"), col("weight").alias("freq")
    )
    item_counts = materialize(
        occurrences.groupBy("item")
        .agg(*freq_per_era)
        .filter(is_frequent["before"] | is_frequent["after"])
    )
    pair_counts = (
        count_pairs(baskets, item_counts, [is_after])
        .filter(size("items") == 2)
        .groupBy("items")
        .agg(*freq_per_era)
    )
    directions = "array(struct(items[0] AS source, items[1] AS target), struct(items[1] AS source, items[0] AS target))"
    rules = (
        pair_counts.select(inline(expr(directions)), "freq_before", "freq_after")
        .join(item_counts.toDF("source", "source_before", "source_after"), "source")
        .withColumns(
            {
                f"confidence_{era}": try_divide(f"freq_{era}", f"source_{era}")
                for era in eras
            }
        )
        .drop("source_before", "source_after")
    )
    holds_before, holds_after = (
        is_frequent[era] & (col(f"confidence_{era}") >= min_confidence) for era in eras
    )
    status = (
        when(holds_before & holds_after, "lasting")
        .when(holds_before, "faded")
        .otherwise("new")
    )
    return rules.filter(holds_before | holds_after).withColumn("status", status)
