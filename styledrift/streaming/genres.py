"""Exact pairwise genre association rules, updated incrementally as tagged tracks arrive.

Counting every tag pair would cause excessive state growth from long tag lists and rare tags. Pairs are therefore only
counted among tracked tags: a tag is tracked once it becomes frequent, until it falls well below the support threshold.
When a tag starts being tracked, its historical pair counts are backfilled from an archive of aggregated baskets.
Otherwise, a micro-batch only reads and writes its own rows and the counts of the tracked tags.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    get,
    lit,
    size,
    sort_array,
    try_divide,
)

from styledrift.operators.itemsets import (
    MIN_SUPPORT,
    count_baskets,
    count_pairs,
    prune_baskets,
    to_baskets,
)
from styledrift.operators.joins import broadcast_if_small
from styledrift.operators.rules import (
    MIN_CONFIDENCE,
    association_rules,
    filter_pair_rules,
)
from styledrift.sources.tables import local_frame
from styledrift.sources.versioned import IncrementalTable, VersionedTable
from styledrift.sources.workspace import materialize
from styledrift.streaming.runner import StreamRun

# Tags stay tracked down to this fraction of the minimum support, to avoid repeated backfills near the threshold.
RETAINED_SUPPORT = 0.5

# Counts of tracked tags and their pairs. The empty itemset holds the total basket count.
_COUNTS_SCHEMA = "items array<string>, freq bigint"


def _sum_by_key(df: DataFrame) -> DataFrame:
    """Group a two-column DataFrame by its first column and sum the second."""
    key_col, count_col = df.columns
    return df.groupBy(key_col).agg(F.sum(count_col).alias(count_col))


def _get_tracked_tags(counts_df: DataFrame) -> DataFrame:
    return counts_df.filter(size("items") == 1).selectExpr("items[0] AS item", "freq")


def _backfill_pair_counts(
    baskets_df: DataFrame, new_tags_df: DataFrame, tracked_tags_df: DataFrame
) -> DataFrame:
    """Count the new tags and their pairs with other new or already tracked tags."""
    pruned_df = prune_baskets(
        baskets_df, tracked_tags_df.select("item").union(new_tags_df.select("item"))
    )
    matched_df = pruned_df.withColumn("item", explode("items")).join(
        new_tags_df, "item", "semi"
    )
    counts_df = (
        matched_df.withColumn("partner", explode("items"))
        .groupBy("item", "partner")
        .sum("weight")
    )
    # Deduplicate pairs of two new tags, which are counted once in each direction.
    return counts_df.select(
        sort_array(array_distinct(array("item", "partner"))), "sum(weight)"
    ).distinct()


def _prune_infrequent_tags(counts_df: DataFrame, min_freq: float) -> DataFrame:
    """Drop itemsets that contain a tag with a frequency below ``min_freq``."""
    infrequent_tags_df = broadcast_if_small(
        _get_tracked_tags(counts_df).filter(col("freq") < min_freq).select("item")
    )
    for position in (0, 1):
        counts_df = counts_df.join(
            infrequent_tags_df, get("items", position) == col("item"), "anti"
        )
    return counts_df


def maintain_pair_rules(
    stream: StreamRun,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Maintain and return the ``rules`` table of pairwise association rules over all baskets seen so far."""
    spark = stream.spark
    basket_archive = IncrementalTable(
        spark, stream.path("baskets"), _sum_by_key, "items array<string>, weight bigint"
    )
    tag_counts_table = IncrementalTable(
        spark, stream.path("tag_counts"), _sum_by_key, "item string, freq bigint"
    )
    pair_counts_table = VersionedTable(
        spark, stream.path("pair_counts"), _COUNTS_SCHEMA
    )
    rules_schema = (
        "source string, target string, freq bigint, confidence double, lift double"
    )
    rules_table = VersionedTable(spark, stream.path("rules"), rules_schema)

    def filter_frequent(counts_df: DataFrame, n_baskets: int) -> DataFrame:
        support_df = counts_df.withColumn("support", try_divide("freq", lit(n_baskets)))
        return support_df.filter(col("support") >= min_support)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        baskets_df = basket_archive.upsert(to_baskets(batch_df, "genres"), batch_id)
        batch_tags_df = tag_counts_table.upsert(
            baskets_df.selectExpr("explode(items) AS item", "weight AS freq"), batch_id
        )
        previous_df = pair_counts_table.read(before=batch_id)
        n_batch_baskets = count_baskets(baskets_df)
        tracked_tags_df = _get_tracked_tags(previous_df)
        n_baskets = n_batch_baskets + (previous_df.agg(F.max("freq")).first()[0] or 0)
        delta_df = count_pairs(baskets_df, tracked_tags_df).union(
            local_frame(spark, [([], n_batch_baskets)], _COUNTS_SCHEMA)
        )

        # A previously infrequent tag can only become frequent overall if it is frequent in this batch.
        candidates_df = broadcast_if_small(
            filter_frequent(batch_tags_df, n_batch_baskets).join(
                tracked_tags_df, "item", "anti"
            )
        )
        if not candidates_df.isEmpty():
            totals_df = tag_counts_table.read(before=batch_id + 1).join(
                candidates_df, "item", "semi"
            )
            new_tags_df = broadcast_if_small(filter_frequent(totals_df, n_baskets))
            if not new_tags_df.isEmpty():
                delta_df = delta_df.union(
                    _backfill_pair_counts(
                        basket_archive.read(before=batch_id + 1),
                        new_tags_df,
                        tracked_tags_df,
                    )
                )

        counts_df = _prune_infrequent_tags(
            materialize(_sum_by_key(previous_df.union(delta_df))),
            RETAINED_SUPPORT * min_support * n_baskets,
        )
        itemsets_df = filter_frequent(
            pair_counts_table.write(counts_df, batch_id), n_baskets
        )
        rules_table.write(
            filter_pair_rules(association_rules(itemsets_df, min_confidence)), batch_id
        )

    stream.run(
        stream.read("genre_tracks")
        .select("genres")
        .writeStream.foreachBatch(process_batch)
    )
    return rules_table.read()
