"""Frequent genre itemsets and association rules, mined at 0.5% minimum support and 40% minimum confidence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_size, col

from styledrift.functions.dates import decade_of
from styledrift.functions.labels import itemset_label
from styledrift.functions.parsing import parse_list
from styledrift.operators import itemsets, rules
from styledrift.operators.evaluation import repartition_if_few_files
from styledrift.operators.graph import connected_components, node_degrees
from styledrift.operators.intervention import InterventionDesign
from styledrift.operators.joins import join_metadata
from styledrift.operators.tags import explode_tags
from styledrift.plans.associations import mine_associations
from styledrift.sources.delimited import sink_csv
from styledrift.sources.tables import read_table
from styledrift.sources.workspace import materialize, scratch_path


def _read_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genre_tracks")


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.to_baskets(_read_genres(spark, data_dir), "genres")


def _mine_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.association_rules(
        materialize(itemsets.frequent_itemsets(_load_baskets(spark, data_dir)))
    )


def _load_genres_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    genres = _read_genres(spark, data_dir).select("id", "genres")
    return join_metadata(
        genres, read_table(spark, data_dir, "tracks").select("id", "year")
    )


def mine_genre_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre export to CSV, run the mining job on it and return the top 50 pairwise rules by confidence."""
    work_dir = scratch_path(spark, "associations")
    sink_csv(_read_genres(spark, data_dir), f"{work_dir}/csv")
    return mine_associations(
        spark, f"{work_dir}/csv", f"{work_dir}/reports", "multiline-csv"
    )["edges"]


def parse_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each genre string into a tag array with total and distinct counts. Malformed strings yield nulls."""
    parsed_df = _read_genres(spark, data_dir).select(
        "id", parse_list("genres").alias("tags")
    )
    return parsed_df.withColumns(
        {"n_tags": array_size("tags"), "n_distinct": array_size(array_distinct("tags"))}
    )


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent genre itemsets of all sizes."""
    return itemsets.label_itemsets(
        itemsets.frequent_itemsets(_load_baskets(spark, data_dir))
    )


def approx_frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets and their support from a sample sized to bound the error."""
    return itemsets.label_itemsets(
        itemsets.approximate_itemsets(_load_baskets(spark, data_dir))
    ).drop("freq")


def top_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent itemsets overall and for each size from one to three."""
    return itemsets.top_itemsets(
        itemsets.frequent_itemsets(_load_baskets(spark, data_dir))
    )


def top_genre_sets_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each decade independently and return its 20 most frequent itemsets for each size from one to three."""
    genres_df = _load_genres_with_year(spark, data_dir).withColumn(
        "decade", decade_of("year")
    )
    itemsets_df = itemsets.frequent_itemsets(
        itemsets.to_baskets(genres_df, "genres", ["decade"]), by=["decade"], max_size=3
    )
    return itemsets.top_itemsets_by_size(itemsets_df, ["decade"])


def genre_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all association rules with a single-genre consequent, including support, confidence and lift."""
    return _mine_rules(spark, data_dir).withColumn(
        "antecedent", itemset_label("antecedent")
    )


def first_genre_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rules ordered by antecedent, then consequent."""
    return rules.get_first_rules(_mine_rules(spark, data_dir)).withColumn(
        "antecedent", itemset_label("antecedent")
    )


def genre_rule_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's degree in the graph of the top 50 pairwise rules to identify hub genres."""
    edges = rules.get_strongest_edges(
        rules.mine_pair_rules(_load_baskets(spark, data_dir))
    )
    return node_degrees(edges).withColumnRenamed("node", "tag")


def genre_rule_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the pairwise rule graph, each labelled by its alphabetically first tag."""
    components = connected_components(
        rules.mine_pair_rules(_load_baskets(spark, data_dir))
    )
    return components.toDF("tag", "family", "family_size", "n_links")


def genre_rule_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pairwise rules by whether they hold before 2000, from 2000 onward or in both periods."""
    genres_df = _load_genres_with_year(spark, data_dir).withColumn(
        "is_after", col("year") >= InterventionDesign.break_year
    )
    return rules.compare_rules_by_era(
        itemsets.to_baskets(genres_df, "genres", ["is_after"]), "is_after"
    )


def genre_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules for 16 combinations of support and confidence, for threshold tuning."""
    return rules.sweep_thresholds(
        _load_baskets(spark, data_dir),
        permilles=(5, 10, 20, 50),
        percents=(20, 40, 50, 80),
    )


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the association rules to recommend genres that each track isn't already tagged with."""
    return rules.suggest_items(
        explode_tags(repartition_if_few_files(_read_genres(spark, data_dir))),
        _mine_rules(spark, data_dir),
    )
