import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, median, spark_partition_id

from styledrift.operators import joins, quantiles, ranking, sampling
from styledrift.operators.tags import join_tags
from tests.helpers import assert_rows_equal, assert_sample_of, get_physical_plan


@pytest.fixture
def large_tables(with_settings, monkeypatch):
    """Force small test tables through the code paths used for large tables."""
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and one has a null key."""
    return spark.range(4000, numPartitions=8).selectExpr(
        "int(nullif(id % 2 * id, 1)) AS key", "id AS row"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_matches_plain_join_and_balances_partitions(
    spark, large_tables, skewed, how
):
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined = joins.skew_join(skewed, lookup_df.union(lookup_df), ["key"], how)
    assert_rows_equal(joined, skewed.join(lookup_df, "key", how).collect())
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 500
    )


@pytest.mark.parametrize("limit", [None, "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_join_broadcasts_only_within_size_limits(
    spark, large_tables, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(joins, limit, 10)
    joined = joins.lookup_join(
        spark.range(100), spark.range(11).withColumn("x", lit(1)), ["id"]
    )
    assert ("Broadcast" in get_physical_plan(joined)) == (limit is None)
    assert_rows_equal(joined, [(key, 1) for key in range(11)])


@pytest.mark.parametrize("limit", ["MAX_LISTED_KEYS", "MAX_BROADCAST_BYTES"])
@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_hot_keys_that_cannot_be_broadcast_are_salted(
    spark, large_tables, skewed, monkeypatch, limit, how
):
    monkeypatch.setattr(joins, limit, 0)
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined = joins.skew_join(skewed, lookup_df.union(lookup_df), ["key"], how)
    assert_rows_equal(joined, skewed.join(lookup_df, "key", how).collect())
    hot_key_counts = joined.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0).alias("n")
    )
    assert hot_key_counts.agg(F.max("n")).first()[0] <= 1000


@pytest.mark.parametrize(
    "content", ["text", "struct(array(array(text)))", "map(1, text)", "binary(text)"]
)
def test_fits_broadcast_estimates_wide_row_size_without_collecting(
    spark, large_tables, monkeypatch, content
):
    monkeypatch.setattr(type(spark.range(0)), "toArrow", None)
    wide_df = (
        spark.range(5000)
        .selectExpr("id", "repeat('x', 8000) AS text")
        .selectExpr("id", f"{content} AS content")
    )
    assert joins.fits_broadcast(wide_df.limit(4000)) and not joins.fits_broadcast(
        wide_df
    )


def test_join_metadata_matches_exact_key_without_fan_out(frame):
    outputs = frame([("a", 1), ("a", 1), ("A", 2), ("b", 3)], "id string, year int")
    rows = [("c", 0, "C"), ("A", 0, "upper"), ("a", 0, "lower"), ("a", 0, "lower")]
    metadata = frame(rows, "id string, year int, name string")
    assert_rows_equal(
        joins.join_metadata(outputs, metadata),
        [("a", 1, "lower"), ("a", 1, "lower"), ("A", 2, "upper")],
    )


def test_join_tags_deduplicates_tags_for_hot_key(spark, large_tables, skewed):
    genres = skewed.selectExpr(
        "key AS id", "to_json(array('common', string(row % 10))) AS genres"
    )
    expected = [
        (3, "common"),
        (3, "3"),
        *((0, tag) for tag in ("common", "0", "2", "4", "6", "8")),
    ]
    assert_rows_equal(
        join_tags(spark.range(4).selectExpr("int(id) AS id"), genres), expected
    )


def test_rankings_break_ties_by_last_sort_key(frame):
    rows = [("g", "c", 5), ("g", "b", 5), ("g", "b", 5), ("g", "a", 1), ("h", "z", 9)]
    df = frame(rows, "grp string, id string, x int")
    order = [desc("x"), "id"]
    assert_rows_equal(ranking.top_n(df, order, 2), [(1, "h", "z", 9), (2, "g", "b", 5)])
    assert_rows_equal(
        ranking.top_n_per_group(df, ["grp"], order, 2),
        [("g", 1, "b", 5), ("g", 2, "b", 5), ("h", 1, "z", 9)],
    )
    distinct_df = ranking.top_distinct_per_group(df, ["grp"], order, 2)
    assert_rows_equal(
        distinct_df, [("g", 1, "b", 5), ("g", 2, "c", 5), ("h", 1, "z", 9)]
    )
    assert_rows_equal(ranking.top_categories(df, "id", 2), [(1, "b", 2), (2, "a", 1)])


@pytest.mark.parametrize(
    "rank", [ranking.top_n_per_group, ranking.top_distinct_per_group]
)
def test_window_group_limit_is_applied_before_first_shuffle(skewed, rank):
    assert (
        "WindowGroupLimit"
        in get_physical_plan(rank(skewed, ["key"], ["row"], 3)).rpartition("Exchange")[
            2
        ]
    )


def test_keyed_sample_is_independent_of_partitioning(spark):
    def sample_ids(n_partitions, seed):
        sample_df = sampling.sample_fraction(
            spark.range(5000, numPartitions=n_partitions), 0.1, seed, ["id"]
        )
        return sorted(row.id for row in sample_df.collect())

    assert sample_ids(1, seed=42) == sample_ids(7, seed=42) != sample_ids(7, seed=43)
    assert_sample_of(sample_ids(1, seed=42), range(5000), 0.1)


def test_sample_approx_n(spark):
    assert_sample_of(
        [row.id for row in sampling.sample_approx_n(spark.range(5000), 500).collect()],
        range(5000),
        0.1,
    )
    assert sampling.sample_approx_n(spark.range(30), 500).count() == 30
    with pytest.raises(ValueError, match="fraction"):
        sampling.sample_fraction(spark.range(1), 1.5)


def test_medians_of_large_groups_are_exact(frame, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", 100)
    rng = np.random.default_rng(0)
    groups = {
        "even": rng.lognormal(size=30_000).tolist(),
        "odd": rng.normal(size=101).tolist(),
        "two values": [1.0, 9.0] * 300,
        "ties in the middle": [5.0] * 400 + rng.uniform(0, 10, 500).tolist(),
        "small": [3.0, 1.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    clipped_df = quantiles.clip_for_exact_median(
        frame(rows, "key string, x double").repartition(7), "key", "x", "narrow"
    )
    assert clipped_df.select("narrow").distinct().count() < 2500
    medians = clipped_df.groupBy("key").agg(F.max("x"), median("narrow"))
    assert_rows_equal(
        medians,
        [
            (key, max(values), statistics.median(values))
            for key, values in groups.items()
        ],
        1e-15,
    )
