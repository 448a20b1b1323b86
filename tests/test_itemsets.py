from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import col, sort_array, when

from styledrift.operators import graph, itemsets, joins, rules
from tests.helpers import assert_rows_equal


@pytest.fixture
def baskets(frame):
    return lambda tag_lists: itemsets.to_baskets(
        frame([(tags,) for tags in tag_lists], "tags array<string>"), "tags"
    )


def generate_transactions(n, seed):
    rng = np.random.default_rng(seed)
    return [
        [item for item in range(9) if rng.random() < 0.8 - item / 12] for _ in range(n)
    ]


def test_counts_empty_baskets_and_ignores_nulls_and_duplicate_items(baskets):
    itemsets_df = itemsets.frequent_itemsets(
        baskets([*map(list, ["abc", "cba", "abb", "a", "bd", ""]), None]), 0.3
    )
    counts = {"a": 4, "b": 4, "c": 2, "ab": 3, "ac": 2, "bc": 2, "abc": 2}
    assert_rows_equal(
        itemsets_df,
        [(list(items), freq, 6, freq / 6) for items, freq in counts.items()],
    )

    rules_df = rules.association_rules(itemsets_df, 0.4)
    assert rules_df.count() == 9
    assert_rows_equal(
        rules.get_first_rules(rules_df, 3),
        [
            (1, ["a"], "b", 3, 0.5, 0.75, 1.125),
            (2, ["a"], "c", 2, 1 / 3, 0.5, 1.5),
            (3, ["a", "b"], "c", 2, 1 / 3, 2 / 3, 2.0),
        ],
    )
    edges = rules.get_strongest_edges(rules.filter_pair_rules(rules_df), 0.5)
    assert_rows_equal(graph.node_degrees(edges), [(node, 2, 2, 4) for node in "abc"])


def test_thresholds_are_inclusive(baskets):
    itemsets_df = itemsets.frequent_itemsets(
        baskets([["a", "b"]] * 14 + [["a"]] * 21 + [["c"]] * 13 + [[]] * 152), 0.07
    )
    assert_rows_equal(
        rules.association_rules(itemsets_df, 0.4).select("antecedent", "consequent"),
        [(["a"], "b"), (["b"], "a")],
    )
    assert itemsets_df.count() == 3


def test_itemsets_and_rules_match_fp_growth(frame):
    df = frame(
        [(items,) for items in generate_transactions(400, seed=1)], "items array<int>"
    )
    model = FPGrowth(minSupport=0.031, minConfidence=0.6).fit(df)
    itemsets_df = itemsets.frequent_itemsets(itemsets.to_baskets(df, "items"), 0.031)
    assert_rows_equal(
        itemsets_df.select("items", "freq"),
        model.freqItemsets.select(sort_array("items"), "freq").collect(),
    )
    expected = model.associationRules.selectExpr(
        "sort_array(antecedent)", "consequent[0]", "support", "confidence", "lift"
    )
    assert_rows_equal(
        rules.association_rules(itemsets_df, 0.6).drop("freq"), expected.collect()
    )


@pytest.mark.parametrize(
    ("max_size", "subsets_per_row", "broadcast_rows"),
    [(None, 0, 1000), (None, 6, 0), (3, 0, 1000), (1, 128, 1000)],
)
def test_levelwise_mining_matches_brute_force_enumeration(
    frame, monkeypatch, max_size, subsets_per_row, broadcast_rows
):
    monkeypatch.setattr(itemsets, "MEAN_SUBSETS_PER_ROW", subsets_per_row)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    groups = {
        "large": generate_transactions(300, seed=2),
        "thin": generate_transactions(25, seed=3),
    }
    df = frame(
        [
            (name, items)
            for name, transactions in groups.items()
            for items in transactions
        ],
        "grp string, items array<int>",
    )
    itemsets_df = itemsets.frequent_itemsets(
        itemsets.to_baskets(df, "items", ["grp"]), 0.1, ["grp"], max_size
    )
    counts = Counter(
        (name, subset)
        for name, transactions in groups.items()
        for items in transactions
        for size in range(max_size or len(items))
        for subset in combinations(items, size + 1)
    )
    expected = [
        (name, list(subset), n)
        for (name, subset), n in counts.items()
        if 10 * n >= len(groups[name])
    ]
    assert_rows_equal(itemsets_df.select("grp", "items", "freq"), expected)


def test_large_basket_does_not_enumerate_all_subsets(baskets):
    tags = [f"{i:02}" for i in range(70)]
    itemsets_df = itemsets.frequent_itemsets(
        baskets([tags, *map(list, pairwise(tags))]), 0.02
    )
    assert Counter(len(row["items"]) for row in itemsets_df.collect()) == {1: 70, 2: 69}


def test_approximate_itemsets_stay_within_error_bound_with_malformed_rows(spark):
    bucket = col("id") % 10_000
    raw_tags = (
        when(bucket % 10 > 0, "junk")
        .when(bucket < 600, "['a', 'b']")
        .when(bucket < 1000, "['c']")
    )
    df = spark.range(12_000_000).withColumn("tags", raw_tags.otherwise("[]"))
    rows = itemsets.approximate_itemsets(
        itemsets.to_baskets(df, "tags"), min_support=0.05
    ).collect()
    assert sorted(row["items"] for row in rows) == [["a"], ["a", "b"], ["b"]]
    assert all(
        row.support == pytest.approx(0.06, rel=0.16)
        and 34_000 < row.n_baskets < 600_000
        for row in rows
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_pair_counts_match_with_and_without_broadcast(
    frame, baskets, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    counts = itemsets.count_pairs(
        baskets(map(list, ["abx", "ba", "ab", "ab", "by", "z"])),
        frame("ab", "item string"),
    )
    assert_rows_equal(counts, [(["a"], 4), (["b"], 5), (["a", "b"], 4)])


def test_connected_components_handle_long_chains_and_ignore_edge_direction(frame):
    chain = np.random.default_rng(0).permutation(120).tolist()
    edges = [*pairwise(chain), (200, 201), (201, 200), (202, 201)]
    expected = [
        (node, 0, 120, 1 if node in (chain[0], chain[-1]) else 2) for node in chain
    ]
    expected += [(200, 200, 3, 1), (201, 200, 3, 2), (202, 200, 3, 1)]
    assert_rows_equal(
        graph.connected_components(frame(edges, "source int, target int")), expected
    )


def test_rejects_out_of_range_min_support(baskets):
    with pytest.raises(ValueError, match="min_support"):
        itemsets.frequent_itemsets(baskets([["a"]]), 0)
