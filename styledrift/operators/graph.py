"""Node degrees and connected components for a ``(source, target)`` edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least

from styledrift.operators.joins import lookup_join
from styledrift.sources.workspace import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``(node, neighbour, outgoing)``."""
    return edges.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (node, neighbour, outgoing)"
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, in_degree, out_degree, degree)`` for every node in the edge list."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count_if(~col("outgoing")).alias("in_degree"),
            count_if("outgoing").alias("out_degree"),
            count("*").alias("degree"),
        )
    )


def _propagate_labels(links: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` by label propagation over symmetric ``(node, neighbour)`` edges.

    In each iteration, a node takes the minimum label of its neighbours and its parent (the node its label
    points to), and propagates any lower label to its previous parent. With this pointer jumping, a long
    path converges in far fewer iterations than it has edges.
    """
    initial_labels = links.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("label")
    )
    labels = initial_labels.withColumn("former", col("node"))
    while True:
        augmented_links = links.union(labels.select("node", "label"))
        neighbour_labels = augmented_links.join(
            labels.selectExpr("node AS neighbour", "label"), "neighbour"
        )
        candidates = neighbour_labels.selectExpr(
            "node", "label", "NULL AS former"
        ).union(labels.selectExpr("stack(2, node, label, label, former, label, NULL)"))
        labels = materialize(
            candidates.groupBy("node").agg(
                F.min("label").alias("label"), F.max("former").alias("former")
            )
        )
        if labels.filter(col("label") != col("former")).isEmpty():
            return labels.select("node", col("label").alias("component"))


def _links(edges: DataFrame) -> DataFrame:
    return materialize(_symmetrize_edges(edges).select("node", "neighbour").distinct())


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, labelling each weakly connected component with its smallest node ID."""
    return _propagate_labels(_links(edges))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``component_labels`` with each node's ``component_size`` and ``n_neighbours``."""
    links = _links(edges)
    labels = _propagate_labels(links)
    # Avoid a window: one component may contain most nodes, which would all be shuffled to a single task.
    component_sizes = labels.groupBy("component").agg(
        count("*").alias("component_size")
    )
    neighbour_counts = links.groupBy("node").agg(count("*").alias("n_neighbours"))
    return lookup_join(labels, component_sizes, ["component"]).join(
        neighbour_counts, "node"
    )
