"""Genre association job: mine frequent itemsets and association rules from genre tags."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from styledrift.operators.graph import node_degrees
from styledrift.operators.itemsets import (
    MIN_SUPPORT,
    frequent_itemsets,
    to_baskets,
    top_itemsets,
)
from styledrift.operators.rules import (
    MAX_EDGES,
    MIN_CONFIDENCE,
    association_rules,
    get_first_rules,
    filter_pair_rules,
    get_strongest_edges,
)
from styledrift.plans.reports import Reports, write_reports
from styledrift.sources.exports import ExportFormat, read_export


@dataclass(frozen=True)
class MiningConfig:
    """Mining thresholds and report sizes. ``edge_confidence`` can set a stricter threshold for the graph."""

    min_support: float = MIN_SUPPORT
    min_confidence: float = MIN_CONFIDENCE
    n_listed: int = 20
    n_edges: int = MAX_EDGES
    edge_confidence: float = 0.0


def mine_associations(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: ExportFormat = "csv",
    config: MiningConfig = MiningConfig(),
    column: str = "genres",
) -> Reports:
    """Mine association rules from the tag lists of an export.

    Writes all frequent ``itemsets`` and all ``rules``, the ``top_itemsets``, the ``first_rules``, and the
    graph of the highest-confidence pair rules as ``edges`` and node ``degrees``.
    """
    baskets = to_baskets(read_export(spark, source, source_format), column)
    reports = write_reports(
        output, {"itemsets": frequent_itemsets(baskets, config.min_support)}
    )
    itemsets = reports["itemsets"]
    reports |= write_reports(
        output,
        {
            "rules": association_rules(itemsets, config.min_confidence),
            "top_itemsets": top_itemsets(itemsets, config.n_listed),
        },
    )
    rules = reports["rules"]
    edges = get_strongest_edges(
        filter_pair_rules(rules), config.edge_confidence, config.n_edges
    )
    reports |= write_reports(
        output, {"first_rules": get_first_rules(rules, config.n_listed), "edges": edges}
    )
    return reports | write_reports(output, {"degrees": node_degrees(reports["edges"])})
