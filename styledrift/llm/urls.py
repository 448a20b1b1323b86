"""Allow or block web pages by URL, using a short list of rules with gradient-boosted trees as the fallback.

The model uses only lexical URL features and the frequency and block rate of the host's suffixes. It is trained on
labelled URLs, such as those matched by the rules, and so generalises the rules to unlisted hosts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from styledrift.llm.boosting import BoostedTrees, fit_boosted_trees
from styledrift.operators.evaluation import with_columns_evaluated_once
from styledrift.operators.joins import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 100_000

# Host suffix lengths in DNS labels: the top-level domain and the last two labels.
_SUFFIX_LABELS = (1, 2)
# Additive smoothing for suffix block rates: this pseudo-count is split evenly between allowed and blocked.
_RATE_SMOOTHING = 20


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, e.g. ``example.org/news/``."""
        return self.host + self.path


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (ASCII-lowercased) and ``path`` columns. Both are empty if it has no ``://``."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return with_columns_evaluated_once(
        urls, {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, breaking ties by rule order."""
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``(url, blocked)`` for the pages that match a rule."""
    blocked = _match_longest_rule(rules)["verdict"] == BLOCK
    return (
        with_host_and_path(pages.select("url"))
        .select("url", blocked.alias("blocked"))
        .dropna()
    )


def _with_lexical_features(parsed: DataFrame) -> DataFrame:
    """Add a ``features`` array column of lexical URL features."""
    url = coalesce("url", lit(""))
    length, query = greatest(F.length(url), lit(1)), regexp_extract(
        url, r"^[^?#]*\?([^#]*)", 1
    )

    def count_matches(text: Column | str, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    char_runs = regexp_extract_all(
        array_join(sort_array(split(url, "")), ""), lit(r"(?s)(.)\1*+"), 0
    )
    char_frequencies = transform(char_runs, lambda run: F.length(run) / length)
    features = {
        "length": length,
        "host length": F.length("host"),
        "path length": F.length("path"),
        "host depth": count_matches("host", r"\."),
        "path depth": count_matches("path", "[^/]+"),
        "digit ratio": count_matches(url, "[0-9]") / length,
        "host digits": count_matches("host", "[0-9]"),
        "host hyphens": count_matches("host", "-"),
        "escapes": count_matches(url, "%"),
        "entropy": aggregate(
            char_frequencies, lit(0.0), lambda acc, p: acc - p * log2(p)
        ),
        "parameters": count_matches(query, "[^&]+"),
        "query length": F.length(query),
        "extension length": F.length(regexp_extract("path", r"\.([^./]*)$", 1)),
    }
    return parsed.withColumn(
        "features", array(*(feature.cast("double") for feature in features.values()))
    )


def _host_suffix_hash(n_labels: int) -> Column:
    return xxhash64(substring_index("host", ".", -n_labels))


def _compute_suffix_statistics(
    pages: DataFrame, labelled: DataFrame, n_labels: int
) -> DataFrame:
    """Aggregate all pages and labelled URLs into ``(suffix, n_pages, n_labelled, n_blocked)``."""
    suffixes = pages.select(
        _host_suffix_hash(n_labels).alias("suffix"),
        lit(None).cast("boolean").alias("blocked"),
    )
    totals = (
        suffixes.union(labelled.select(_host_suffix_hash(n_labels), "blocked"))
        .groupBy("suffix")
        .agg(
            count_if(isnull("blocked")).alias("n_pages"),
            count("blocked").alias("n_labelled"),
            count_if("blocked").alias("n_blocked"),
        )
    )
    return broadcast_if_small(totals)


def _with_features(parsed: DataFrame, suffix_tables: Sequence[DataFrame]) -> DataFrame:
    """Add lexical and suffix ``features``. If a suffix table is too large to broadcast, Spark splits skewed keys."""
    featurised = _with_lexical_features(parsed)
    n_pages, n_labelled, n_blocked = map(
        zeroifnull, ("n_pages", "n_labelled", "n_blocked")
    )
    # Round the rate to limit target leakage: an exact rate would reveal the label of a rare suffix.
    block_rate = F.round(
        (n_blocked + _RATE_SMOOTHING / 2) / (n_labelled + _RATE_SMOOTHING), 1
    )
    for n_labels, table in zip(_SUFFIX_LABELS, suffix_tables):
        joined = featurised.withColumn("suffix", _host_suffix_hash(n_labels)).join(
            table, "suffix", "left"
        )
        extended_features = concat("features", array(log1p(n_pages), block_rate))
        featurised = joined.withColumn("features", extended_features).drop(
            *table.columns
        )
    return featurised


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return (
        features.flatten().to_numpy().reshape(len(features), -1 if len(features) else 0)
    )


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted trees and the host suffix statistics they were trained on."""

    trees: BoostedTrees
    suffix_tables: tuple[DataFrame, ...]

    @classmethod
    def fit(
        cls, pages: DataFrame, labelled: DataFrame, max_urls: int = MAX_TRAINING_URLS
    ) -> "UrlClassifier":
        """Train on ``(url, blocked)`` rows, ignoring rows with nulls.

        Suffix statistics are computed over all pages and labels. The trees are trained on at most ``max_urls``
        distinct labelled URLs, sampled by hash.
        """
        examples = with_host_and_path(
            labelled.select("url", "blocked").dropna().distinct()
        )
        parsed = with_host_and_path(pages.select("url"))
        tables = tuple(
            _compute_suffix_statistics(parsed, examples, n_labels)
            for n_labels in _SUFFIX_LABELS
        )
        sampled = _with_features(
            examples.orderBy(xxhash64("url"), "blocked").limit(max_urls), tables
        )
        training_data = sampled.select(
            "features", "blocked", xxhash64("url", "blocked").alias("order")
        ).toArrow()
        features, blocked, _ = training_data.sort_by("order").columns
        return cls(
            fit_boosted_trees(
                _to_feature_matrix(features.combine_chunks()), blocked.to_numpy()
            ),
            tables,
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, block_score)`` for every ``(page_id, url)`` row.

    The longest matching rule sets the verdict. If none matches, ``rule`` is null and the page is blocked if its score
    exceeds ``threshold``; a classifier trained without labels blocks nothing. Null, empty and very long URLs are
    scored normally. Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    trees = classifier.trees

    @arrow_udf("double")
    def block_score(features: pa.Array) -> pa.Array:
        return pa.array(trees.probabilities(_to_feature_matrix(features)))

    featurised = _with_features(
        with_host_and_path(pages.select("page_id", "url")), classifier.suffix_tables
    )
    scored = featurised.withColumns(
        {"block_score": block_score("features"), "rule": _match_longest_rule(rules)}
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("rule.verdict", model_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict,
        "block_score",
    )
