"""Filter out documents whose statistics are outliers in their peer group, using only DataFrame functions.

Short and highly repetitive texts are rejected up front. Every other document is mapped to a feature vector of four
transformed statistics, and is rejected if its Mahalanobis distance from the robust estimate for its language and
source is too large. Each source is therefore evaluated against its own distribution, and its low-quality documents
do not widen the accepted range.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    regexp_count,
    size,
    split,
    sqrt,
    to_json,
    xxhash64,
)

from styledrift.llm.covariance import (
    FeatureSpace,
    chi_squared_quantile,
    fit_robust_covariance,
)
from styledrift.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    key_columns,
    hint_shuffle_hash,
    text_or_empty,
    split_words,
    wrap_documents,
)
from styledrift.llm.scratch import materialize_result, scratch_tables
from styledrift.operators.evaluation import with_columns_evaluated_once
from styledrift.operators.joins import broadcast_if_small

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Variance-stabilizing transforms. Each divisor is the size of a negligible difference in that feature.
_FEATURES = (
    "ln(word_chars / n_words) / 0.08",
    "sqrt(n_symbols / n_words) / 0.08",
    "asin(sqrt(n_dup_lines / n_lines)) / 0.25",
    "asin(sqrt(n_repeat_words / n_words)) / 0.25",
)
_PEER_LEVELS = ("source_group", "language_group", "corpus_group")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Fraction of each group used to fit its robust estimate.
    support: float = 0.6
    # Fraction of a normally distributed population that falls within the distance threshold.
    coverage: float = 0.9999
    # Minimum group size. Smaller (language, source) groups fall back to the language, then to the whole corpus.
    min_peers: int = 30

    def __post_init__(self):
        if (
            self.min_words < 1
            or not 0.5 <= self.support <= 1
            or not 0 < self.coverage < 1
        ):
            raise ValueError(
                f"{self} needs min_words >= 1, support in [0.5, 1] and coverage in (0, 1)"
            )


def _duplicate_elements_sql(sorted_array: str, key_template: str) -> str:
    """Build SQL that filters a sorted array to the elements with the same key as an adjacent element.

    ``key_template`` is a format string that produces the key expression for an element.
    """
    current_key, prev_key, next_key = (
        key_template.format(item)
        for item in (
            "item",
            f"get({sorted_array}, i - 1)",
            f"get({sorted_array}, i + 1)",
        )
    )
    return f"filter({sorted_array}, (item, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"


def compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``STATISTICS`` columns and ``n_lines``, computed per row in O(n log n) time.

    Repeated word trigrams are found in two passes. The first is a fast sort of all trigrams as 32-bit hashes packed
    with their positions. The second sorts only the trigrams with duplicate hashes, by their actual words.
    """
    packed_hash_sql = (
        "shiftleft(bigint(hash(words[at], words[at + 1], words[at + 2])), 32) + at"
    )
    trigram_sql = "struct(array_join(slice(words, at + 1, 3), ' ') AS window, at)"
    candidate_positions_sql = f"transform({_duplicate_elements_sql('hashed', 'shiftright({}, 32)')}, item -> int(item & 2147483647))"
    intermediate_columns = {
        "words": split_words(),
        "lines": F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
        "hashed": expr(
            f"sort_array(transform(IF(size(words) > 2, sequence(0, size(words) - 3), array()), at -> {packed_hash_sql}))"
        ),
        "windows": expr(
            f"sort_array(transform({candidate_positions_sql}, at -> {trigram_sql}))"
        ),
    }
    passthrough_columns = [name for name in texts.columns if name != "text"]
    for name, column in intermediate_columns.items():
        texts = with_columns_evaluated_once(texts, {name: column})
    repeated_positions_sql = f"transform({_duplicate_elements_sql('windows', '{}.window')}, item -> array(item.at, item.at + 1, item.at + 2))"
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text_or_empty(), lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(
            f"size(array_distinct(flatten({repeated_positions_sql})))"
        ),
        "n_lines": size("lines"),
    }
    return texts.select(
        *passthrough_columns,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _peer_group_columns() -> list[Column]:
    """Return a hashed group id column for each of the ``_PEER_LEVELS``. A null language or source is its own group."""
    language = col("lang").cast("string")
    source = col("source").cast("string")
    group_keys = (
        array(language, source),
        array(language),
        array().cast("array<string>"),
    )
    return [
        xxhash64(to_json(group_key)).alias(level)
        for level, group_key in zip(_PEER_LEVELS, group_keys)
    ]


def _evaluate_quality_with_keys(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the output of ``evaluate_quality`` plus the ``DOC_KEY`` and ``source_group`` columns."""
    feature_space = FeatureSpace(len(_FEATURES))
    features = [
        f"IF(base_failed, NULL, {feature}) AS x{i}"
        for i, feature in enumerate(_FEATURES)
    ]
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    with scratch_tables(docs.sparkSession, "quality") as store:
        texts = docs.select(
            *key_columns(), *_peer_group_columns(), col("doc_id").cast("bigint"), "text"
        )
        doc_stats = (
            store(compute_text_statistics(texts))
            .withColumn("base_failed", base_failed)
            .selectExpr("*", *features)
        )
        points = doc_stats.filter("NOT base_failed").withColumn(
            "group", explode(array(*_PEER_LEVELS))
        )
        estimates = fit_robust_covariance(points, feature_space, rules.support, store)

        group_sizes = points.groupBy("group").count()
        large_groups = broadcast_if_small(
            group_sizes.filter(col("count") >= rules.min_peers).select("group")
        )
        for level in _PEER_LEVELS[:-1]:
            doc_stats = doc_stats.join(
                large_groups.toDF(f"large_{level}"),
                col(level) == col(f"large_{level}"),
                "left",
            )
        peer_group = coalesce(
            *(f"large_{level}" for level in _PEER_LEVELS[:-1]), _PEER_LEVELS[-1]
        )
        scored = feature_space.with_distance(
            doc_stats.withColumn("group", peer_group).join(estimates, "group", "left")
        )
        is_inlier = col("distance2") <= chi_squared_quantile(
            rules.coverage, feature_space.width
        )
        result_columns = [
            (~col("base_failed") & is_inlier).alias("kept"),
            sqrt("distance2").alias("distance"),
        ]
        return materialize_result(
            scored.select(
                *DOC_KEY,
                "source_group",
                "doc_id",
                *STATISTICS,
                "base_failed",
                *result_columns,
            ),
            "quality",
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS`` columns, ``base_failed``, ``kept`` and ``distance`` for every row.

    - ``word_chars``: number of code points in words. ``n_symbols``: number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once in the text.

    A null or empty text has no words and fails the base checks; ``distance`` is null for all ``base_failed`` rows.
    Texts are not truncated. A null ``lang`` or ``source`` forms its own group. Duplicate rows each count towards
    their peer group, and a group of identical documents has no outliers.
    """
    return _evaluate_quality_with_keys(docs, rules).drop(*DOC_KEY, "source_group")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``evaluate_quality`` rejects, preserving all columns."""
    join_keys = [*DOC_KEY, "source_group"]
    rejected_keys = (
        _evaluate_quality_with_keys(docs, rules).filter("NOT kept").select(*join_keys)
    )
    return (
        wrap_documents(docs, _peer_group_columns()[0])
        .join(hint_shuffle_hash(rejected_keys), join_keys, "anti")
        .select("document.*")
    )
