"""Detect short benchmark items inside long documents using only DataFrame functions.

An item has leaked into a document if the document contains a given fraction of the item's distinct word shingles.
The Jaccard similarity of such a pair is near 0, so fixed-size signatures would rarely collide. This module uses
the asymmetric containment variant of MinHash instead, with sets partitioned by size:

1. Items are partitioned by size, in powers of two. Each partition has its own sketch length k, and an item's
   sketch is its k smallest shingle hashes.
2. A document's sketch scales with its length: it includes every hash up to the maximum sketch hash of any
   partition whose items the document is long enough to contain.
3. A pair is a candidate if the two sketches share enough hashes. The sketch length exceeds the number of shingles
   that a leaked item in that partition may be missing, so there are no false negatives.
4. A second scan verifies candidates against the actual shingles. Document text is never shuffled, regardless of
   the number of candidates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from styledrift.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    text_or_empty,
    wrap_documents,
)
from styledrift.llm.scratch import materialize_result
from styledrift.operators.evaluation import with_columns_evaluated_once
from styledrift.operators.joins import broadcast_if_small
from styledrift.sources.workspace import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A candidate must share at least this many min-hashes with its item, so common phrases don't generate pairs.
_EXTRA_MIN_HASHES = 3
_MAX_ITEMS_PER_MIN_HASH = 8
# Maximum number of rows (16 bytes each) in the broadcast bitmap of candidate ids.
BITMAP_ROWS = 2**20


@dataclass(frozen=True)
class ContainmentRule:
    """Defines a leak as a document containing at least a ``threshold`` fraction of an item's shingles.

    Shingles are ``width`` words long and ignore case and punctuation.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"{self} needs a positive width and a threshold in (0, 1]")

    def may_lack(self, size: Column) -> Column:
        """Return the maximum number of an item's ``size`` shingles that can be missing from a leak."""
        return size - ceil(size * self.threshold - 1e-9).cast("int")


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle, including duplicates, with its ``hash`` and the text's ``n_shingles``."""
    tokenized = with_columns_evaluated_once(
        texts, {"words": regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)}
    )
    with_counts = tokenized.withColumn(
        "n_shingles", F.size("words") - (width - 1)
    ).filter("n_shingles > 0")
    shingle_words = [col("words")[col("at") + offset] for offset in range(width)]
    exploded = with_counts.withColumn(
        "at", explode(sequence(lit(0), col("n_shingles") - 1))
    )
    return exploded.withColumns(
        {"hash": xxhash64(*shingle_words), "shingle": concat_ws(" ", *shingle_words)}
    )


def _build_item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Return ``(item, size, hash, shingle)`` per distinct shingle of each distinct text; ``item`` is the text hash."""
    texts = (
        benchmark.select(text_or_empty().alias("text"))
        .distinct()
        .withColumn("item", xxhash64("text"))
    )
    shingle_sets = (
        _explode_shingles(texts, width)
        .groupBy("item")
        .agg(collect_set(struct("hash", "shingle")).alias("set"))
    )
    return shingle_sets.select("item", F.size("set").alias("size"), inline("set"))


def _build_item_sketches(shingles: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return ``(item, size, partition, needed, hash)`` per min-hash; a candidate must match ``needed`` of them.

    Template shingles shared by many items sort last. Otherwise, a document that quotes the template would match
    all of those items.
    """
    frequent_hashes = (
        shingles.groupBy("hash").count().filter(col("count") > _MAX_ITEMS_PER_MIN_HASH)
    )
    with_counts = shingles.join(broadcast_if_small(frequent_hashes), "hash", "left")
    items = with_counts.groupBy("item", "size").agg(
        sort_array(collect_set(struct("count", "hash"))).alias("order")
    )
    partitioned = items.withColumn("partition", ceil(log2("size")))
    sketch_length = (
        rule.may_lack(F.pow(lit(2), "partition").cast("int")) + _EXTRA_MIN_HASHES
    )
    min_matches = least(sketch_length, "size") - rule.may_lack(col("size"))
    min_hashes = explode(F.slice("order.hash", lit(1), sketch_length))
    return partitioned.select(
        "item",
        "size",
        "partition",
        min_matches.alias("needed"),
        min_hashes.alias("hash"),
    )


def _max_sketch_hash(sketches: DataFrame, rule: ContainmentRule) -> Column:
    """Return a document's maximum sketch hash given its ``n_shingles``, or null if it is too short for any item."""
    min_doc_size = F.min("size") - rule.may_lack(F.min("size"))
    partition_stats = (
        sketches.groupBy("partition").agg(min_doc_size, F.max("hash")).collect()
    )
    upper_bounds = [
        when(col("n_shingles") >= min_size, lit(max_hash).cast("bigint"))
        for _, min_size, max_hash in partition_stats
    ]
    null_hash = lit(None).cast("bigint")
    return greatest(null_hash, null_hash, *upper_bounds)


def _find_candidate_pairs(
    documents: DataFrame, sketches: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return ``(rank, tie, item)`` candidate pairs, which include every leak and few false positives."""
    doc_sketches = _explode_shingles(documents, rule.width).filter(
        col("hash") <= _max_sketch_hash(sketches, rule)
    )
    matches = doc_sketches.select(*DOC_KEY, "hash").join(sketches, "hash")
    match_counts = matches.groupBy(*DOC_KEY, "item", "needed").agg(
        count_distinct("hash").alias("n_minima")
    )
    return match_counts.filter("n_minima >= needed").select(*DOC_KEY, "item")


def _prefilter_documents(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter to documents with a candidate pair using a broadcast bitmap. Hash collisions allow false positives."""
    bit_index_sql = f"pmod(xxhash64(rank), {64 * BITMAP_ROWS})"
    row_index = expr(f"{bit_index_sql} DIV 64")
    bit_mask = expr(f"shiftleft(1L, int({bit_index_sql} % 64))")
    bitmap = candidates.groupBy(row_index.alias("row")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return documents.join(
        broadcast(bitmap),
        (row_index == col("row")) & (bit_mask.bitwiseAND(col("bits")) != 0),
        "semi",
    )


def _find_leak_pairs(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return ``(rank, tie, item, containment)`` for each document and each distinct item text leaked into it."""
    documents = select_keyed_text(docs)
    item_shingles = broadcast_if_small(_build_item_shingles(benchmark, rule.width))
    candidates = materialize(
        _find_candidate_pairs(
            documents,
            broadcast_if_small(_build_item_sketches(item_shingles, rule)),
            rule,
        )
    )
    doc_shingles = _explode_shingles(
        _prefilter_documents(documents, candidates), rule.width
    ).select(*DOC_KEY, "shingle")
    matched_shingles = (
        doc_shingles.join(item_shingles.select("shingle"), "shingle", "semi")
        .select(*DOC_KEY, "shingle")
        .distinct()
    )
    shared_shingles = candidates.join(item_shingles, "item").join(
        matched_shingles, [*DOC_KEY, "shingle"], "semi"
    )
    overlap_counts = shared_shingles.groupBy(*DOC_KEY, "item", "size").count()
    leaks = overlap_counts.filter(
        col("size") - col("count") <= rule.may_lack(col("size"))
    )
    return materialize_result(
        leaks.select(
            *DOC_KEY, "item", (col("count") / col("size")).alias("containment")
        ),
        "leaks",
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, containment)`` per row, given an ``(item_id, text)`` benchmark.

    ``item_ids`` lists the distinct leaked items in ascending order. ``containment`` is their maximum containment
    score, or 0 if there are none. The threshold is inclusive. Null texts and texts shorter than one shingle never
    match, on either side. An item with a null id marks a document as contaminated but is omitted from
    ``item_ids``. Texts are not truncated.
    """
    item_id_lookup = benchmark.select(
        xxhash64(text_or_empty()).alias("item"), "item_id"
    ).distinct()
    leaks_by_doc = (
        _find_leak_pairs(docs, benchmark, rule)
        .join(item_id_lookup, "item")
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        select_keyed_text(docs)
        .join(leaks_by_doc, list(DOC_KEY), "left")
        .select(
            "doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("containment", lit(0.0)).alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` flags as contaminated, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _find_leak_pairs(docs, benchmark, rule).select(*DOC_KEY).distinct()
    )
    return (
        wrap_documents(docs)
        .join(contaminated_keys, list(DOC_KEY), "anti")
        .select("document.*")
    )
