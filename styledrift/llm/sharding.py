"""Uniformly shuffle rows into exact-size shards using a hypergeometric communication matrix (Gustedt, 2003).

Under a uniform permutation, the row counts that each source partition sends to each target follow a multivariate
hypergeometric distribution. Sampling these counts, permuting each source, distributing its rows accordingly and
permuting each target therefore yields a uniform permutation without a global sort.

Sources are row-hash buckets rather than input splits, so a given seed produces the same shards regardless of input
partitioning or task retries. Targets are slices of shards, so no task processes an entire shard of a large corpus.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from styledrift.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from styledrift.llm.copies import salt_duplicate_rows


def draw_without_replacement(
    rng: np.random.Generator, category_counts: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample from a multivariate hypergeometric distribution, without NumPy's limit of one billion items.

    Each round selects every candidate with equal probability. If that does not exceed the number still needed, the
    selected items are accepted and sampling continues on the rest; otherwise it continues on the selected items only.
    All items are treated symmetrically, so the resulting subset is uniform.
    """
    accepted = np.zeros_like(category_counts)
    candidates = category_counts
    while n_draws:
        selected = rng.binomial(candidates, n_draws / candidates.sum())
        if selected.sum() <= n_draws:
            accepted = accepted + selected
            candidates = candidates - selected
            n_draws = n_draws - selected.sum()
        else:
            candidates = selected
    return accepted


def sample_allocation_row(
    source: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Return the number of rows that ``source`` sends to each target.

    Target capacity is recursively split between two halves of the sources, with a separate seed for each split.
    Any task can therefore sample one row of the matrix without materializing the full matrix.
    """
    low = 0
    high = len(source_sizes)
    capacity = target_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        left_capacity = draw_without_replacement(
            rng, capacity, source_sizes[low:middle].sum()
        )
        low, high, capacity = (
            (low, middle, left_capacity)
            if source < middle
            else (middle, high, capacity - left_capacity)
        )
    return capacity


def assign_target_shards(
    source: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Return the target of each row in ``source`` by expanding its allocation counts and permuting them uniformly."""
    targets = offsets_to_segment_ids(
        lengths_to_offsets(
            sample_allocation_row(source, source_sizes, target_sizes, seed)
        )
    )
    return np.random.default_rng([seed % 2**64, source, source]).permutation(targets)


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a uniformly random position and return ``(shard, slot, document)``, with the full row as a struct.

    Shards are zero-based and their row counts differ by at most one; with fewer rows than shards, the trailing shards
    are empty. Slots are zero-based and contiguous. Nulls and long texts get no special handling, duplicate rows are
    assigned independently, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")

    # This source count balances the number of rows each task permutes against the length of its matrix row.
    n_sources = math.isqrt(docs.count()) // 2 + 1
    document = col("document")
    content_hash = xxhash64(
        "document.text", document.dropFields("text").cast("string"), "part"
    )
    rows = salt_duplicate_rows(
        docs.select(struct("*").alias("document")), "document.doc_id"
    )
    rows = rows.withColumn("content", content_hash).withColumn(
        "source", pmod("content", lit(n_sources))
    )
    source_sizes = np.zeros(n_sources, np.int64)
    for source, size in rows.groupBy("source").count().collect():
        source_sizes[source] = size

    slices_per_shard = math.ceil(n_sources / n_shards)
    slice_sizes = np.array(
        [
            _split_evenly(size, slices_per_shard)
            for size in _split_evenly(source_sizes.sum(), n_shards)
        ]
    )
    target_sizes = slice_sizes.ravel()
    first_slots = (slice_sizes.cumsum(axis=1) - slice_sizes).ravel()

    @arrow_udf("shard int, first_slot bigint")
    def assign_targets(sources: pa.Array, positions: pa.Array) -> pa.Array:
        sources = sources.to_numpy()
        positions = positions.to_numpy()
        targets = np.empty(len(sources), np.int32)
        for source in np.unique(sources):
            in_source = sources == source
            targets[in_source] = assign_target_shards(
                source, source_sizes, target_sizes, seed
            )[positions[in_source]]
        return pa.StructArray.from_arrays(
            [targets // slices_per_shard, first_slots[targets]], ["shard", "first_slot"]
        )

    # Only fully identical rows may tie in this ordering; otherwise a retried task could assign them differently.
    numbered = rows.withColumn(
        "position",
        row_number().over(Window.partitionBy("source").orderBy("content")) - 1,
    )
    sort_key = xxhash64(lit(str(seed)), "source", "position").alias("draw")
    assigned = numbered.select(
        assign_targets("source", "position").alias("target"), sort_key, document
    )
    offset_in_slice = (
        row_number().over(Window.partitionBy("shard", "first_slot").orderBy("draw")) - 1
    )
    slot = (col("first_slot") + offset_in_slice).alias("slot")
    return assigned.select("target.*", "draw", document).select("shard", slot, document)


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write ``shuffle_into_shards`` output to a new path as Parquet, partitioned by shard with each file sorted by slot."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
