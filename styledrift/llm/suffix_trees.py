"""Build a word-level, depth-limited suffix tree of a corpus as independent subtrees.

Suffixes with a common prefix share a subtree, so a set of prefixes partitions the tree into parts that tasks can build
independently. As in the ERA algorithm (Mansour et al., 2011), a prefix is extended while too many suffixes start with
it, and the many rare prefixes are packed into groups that fit in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from styledrift.llm.arrays import Words, split_batches, dictionary_encode, hash_windows

# Maximum number of prefixes of each length sent to tasks. Above this limit, all prefixes of that length are extended.
MAX_LISTED_PREFIXES = 250_000
_PREFIXES_PER_GROUP = 4


def mark_repeated_suffixes(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Flag the suffixes whose first ``depth`` symbols match an earlier suffix. ``starts`` must be in corpus order.

    The tree is built top-down. The leaves under each internal node are partitioned into children by their next symbol,
    and children with a single leaf are pruned. Each internal node that reaches the full depth represents a repeated
    sequence, and all of its leaves except the first are flagged.
    """
    leaves = np.arange(len(starts))
    nodes = np.zeros(len(starts), np.int64)
    for level in range(depth):
        _, children = dictionary_encode(
            pa.array(nodes << 32 | symbols[starts[leaves] + level])
        )
        is_internal = np.bincount(children)[children] > 1
        leaves = leaves[is_internal]
        nodes = children[is_internal].astype(np.int64)
    is_repeat = np.zeros(len(starts), dtype=bool)
    is_repeat[np.delete(leaves, np.unique(nodes, return_index=True)[1])] = True
    return is_repeat


@dataclass(frozen=True)
class PrefixPartitioner:
    """Assigns each suffix to a group by its shortest prefix of 1, 2, 4, ... words that is not a hot key."""

    n_groups: int
    depth: int
    # Hashes of the hot (overly frequent) prefixes, one entry per prefix length; None means all prefixes of that length.
    crowded: tuple[np.ndarray | None, ...] = ()

    def prefixes(
        self, word_hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash and the indices of the suffixes extended to the current maximum length."""
        prefix_hashes = word_hashes[starts]
        extended_idx = np.arange(len(starts))
        for level, hot_prefixes in enumerate(self.crowded, 1):
            if hot_prefixes is not None:
                extended_idx = extended_idx[
                    np.isin(prefix_hashes[extended_idx], hot_prefixes)
                ]
            prefix_hashes[extended_idx] = hash_windows(
                word_hashes, min(2**level, self.depth)
            )[starts[extended_idx]]
        return prefix_hashes, extended_idx

    def groups(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the group id of each suffix."""
        return (self.prefixes(word_hashes, starts)[0] % self.n_groups).astype(np.int64)


def _count_longest_prefixes(
    texts: DataFrame, partitioner: PrefixPartitioner
) -> DataFrame:
    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.split(batch["text"])
            prefix_hashes, extended_idx = partitioner.prefixes(
                words.hashes(), words.window_starts(partitioner.depth)
            )
            unique_hashes, counts = np.unique(
                prefix_hashes[extended_idx], return_counts=True
            )
            yield pa.record_batch({"prefix": unique_hashes.view(np.int64), "n": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_prefixes, "prefix bigint, n bigint"
    )
    return partial_counts.groupBy("prefix").agg(F.sum("n").alias("n"))


def partition_by_prefix(
    texts: DataFrame, n_suffixes: int, depth: int, group_size: int
) -> PrefixPartitioner:
    """Build a partitioner that splits the ``n_suffixes`` suffixes of ``depth`` or more words into groups of about ``group_size``."""
    partitioner = PrefixPartitioner(max(1, math.ceil(n_suffixes / group_size)), depth)
    while partitioner.n_groups > 1 and 2 ** len(partitioner.crowded) < depth:
        hot_prefix_counts = _count_longest_prefixes(texts, partitioner).filter(
            col("n") > group_size / _PREFIXES_PER_GROUP
        )
        hot_prefixes = (
            hot_prefix_counts.select("prefix")
            .limit(MAX_LISTED_PREFIXES + 1)
            .toArrow()["prefix"]
            .to_numpy()
        )
        if not len(hot_prefixes):
            break
        prefixes_to_extend = (
            hot_prefixes.view(np.uint64)
            if len(hot_prefixes) <= MAX_LISTED_PREFIXES
            else None
        )
        partitioner = replace(
            partitioner, crowded=(*partitioner.crowded, prefixes_to_extend)
        )
    return partitioner
