"""Order MinHash sketches (Marçais et al., 2019) and exact verification of candidate pairs.

A text is represented as a sequence of word shingles, each labelled with its occurrence index. Each sketch value
combines the few shingles with the smallest hashes, in text order. Like edit distance, and unlike plain MinHash,
this distinguishes texts that repeat or reorder the same content.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from styledrift.functions.hashing import splitmix64
from styledrift.llm.alignment import banded_edit_distance
from styledrift.llm.arrays import Words, mark_run_starts, hash_windows

N_SKETCHES = 48
MIN_HASHES_PER_SKETCH = 3
# Allowed false negative rate in candidate generation for a pair exactly at the threshold.
MISS_RATE = 1e-6

_SEEDS = splitmix64(np.arange(1, N_SKETCHES + 1, dtype=np.uint64))
_MULTIPLIERS = (_SEEDS >> 32 | 1).astype(np.uint32)[:, None]
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityRule:
    """Defines two texts as near duplicates if both of these metrics are at least ``threshold``:

    - the Jaccard similarity of their occurrence-labelled shingles of ``width`` words;
    - their edit similarity, ``1 - word-level edit distance / word count of the longer text``.

    Case and ASCII punctuation are ignored. A text with fewer than ``width`` words is a single shingle.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0.65 <= self.threshold <= 1:
            raise ValueError(
                f"{self} needs a positive width and a threshold from 0.65 to 1"
            )

    def allowance(self, size: int) -> int:
        """Return the maximum number of missing shingles or word edits, out of ``size``, for a near duplicate."""
        return int((1 - self.threshold) * size + 1e-9)

    @property
    def min_matches(self) -> int:
        """The minimum number of sketch values that near duplicates share, with failure probability ``MISS_RATE``."""
        match_prob = self.threshold**MIN_HASHES_PER_SKETCH
        cumulative_prob = 0.0
        for n_matches in range(N_SKETCHES):
            cumulative_prob += (
                math.comb(N_SKETCHES, n_matches)
                * match_prob**n_matches
                * (1 - match_prob) ** (N_SKETCHES - n_matches)
            )
            if cumulative_prob > MISS_RATE:
                return max(n_matches, 1)
        return N_SKETCHES


def _label_occurrences(shingles: np.ndarray) -> np.ndarray:
    if mark_run_starts(np.sort(shingles)).all():
        return shingles
    order = np.argsort(shingles, kind="stable")
    positions = np.arange(len(shingles), dtype=np.uint64)
    occurrences = np.empty_like(shingles)
    occurrences[order] = positions - np.maximum.accumulate(
        positions * mark_run_starts(shingles[order])
    )
    return np.where(occurrences > 0, splitmix64(shingles + occurrences), shingles)


def hash_labelled_shingles(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's occurrence-labelled shingle hashes in order. Hashes are unique within a text."""
    word_hashes = words.hashes()
    window_hashes = hash_windows(word_hashes, width)
    return [
        (
            _label_occurrences(window_hashes[start : end - width + 1])
            if end - start >= width
            else hash_windows(word_hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def _select_ordered_min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Return one row per hash function, containing the shingles with the smallest hashes in text order."""
    high_bits = (shingles >> 32).astype(np.uint32)
    positions = np.empty((N_SKETCHES, MIN_HASHES_PER_SKETCH), np.int64)
    batch_size = max(1, _MAX_MATRIX_CELLS // len(high_bits))
    for start in range(0, N_SKETCHES, batch_size):
        hashes = _MULTIPLIERS[start : start + batch_size] * high_bits
        rows = np.arange(len(hashes))
        for k in range(MIN_HASHES_PER_SKETCH):
            positions[start : start + batch_size, k] = min_indices = hashes.argmin(
                axis=1
            )
            hashes[rows, min_indices] = 2**32 - 1
    positions.sort(axis=1)
    return shingles[positions]


def compute_sketches(text_shingles: list[np.ndarray]) -> np.ndarray:
    """Compute ``N_SKETCHES`` sketch values per text. The values are meaningless for a text with no shingles."""
    min_hashes = np.zeros(
        (len(text_shingles), N_SKETCHES, MIN_HASHES_PER_SKETCH), np.uint64
    )
    for row, shingles in enumerate(text_shingles):
        if len(shingles):
            min_hashes[row] = _select_ordered_min_hashes(shingles)
    sketches = _SEEDS
    for k in range(MIN_HASHES_PER_SKETCH):
        sketches = splitmix64(sketches + min_hashes[:, :, k])
    return sketches


def _find_jaccard_matches(
    text_shingles: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the text pairs whose Jaccard similarity is at least ``threshold``.

    The number of texts must be bounded. Only shared shingles contribute to the cost of the pairwise comparison.
    """
    sizes = np.array([len(shingles) for shingles in text_shingles])
    all_shingles = np.concatenate(text_shingles)
    order = np.argsort(all_shingles)
    is_run_start = mark_run_starts(all_shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    batch_size = _MAX_MATRIX_CELLS // len(sizes)
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(columns // batch_size)), len(columns)]
    ):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] % batch_size + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] % batch_size] = 1
        intersections += incidence @ incidence.T
    return intersections >= threshold * (sizes[:, None] + sizes - intersections) - 1e-9


def find_spanning_edges(
    texts: pa.Array, labels: np.ndarray, similarity: SimilarityRule
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest of the near-duplicate graph, given the existing cluster ``labels``.

    Pairs that are already connected are skipped, so a group of n near duplicates takes about n alignments.
    """
    words = Words.normalised(texts)
    labels = labels.copy()
    edges = []
    jaccard_matches = np.triu(
        _find_jaccard_matches(
            hash_labelled_shingles(words, similarity.width), similarity.threshold
        ),
        1,
    )
    if not jaccard_matches.any():
        return edges
    sequences = np.split(words.symbols(), words.offsets[1:-1])
    for left, candidates in enumerate(jaccard_matches):
        for right in np.flatnonzero(candidates & (labels != labels[left])):
            a, b = sequences[left], sequences[right]
            max_edits = similarity.allowance(max(len(a), len(b)))
            if (
                labels[right] != labels[left]
                and banded_edit_distance(a, b, max_edits) is not None
            ):
                labels[labels == labels[right]] = labels[left]
                edges.append((left, right))
    return edges
