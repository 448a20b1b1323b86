"""Count tokens under a unigram model without materializing them.

The distinct pre-tokens of each batch are inserted into a trie. A prefix's best score and the corresponding piece count
depend only on that prefix, so they are computed once per trie node. A pre-token's count is read from its terminal
node, and a document's count is the sum over its pre-tokens. No shuffle is required.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from styledrift.llm.arrays import (
    split_batches,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    get_text_buffers,
)
from styledrift.llm.documents import select_id_and_text
from styledrift.llm.double_array import ABSENT, ROOT
from styledrift.llm.pieces import PieceModel
from styledrift.llm.unigram import LONG_PRE_TOKEN_THRESHOLD, viterbi_encode


class TrieLevel(NamedTuple):
    """The trie nodes at one depth, ordered by parent, and the pre-tokens that terminate at that depth."""

    parents: np.ndarray
    labels: np.ndarray
    terminal_tokens: np.ndarray
    terminal_nodes: np.ndarray


def build_trie_levels(pre_tokens: pa.Array) -> Iterator[TrieLevel]:
    """Build a byte trie from non-empty pre-tokens, yielding one level at a time."""
    data, offsets = get_text_buffers(pre_tokens)
    token_idx = pc.sort_indices(pre_tokens).to_numpy().astype(np.int64)
    positions = offsets[token_idx]
    nodes = np.zeros(len(token_idx), np.int64)
    while len(token_idx):
        is_new_node = mark_run_starts(nodes << 8 | data[positions])
        parents = nodes[is_new_node]
        labels = data[positions[is_new_node]]
        positions = positions + 1
        nodes = np.cumsum(is_new_node) - 1
        is_terminal = positions == offsets[token_idx + 1]
        yield TrieLevel(parents, labels, token_idx[is_terminal], nodes[is_terminal])
        token_idx = token_idx[~is_terminal]
        positions = positions[~is_terminal]
        nodes = nodes[~is_terminal]


def count_pieces(model: PieceModel, pre_tokens: pa.Array) -> np.ndarray:
    """Count the pieces in each pre-token's best segmentation with a single Viterbi forward pass over the pre-token trie."""
    result = np.zeros(len(pre_tokens), np.int64)
    scores = np.zeros(1)
    counts = np.zeros(1, np.int64)
    # Active matches, latest start first: current node, piece trie state, and the score and count preceding the match.
    nodes = counts[:0]
    states = np.empty(0, np.int32)
    prefix_scores = scores[:0]
    prefix_counts = counts[:0]
    for level in build_trie_levels(pre_tokens):
        nodes = np.append(np.arange(len(scores)), nodes)
        states = np.append(np.full(len(scores), ROOT, np.int32), states)
        n_children = np.bincount(level.parents, minlength=len(scores))
        matches = np.repeat(np.arange(len(nodes)), n_children[nodes])
        children = concat_ranges(
            lengths_to_offsets(n_children)[nodes], n_children[nodes]
        )
        found, states = model.trie.step(states[matches], level.labels[children])
        nodes, matches = children[found], matches[found]
        prefix_scores = np.append(scores, prefix_scores)[matches]
        prefix_counts = np.append(counts, prefix_counts)[matches]

        complete_matches = np.flatnonzero(model.trie.value[states] != ABSENT)
        path_scores = (
            prefix_scores[complete_matches]
            + model.scores[model.trie.value[states[complete_matches]]]
        )
        scores = np.full(len(level.labels), -np.inf)
        counts = np.zeros(len(level.labels), np.int64)
        np.maximum.at(scores, nodes[complete_matches], path_scores)
        best_matches = complete_matches[path_scores == scores[nodes[complete_matches]]]
        # The last assignment to a node wins, which breaks ties in favor of the longest piece.
        counts[nodes[best_matches]] = prefix_counts[best_matches] + 1
        result[level.terminal_tokens] = counts[level.terminal_nodes]
    return result


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_bytes)`` for each row, with token counts matching ``unigram.encode_documents``.

    Null and empty texts have 0 tokens, and texts are never truncated. As in the encoder, score ties are broken in
    favor of the longest final piece.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_size=4 * 2**20):
            unique_pre_tokens, codes, offsets = model.pre_tokens(batch["text"])
            is_long = (
                pc.binary_length(unique_pre_tokens).to_numpy()
                > LONG_PRE_TOKEN_THRESHOLD
            )
            counts = np.zeros(len(unique_pre_tokens), np.int64)
            counts[~is_long] = count_pieces(model, unique_pre_tokens.filter(~is_long))
            counts[is_long] = [
                len(viterbi_encode(model, token))
                for token in unique_pre_tokens.filter(is_long).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": sum_segments(counts[codes], offsets),
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_batch_tokens, "doc_id bigint, n_tokens bigint, n_bytes bigint"
    )
