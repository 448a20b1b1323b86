"""SentencePiece unigram encoding (Viterbi search) and decoding.

Each text is segmented into the pieces with the highest total log score, with ties broken by the longest last piece.
Tasks deduplicate the pre-tokens of each batch and run one vectorised search over them. No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from styledrift.llm.arrays import (
    split_batches,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_text_buffers,
)
from styledrift.llm.documents import select_id_and_text
from styledrift.llm.double_array import ABSENT, ROOT
from styledrift.llm.pieces import PieceModel

# Pre-tokens longer than this many bytes are too rare to benefit from vectorisation, so they are encoded individually.
LONG_PRE_TOKEN_THRESHOLD = 128


def viterbi_encode(model: PieceModel, pre_token: bytes) -> list[int]:
    """Return the highest-scoring sequence of piece ids for a single pre-token of any length."""
    base, check, value = map(memoryview, model.trie)
    scores = memoryview(model.scores)
    best_score = [0.0] + [-np.inf] * len(pre_token)
    last_piece = [ABSENT] * len(best_score)
    last_start = [0] * len(best_score)
    for start in range(len(pre_token)):
        state = ROOT
        for end in range(start + 1, len(best_score)):
            child = base[state] + pre_token[end - 1]
            if check[child] != state:
                break
            state, piece = child, value[child]
            if piece != ABSENT and best_score[start] + scores[piece] > best_score[end]:
                best_score[end], last_piece[end], last_start[end] = (
                    best_score[start] + scores[piece],
                    piece,
                    start,
                )
    pieces, end = [], len(pre_token)
    while end:
        pieces.append(last_piece[end])
        end = last_start[end]
    return pieces[::-1]


def _viterbi_forward(
    model: PieceModel, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Run the forward pass and return, for each pre-token byte, the last piece of the best path ending there."""
    best_score = np.full(len(data), -np.inf)
    last_piece = np.full(len(data), ABSENT, np.int32)
    has_next = np.ones(len(data), dtype=bool)
    has_next[offsets[1:] - 1] = False
    starts = offsets[:-1]
    start_scores = np.zeros(len(offsets) - 1)
    # Active trie matches, latest start first: next byte position, trie state and path score before the match.
    positions = starts[:0]
    states = np.empty(0, np.int32)
    prefix_scores = start_scores[:0]
    while len(starts):
        positions = np.append(starts, positions)
        prefix_scores = np.append(start_scores, prefix_scores)
        matched, states = model.trie.step(
            np.append(np.full(len(starts), ROOT, np.int32), states), data[positions]
        )
        positions = positions[matched]
        prefix_scores = prefix_scores[matched]

        complete = np.flatnonzero(model.trie.value[states] != ABSENT)
        ends = positions[complete]
        pieces = model.trie.value[states[complete]]
        path_scores = prefix_scores[complete] + model.scores[pieces]
        np.maximum.at(best_score, ends, path_scores)
        is_best = path_scores == best_score[ends]
        # With duplicate indices NumPy keeps the last assignment, so ties go to the longest piece.
        last_piece[ends[is_best]] = pieces[is_best]

        active = has_next[positions]
        starts = starts[has_next[starts]]
        positions = positions[active] + 1
        states = states[active]
        prefix_scores = prefix_scores[active]
        starts, start_scores = starts + 1, best_score[starts]
    return last_piece


def _viterbi_encode_batch(model: PieceModel, pre_tokens: pa.Array) -> pa.ListArray:
    """Encode a batch of short pre-tokens; the vectorised equivalent of ``viterbi_encode``."""
    data, offsets = get_text_buffers(pre_tokens)
    last_piece = _viterbi_forward(model, data, offsets)
    lengths = model.lengths
    on_path = np.zeros(len(data), dtype=bool)
    positions, starts = offsets[1:] - 1, offsets[:-1]
    while len(positions):
        on_path[positions] = True
        positions = positions - lengths[last_piece[positions]]
        positions, starts = positions[positions >= starts], starts[positions >= starts]
    return to_list_array(last_piece[on_path], lengths_to_offsets(on_path)[offsets])


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode each non-null text as a list of piece ids."""
    chunks = model.pre_tokens(texts)
    is_long = pc.binary_length(chunks.distinct).to_numpy() > LONG_PRE_TOKEN_THRESHOLD
    short = _viterbi_encode_batch(model, chunks.distinct.filter(~is_long))
    long = pa.array(
        [
            viterbi_encode(model, token)
            for token in chunks.distinct.filter(is_long).to_pylist()
        ],
        short.type,
    )
    indices = (
        np.where(is_long, len(short) + np.cumsum(is_long), np.cumsum(~is_long)) - 1
    )
    return chunks.expand(pa.concat_arrays([short, long]).take(indices))


def decode_ids(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    """Decode each list of piece ids to text."""
    flat_ids = ids.flatten().fill_null(model.unknown_id).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown_id
    )
    data, piece_offsets = get_text_buffers(model.surfaces.take(valid_ids))
    joined = to_binary_array(
        data,
        piece_offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
    )
    return pa.array(
        [
            text.removeprefix(b" ").decode(errors="replace")
            for text in joined.to_pylist()
        ],
        pa.string(),
    )


def encode_documents(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Return ``(doc_id, ids, n_tokens)`` for every row, without truncation. A null or empty text has no ids.

    With ``verify``, also decode each row and add a ``round_trip`` column indicating whether it matches the input.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_size=4 * 2**20):
            ids = encode_texts(model, batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
            }
            if verify:
                columns["round_trip"] = pc.equal(decode_ids(model, ids), batch["text"])
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode_documents(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode every ``(doc_id, ids)`` row to ``(doc_id, text)``.

    Whitespace markers become spaces and the leading space is stripped. Null lists and control ids decode to the empty
    string. Null or out-of-vocabulary ids decode to the unknown token, and invalid UTF-8 to the replacement character.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decode_ids(model, batch["ids"])}
            )

    return df.select(col("doc_id").cast("bigint"), "ids").mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )
