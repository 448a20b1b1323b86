"""Load a SentencePiece vocabulary and prepare it for unigram segmentation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from styledrift.llm.arrays import Chunks, get_text_buffers
from styledrift.llm.double_array import DoubleArrayTrie

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

_SCORE_UNIT = 2.0**-24
_CONTINUATION_BYTES = range(0x80, 0xC0)
_NORMALISATION_PROBE = " A  \N{LATIN SMALL LIGATURE FI}\t\N{FULLWIDTH DIGIT ONE} "


def to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert piece scores to log probabilities, quantized so sums are exact and ties don't depend on summation order.

    The unigram trainer already stores log probabilities. The BPE trainer stores negated integer ranks, which are
    converted to probabilities using Zipf's law.
    """
    if (scores == scores.round()).all():
        weights = 1 / (1 - scores)
        scores = np.log(weights / weights.sum())
    return (scores / _SCORE_UNIT).round() * _SCORE_UNIT


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of UTF-8 encoded pieces and their log scores, with the whitespace marker replaced by a space.

    Every byte has a fallback piece. The first byte of a character gets the full penalty, so byte fallback is used
    only for out-of-vocabulary characters. A literal marker character in the text is out of vocabulary, which
    distinguishes it from a space and makes decoding lossless.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    # Decoded bytes for each piece id.
    surfaces: pa.Array
    unknown_id: int
    # Whether any piece contains the byte pair ``divmod(index, 256)``.
    adjacent: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file. It must have byte fallback and add a leading marker, with no other normalisation."""
        processor = SentencePieceProcessor(model_file=path)
        if processor.normalize(
            _NORMALISATION_PROBE
        ) != f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARKER):
            raise ValueError(f"{path} normalises its input, which is not supported")
        surfaces, pieces, fallbacks = [], {}, {}
        for piece_id in range(len(processor)):
            piece_text = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece_text[1:-1], 16)]))
                fallbacks[surfaces[-1]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece_text.replace(SPACE_MARKER, " ").encode())
                pieces[surfaces[-1]] = piece_id
        if len(fallbacks) < 256:
            raise ValueError(f"{path} has no byte fallback")

        scores = np.zeros(len(processor))
        normal_ids = list(pieces.values())
        scores[normal_ids] = to_log_probabilities(
            np.array(processor.get_score(normal_ids))
        )
        fallback_score = scores.min() - FALLBACK_PENALTY
        for (byte,), piece_id in fallbacks.items():
            scores[piece_id] = 0.0 if byte in _CONTINUATION_BYTES else fallback_score
        adjacent = np.zeros((256, 256), dtype=bool)
        adjacent[:, _CONTINUATION_BYTES] = True
        for pair in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
            adjacent[pair] = True
        trie = DoubleArrayTrie.build(fallbacks | pieces)
        return cls(
            trie,
            scores,
            pa.array(surfaces, pa.large_binary()),
            processor.unk_id(),
            adjacent.ravel(),
        )

    def pre_tokens(self, texts: pa.Array) -> Chunks:
        """Prepend a space to each non-empty text and split it at every boundary that no piece can span.

        A text's optimal segmentation is then the concatenation of its pre-tokens' optimal segmentations.
        """
        data, offsets = get_text_buffers(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
        is_start = np.ones(len(data), dtype=bool)
        is_start[1:] = ~self.adjacent.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return Chunks.cut(
            data, offsets + np.append(0, np.cumsum(is_non_empty)), is_start
        )

    @property
    def lengths(self) -> np.ndarray:
        """The decoded length in bytes of each piece id."""
        return pc.binary_length(self.surfaces).to_numpy()
