"""Byte-pair encoding with the ``tokenizers`` library, cached so that each distinct word is encoded only once."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from styledrift.llm.arrays import (
    NOT_SPACE,
    Chunks,
    to_list_array,
    lengths_to_offsets,
    get_text_buffers,
)

# Approximate size limit of each encoder's token id cache. The first words seen are cached and never evicted.
MEMORY_BYTES = 48 * 2**20

_CHUNKS_PER_CALL = 500


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of byte pairs that the byte-level pre-tokenizer always splits.

    Each index corresponds to the byte pair ``divmod(index, 256)``.
    """
    printable = range(0x21, 0x7F)
    letters = [byte for byte in printable if chr(byte).isalpha()]
    is_safe_split = np.zeros((256, 256), dtype=bool)
    is_safe_split[np.ix_(printable, ~NOT_SPACE)] = True
    is_safe_split[
        np.ix_(letters, [byte for byte in printable if byte not in letters])
    ] = True
    return is_safe_split.ravel()


def _uses_only_byte_level_split(definition: dict) -> bool:
    """Check whether the byte-level split pattern is the only preprocessing the tokenizer applies before its model."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and all(token["special"] for token in definition["added_tokens"])
    )


class TextEncoder:
    """Caching encoder that produces the same ids as ``tokenizers`` does for whole texts, without special tokens.

    Special token strings that appear in the input are encoded as ordinary text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character, so token length equals byte count.
        self._n_bytes = np.zeros(self.n_ids, np.int32)
        self._n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._cuts = (
            _build_safe_split_table()
            if _uses_only_byte_level_split(json.loads(definition))
            else None
        )
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        if self._cuts is None:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array(
                [np.array(encoding.ids, np.int32) for encoding in encodings],
                pa.list_(pa.int32()),
            )
        data, offsets = get_text_buffers(texts)
        is_chunk_start = np.zeros(len(data), dtype=bool)
        is_chunk_start[1:] = self._cuts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        # Two-byte characters from U+00C0 onward are never whitespace, so a space after one also starts a pre-token.
        is_chunk_start[2:] |= (
            (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF) & (data[2:] == ord(" "))
        )
        chunks = Chunks.cut(data, offsets, is_chunk_start)
        return chunks.expand(self._recall_or_encode(chunks.distinct))

    def _recall_or_encode(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct chunks, calling the tokenizer only for cache misses."""
        chunk_indices = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_chunks(cache_misses)])
        if self._known.nbytes + self._known_ids.nbytes < MEMORY_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks in batches, then recover the chunk boundaries from each token's byte length."""
        strings = chunks.cast(pa.large_string())
        id_batches = [np.empty(0, np.int32)]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                strings.slice(start, _CHUNKS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._n_bytes[ids]), get_text_buffers(chunks)[1]
            ),
        )
