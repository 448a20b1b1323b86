"""Vectorized operations on Arrow text batches, using flat NumPy arrays to avoid per-word Python loops."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from styledrift.functions.hashing import splitmix64

# Bytes of text processed per batch, which bounds task memory usage.
BATCH_BYTES = 2 * 2**20

NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    return np.concatenate(
        [np.ones(min(len(values), 1), dtype=bool), values[1:] != values[:-1]]
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices in which ``column`` exceeds ``max_size`` bytes or list elements by at most one row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy())
        n_slices = 1 + offsets[-1] // max_size
        starts = np.flatnonzero(
            mark_run_starts(offsets[:-1] * n_slices // (offsets[-1] + 1))
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract the given UTF-8 byte ranges as strings. Ranges may overlap."""
    substring_bytes = (
        pa.LargeListViewArray.from_arrays(starts, ends - starts, data)
        .flatten()
        .to_numpy()
    )
    return (
        to_binary_array(substring_bytes, lengths_to_offsets(ends - starts))
        .cast(pa.binary())
        .view(pa.string())
    )


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each value's index into that dictionary."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks: the ``distinct`` chunks, each chunk's code, and per-text chunk offsets."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, text_offsets: np.ndarray, is_chunk_start: np.ndarray
    ) -> "Chunks":
        """Split before every byte flagged in ``is_chunk_start`` and at text boundaries."""
        is_boundary = np.append(is_chunk_start, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            *dictionary_encode(to_binary_array(data, boundaries)),
            np.searchsorted(boundaries, text_offsets)
        )

    def expand(self, per_distinct: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct chunk, concatenate each text's chunk lists into one list per text."""
        per_chunk = per_distinct.take(self.codes)
        return to_list_array(
            per_chunk.values, per_chunk.offsets.to_numpy()[self.offsets]
        )


class Words(NamedTuple):
    """A batch of tokenized texts: each word's byte range in ``data``, and per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> "Words":
        """Split texts into maximal runs of word bytes, as defined by the 256-entry lookup table ``is_word_byte``."""
        data, text_offsets = get_text_buffers(texts)
        in_word = is_word_byte.take(data)
        word_after = np.append(in_word, False)
        word_before = np.append(False, in_word)
        is_boundary = word_after != word_before
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & word_after)
        return cls(
            data,
            starts,
            np.flatnonzero(is_boundary & word_before),
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and split them on non-alphanumeric ASCII characters."""
        return cls.split(pc.utf8_lower(texts), _IS_WORD_BYTE)

    def symbols(self) -> np.ndarray:
        """Return a dictionary code for each word. Within this batch, codes are equal if and only if the words are."""
        words_and_gaps = to_binary_array(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return dictionary_encode(
            words_and_gaps.take(np.arange(1, len(words_and_gaps), 2))
        )[1]

    def phrases(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Return the text spanned by each non-empty, half-open range of word indices."""
        return extract_substrings(
            self.data, self.starts[start_indices], self.ends[end_indices - 1]
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a 64-bit integer."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        strided_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is consistent across tasks."""
        lengths = self.ends - self.starts
        hashes = (
            self.packed(self.starts, lengths)
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_extra_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_extra_blocks)
            offset = 8 * concat_ranges(np.ones_like(long_words), n_extra_blocks)
            block_hashes = splitmix64(
                self.packed(self.starts[word_idx] + offset, lengths[word_idx] - offset)
                + offset.astype(np.uint64) * _HASH_MULTIPLIER
            )
            hashes[long_words] += np.add.reduceat(
                block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
            )
        return splitmix64(hashes)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return splitmix64(combined)
