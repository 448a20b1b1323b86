"""Exact substring deduplication across a corpus, using prefix-partitioned suffix trees.

A word is removed if it falls in a window of consecutive words that also occurs earlier, either in a document with a
smaller id or earlier in the same document. The first occurrence is kept, and windows are matched on the original input.

1. Exact duplicate texts are reduced to their first occurrence, so a heavily duplicated document enters the tree once.
2. A prefilter drops suffixes that cannot lie below a deep node. Each window selects one of its shorter n-grams as a
   fingerprint by winnowing. Equal windows select the same one, so a window whose fingerprint is selected nowhere else
   is unique. This shuffles only a few bytes per word and leaves the candidate *passages* that may contain repeats.
3. The suffixes of the passages are partitioned into groups by variable-length prefixes. Each group's subtree is built
   from the actual words rather than hashes, and its deep internal nodes identify the repeats.
4. Overlapping repeats in a document are merged into maximal spans, which are removed from its text.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    octet_length,
    sha2,
    shiftleft,
    sort_array,
    unhex,
)

from styledrift.functions.hashing import splitmix64
from styledrift.llm.arrays import (
    Words,
    split_batches,
    mark_run_starts,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    extract_substrings,
    get_text_buffers,
    hash_windows,
)
from styledrift.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_text,
    hint_shuffle_hash,
    wrap_documents,
)
from styledrift.llm.scratch import Store, materialize_result, scratch_tables
from styledrift.llm.suffix_trees import (
    PrefixPartitioner,
    mark_repeated_suffixes,
    partition_by_prefix,
)

WINDOW = 20
SUFFIXES_PER_GROUP = 40_000
# Subtrees are built in waves, each with a shuffle budget of max(WAVE_SIZE * corpus bytes, MIN_WAVE_BYTES).
WAVE_SIZE, MIN_WAVE_BYTES = 1.5, 2**28

_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, end bigint"
_CORPUS_ORDER = [(name, "ascending") for name in (*DOC_KEY, "start")]
_LABELS_PER_BATCH = 50_000
_MAX_WORD_OFFSET = 2**32 - 1


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges (sorted by start) per text. Return each merged range's first index and end."""
    max_ends = np.maximum.accumulate(ends)
    is_run_start = mark_run_starts(text_ids)
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    return np.flatnonzero(is_run_start), max_ends[np.roll(is_run_start, -1)]


def _build_span_columns(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert batch-relative word ranges to document-relative ``start`` and ``end`` columns, plus the key columns."""
    row_idx = np.searchsorted(words.offsets, starts, "right") - 1
    column_names = batch.schema.names
    shift = (
        batch["start"].to_numpy()[row_idx] if "start" in column_names else 0
    ) - words.offsets[row_idx]
    key_columns = {
        name: batch[name].take(row_idx) for name in DOC_KEY if name in column_names
    }
    return key_columns | {"start": starts + shift, "end": ends + shift}


def _collect_packed_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Collect each text's spans into a sorted ``spans`` array of packed integers. Its size is bounded by the text length."""
    packed = shiftleft("start", 32) + col("end")
    return spans.groupBy(*keys).agg(sort_array(collect_set(packed)).alias("spans"))


def _unpack_spans(
    spans: pa.ListArray, words: Words, min_words: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and merge spans, returning batch-relative word starts and ends for those of at least ``min_words`` words."""
    packed = spans.flatten().to_numpy()
    row_idx = offsets_to_segment_ids(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts = words.offsets[row_idx] + (packed >> 32)
    first_idx, ends = _merge_ranges(
        starts,
        np.minimum(
            words.offsets[row_idx] + (packed & 0xFFFFFFFF), words.offsets[row_idx + 1]
        ),
        row_idx,
    )
    is_long_enough = ends - starts[first_idx] >= min_words
    return starts[first_idx[is_long_enough]], ends[is_long_enough]


def _find_minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    minima = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _find_candidate_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return ``(tie, spans)``: a superset of the starts of windows that occur more than once in the distinct texts."""
    ngram_size = math.ceil(0.4 * window)

    def select_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            batch = batch.take(np.unique(batch["tie"].to_numpy(), return_index=True)[1])
            words = Words.split(batch["text"])
            hashes = hash_windows(words.hashes(), ngram_size)
            window_starts = words.window_starts(window)
            minimizers = _find_minimizers(hashes, window - ngram_size + 1)[
                window_starts
            ]
            is_run_start = mark_run_starts(minimizers)
            fingerprints = hashes[minimizers[is_run_start]]
            starts = window_starts[is_run_start]
            _, first_idx, inverse, counts = np.unique(
                fingerprints, return_index=True, return_inverse=True, return_counts=True
            )
            # Emit each fingerprint once per batch. Other occurrences are already candidates, so salt their keys.
            shuffle_keys = splitmix64(fingerprints + starts.astype(np.uint64))
            shuffle_keys[first_idx] = fingerprints[first_idx]
            spans = _build_span_columns(
                batch, words, starts, window_starts[np.roll(is_run_start, -1)] + 1
            )
            yield pa.record_batch(
                spans
                | {"phrase": shuffle_keys.view(np.int64), "recurs": counts[inverse] > 1}
            )

    # Shuffle keys depend on batch contents. Sort so a retried task sees the same batches regardless of input order.
    texts = documents.select("tie", "text").sortWithinPartitions("tie")
    fingerprint_df = texts.mapInArrow(
        select_fingerprints,
        "tie bigint, start bigint, end bigint, phrase bigint, recurs boolean",
    )
    by_fingerprint = Window.partitionBy("phrase")
    flagged = fingerprint_df.withColumn(
        "is_shared",
        F.min("tie").over(by_fingerprint) != F.max("tie").over(by_fingerprint),
    )
    return _collect_packed_spans(flagged.filter("recurs OR is_shared"), "tie")


def _extract_candidate_passages(
    documents: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return ``(rank, tie, start, end, text)`` for each run of candidate windows. Each such window is in one passage."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.split(batch["text"])
            starts, ends = _unpack_spans(batch["spans"], words)
            ends = ends + window - 1
            yield pa.record_batch(
                _build_span_columns(batch, words, starts, ends)
                | {"text": words.phrases(starts, ends)}
            )

    docs_with_spans = documents.join(
        hint_shuffle_hash(candidates), list(DOC_KEY)
    ).dropDuplicates(list(DOC_KEY))
    return docs_with_spans.mapInArrow(extract_passages, f"{_SPAN_SCHEMA}, text string")


def _route_suffixes(
    passages: DataFrame, partitioner: PrefixPartitioner, groups: range
) -> DataFrame:
    """Return the suffixes belonging to ``groups`` as spans with a ``group`` and a ``label`` holding their leading words.

    Each batch is first deduplicated with a local suffix tree. Repeats found there are confirmed and sent to an arbitrary
    group with a null label. This limits skew: even the most frequent window reaches its subtree only once per batch.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_size=4 * 2**20):
            batch = batch.sort_by(_CORPUS_ORDER)
            words = Words.split(batch["text"])
            starts = words.window_starts(partitioner.depth)
            group_ids = partitioner.groups(words.hashes(), starts)
            in_wave = (group_ids >= groups.start) & (group_ids < groups.stop)
            starts = starts[in_wave]
            group_ids = group_ids[in_wave]
            is_repeat = mark_repeated_suffixes(
                words.symbols(), starts, partitioner.depth
            )

            repeat_starts = starts[is_repeat]
            first_idx, ends = _merge_ranges(
                repeat_starts,
                repeat_starts + partitioner.depth,
                np.searchsorted(words.offsets, repeat_starts, "right"),
            )
            unlabeled_columns = {
                "group": groups.start + first_idx % len(groups),
                "label": pa.nulls(len(first_idx), pa.string()),
            }
            yield pa.record_batch(
                _build_span_columns(batch, words, repeat_starts[first_idx], ends)
                | unlabeled_columns
            )
            for chunk in np.array_split(
                np.flatnonzero(~is_repeat), 1 + len(starts) // _LABELS_PER_BATCH
            ):
                bounds = starts[chunk], starts[chunk] + partitioner.depth
                labeled_columns = {
                    "group": group_ids[chunk],
                    "label": words.phrases(*bounds),
                }
                yield pa.record_batch(
                    _build_span_columns(batch, words, *bounds) | labeled_columns
                )

    return passages.mapInArrow(
        route_batches, f"{_SPAN_SCHEMA}, group bigint, label string"
    )


def _find_repeats_in_groups(
    suffixes: DataFrame, depth: int, group_size: int
) -> DataFrame:
    """Build each group's subtree and return its repeated spans, along with those already confirmed during routing.

    Occurrences of the same window cannot be split by prefix, so a group may still be oversized. Such a group is
    processed in chunks, carrying only the first occurrences from each chunk over to the next.
    """

    def split_unique_and_repeats(
        batches: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        leaves = pa.concat_batches(batches).sort_by(_CORPUS_ORDER)
        words = Words.split(leaves["label"])
        is_repeat = mark_repeated_suffixes(words.symbols(), words.offsets[:-1], depth)
        return leaves.filter(~is_repeat), leaves.filter(is_repeat)

    def iter_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            yield batch.filter(batch["label"].is_null())
            buffered.append(batch.filter(batch["label"].is_valid()))
            if sum(map(len, buffered[1:])) > 2 * group_size:
                first_occurrences, repeats = split_unique_and_repeats(buffered)
                buffered = [first_occurrences]
                yield repeats
        yield split_unique_and_repeats(buffered)[1]

    def search_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.drop_columns(["group", "label"]) for batch in iter_repeats(batches)
        )

    return suffixes.groupBy("group").applyInArrow(search_subtree, _SPAN_SCHEMA)


def _find_repeated_spans(
    documents: DataFrame, window: int, group_size: int, materialize: Store
) -> DataFrame:
    """Return word spans covering every occurrence after the first. Spans may overlap or extend past the end of the text."""
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = materialize(
        documents.select(*DOC_KEY, digest, octet_length("text").alias("n_bytes"))
    )
    originals = materialize(
        digests.groupBy("digest", "tie")
        .agg(F.min("rank").alias("rank"))
        .select(*DOC_KEY)
    )
    duplicates = digests.join(originals, list(DOC_KEY), "anti")
    span_dfs = [
        duplicates.selectExpr(*DOC_KEY, "0L AS start", f"{_MAX_WORD_OFFSET} AS end")
    ]
    passages = materialize(
        _extract_candidate_passages(
            documents,
            materialize(
                _find_candidate_windows(documents, window).join(originals, "tie")
            ),
            window,
        )
    )

    n_words = col("end") - col("start")
    n_windows = n_words - (window - 1)
    totals = passages.agg(
        F.sum(n_windows), F.sum(n_windows * window * octet_length("text") / n_words)
    )
    n_suffixes, label_bytes = totals.first()
    if n_suffixes:
        partitioner = partition_by_prefix(passages, n_suffixes, window, group_size)
        wave_bytes = max(
            WAVE_SIZE * digests.agg(F.sum("n_bytes")).first()[0], MIN_WAVE_BYTES
        )
        groups = range(partitioner.n_groups)
        groups_per_wave = math.ceil(
            partitioner.n_groups / math.ceil(label_bytes / wave_bytes)
        )
        for wave in (
            groups[start : start + groups_per_wave]
            for start in groups[::groups_per_wave]
        ):
            span_dfs.append(
                materialize(
                    _find_repeats_in_groups(
                        _route_suffixes(passages, partitioner, wave), window, group_size
                    )
                )
            )
    return reduce(DataFrame.unionByName, span_dfs)


def _remove_spans(texts: pa.Array, spans: pa.ListArray, window: int) -> dict:
    """Remove each span with its trailing whitespace. A span that ends the text also loses its leading whitespace."""
    words = Words.split(texts.fill_null(""))
    starts, ends = _unpack_spans(spans, words, window)
    row_idx = np.searchsorted(words.offsets, starts, "right") - 1
    n_words = np.diff(words.offsets)
    text_offsets = get_text_buffers(texts.fill_null(""))[1]
    at_text_start = starts == words.offsets[row_idx]
    at_text_end = ends == words.offsets[row_idx + 1]
    remove_from = np.where(
        at_text_end,
        np.where(at_text_start, text_offsets[row_idx], words.ends[starts - 1]),
        words.starts[starts],
    )
    remove_to = np.where(
        at_text_end, text_offsets[row_idx + 1], np.append(words.starts, 0)[ends]
    )

    span_offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    keep_from = np.insert(remove_to, span_offsets[:-1], text_offsets[:-1])
    keep_to = np.insert(remove_from, span_offsets[1:], text_offsets[1:])
    remaining_text = pc.binary_join(
        to_list_array(
            extract_substrings(words.data, keep_from, keep_to),
            span_offsets + np.arange(len(span_offsets)),
        ),
        "",
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - words.offsets[row_idx], ends - words.offsets[row_idx]],
        ["start", "end"],
    )
    return {
        "text": pc.if_else(texts.is_valid(), remaining_text, None),
        "n_words": n_words,
        "n_removed": sum_segments(ends - starts, span_offsets),
        "removed": to_list_array(removed_spans, span_offsets),
    }


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, group_size: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Remove repeated passages and return ``(document, n_words, n_removed, removed)`` for each row.

    ``document`` is the input row with repeats removed from its ``text``; other whitespace is preserved. ``removed``
    lists the maximal spans as zero-based ``(start, end)`` word offsets, and ``n_words`` is the input word count.
    Words are compared without normalization, and texts are never truncated. Texts that are null, empty or shorter
    than ``window`` are unchanged. Duplicate rows count as one document and are not repeats of each other. Different
    texts with the same id are ordered by hash, and null ids sort last.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    with scratch_tables(docs.sparkSession, "substrings") as materialize:
        repeated_spans = _find_repeated_spans(
            select_keyed_text(docs).drop("doc_id"), window, group_size, materialize
        )
        packed_spans = materialize_result(
            _collect_packed_spans(repeated_spans, *DOC_KEY), "repeats"
        )

    def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"document": batch["document"]}
                | _remove_spans(batch["text"], batch["spans"], window)
            )

    doc_without_text = (
        col("document").withField("text", lit(None).cast("string")).alias("document")
    )
    docs_with_spans = (
        wrap_documents(docs)
        .join(hint_shuffle_hash(packed_spans), list(DOC_KEY), "left")
        .select(doc_without_text, "document.text", "spans")
    )
    schema = (
        docs_with_spans.drop("spans")
        .selectExpr(
            "*",
            "0L AS n_words",
            "0L AS n_removed",
            "CAST(NULL AS array<struct<start: bigint, end: bigint>>) AS removed",
        )
        .schema
    )
    doc_with_text = col("document").withField("text", col("text"))
    return (
        docs_with_spans.mapInArrow(remove_repeats, schema)
        .withColumn("document", doc_with_text)
        .drop("text")
    )


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Apply ``remove_repeated_passages`` to ``docs``, keeping the input columns and dropping rows that lost every word."""
    return (
        remove_repeated_passages(docs, window)
        .filter("n_removed = 0 OR n_removed < n_words")
        .select("document.*")
    )
