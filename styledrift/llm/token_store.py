"""Store a tokenised corpus as binary files of token ids, with single-seek random access to any document.

Each document is one Zstandard frame of little-endian ids. Short documents compress poorly on their own, so all
frames share a dictionary trained on serialised id arrays. A store is a directory with this layout:

- ``dictionary.zstd``: the shared compression dictionary.
- ``frames/``: one file of frames per task. Files, and the frames within them, are sorted by ascending ``doc_id``.
- ``index/``: Parquet table of each document's file, and its byte range and token range within that file.
- ``files/``: Parquet table of each file's global token offset.
- ``manifest.json``: the token dtype, the end-of-document id and the dictionary's SHA-256. Written last.

Each task attempt writes a uniquely named file, and only files referenced by the committed index belong to the store.
Tasks open the files through Arrow, so the store must be on a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import itertools
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from styledrift.functions.hashing import hash_to_uniform
from styledrift.llm.arrays import split_batches, lengths_to_offsets
from styledrift.llm.byte_pairs import TextEncoder
from styledrift.llm.copies import salt_duplicate_rows
from styledrift.llm.documents import DOC_KEY, select_id_and_text, select_keyed_text
from styledrift.operators.joins import broadcast_if_small
from styledrift.sources.filesystem import qualify_path, read_text_file, write_text_file
from styledrift.sources.tables import scan_parquet

DICTIONARY_BYTES = 112 * 2**10
TRAINING_DOCUMENTS = 2_000
# Train the dictionary only on documents up to this size; longer ones compress well without it.
_SHORT_DOCUMENT_BYTES = 8_192
_MIN_TRAINING_SAMPLES = 16
_ENCODING_BYTES = 3 * 2**20
_DECODED_BYTES = 8 * 2**20

_INDEX_SCHEMA = "doc_id bigint, file string, byte_offset bigint, n_bytes bigint, id_offset bigint, n_tokens bigint"
_FILES_SCHEMA = "file string, ids_before bigint"


def _open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _serialise_texts(
    encoder: TextEncoder, texts: pa.Array, end_id: int, dtype: str
) -> list[np.ndarray]:
    """Encode each text as an array of token ids terminated by ``end_id``."""
    ids = encoder.encode(texts)
    end_offsets = ids.offsets.to_numpy()[1:]
    terminated_ids = np.insert(ids.values.to_numpy().astype(dtype), end_offsets, end_id)
    return np.split(terminated_ids, end_offsets + np.arange(1, len(end_offsets) + 1))[
        :-1
    ]


def _sample_training_texts(docs: DataFrame, n_documents: int) -> pa.Array:
    """Return a deterministic, uniform sample of at most ``n_documents`` short documents from the whole corpus."""
    sample_key = hash_to_uniform("doc_id", "text", seed=0)
    sampled = select_id_and_text(docs).filter(
        sample_key < 1.5 * n_documents / max(docs.count(), 1)
    )
    short_docs = sampled.filter(octet_length("text") <= _SHORT_DOCUMENT_BYTES).orderBy(
        sample_key
    )
    return pa.array([row.text for row in short_docs.take(n_documents)], pa.string())


def train_dictionary(samples: list[bytes], max_bytes: int = DICTIONARY_BYTES) -> bytes:
    """Train a Zstandard dictionary of at most ``max_bytes``, or use the raw samples if there is too little data."""
    content = b"".join(samples)
    if len(samples) < _MIN_TRAINING_SAMPLES or len(content) <= max_bytes:
        return content[-max_bytes:].rjust(8, b"\0")
    return zstandard.train_dictionary(max_bytes, samples, k=256, d=6).as_bytes()


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store whose dictionary checksum has been verified."""

    spark: SparkSession
    path: str
    dtype: str
    dictionary: bytes

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the store at ``path``. Raises ValueError if it is incomplete or its dictionary fails the checksum."""
        path = qualify_path(spark, path)
        manifest = json.loads(read_text_file(spark, f"{path}/manifest.json") or "{}")
        if not manifest:
            raise ValueError(f"{path} is not a finished token store")
        with _open_input_file(f"{path}/dictionary.zstd") as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary of {path} does not match its recorded hash"
            )
        return cls(spark, path, manifest["dtype"], dictionary)

    def index(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, file, byte_offset, n_bytes)``; ``start`` is the global token offset."""
        files = broadcast_if_small(
            scan_parquet(self.spark, f"{self.path}/files", _FILES_SCHEMA)
        )
        entries = scan_parquet(self.spark, f"{self.path}/index", _INDEX_SCHEMA).join(
            files, "file"
        )
        start = (col("ids_before") + col("id_offset")).alias("start")
        return entries.select(
            "doc_id", start, "n_tokens", "file", "byte_offset", "n_bytes"
        )

    def read(self, doc_ids: Iterable[int] | None = None) -> DataFrame:
        """Return ``(doc_id, start, ids)`` for the given documents (all by default), reading only their frames.

        ``ids`` is a binary column of little-endian unsigned 32-bit integers.
        """
        path = self.path
        dtype = self.dtype
        dictionary = self.dictionary

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for run in itertools.chain.from_iterable(
                map(_coalesce_frame_reads, batches)
            ):
                offsets = lengths_to_offsets(run["n_bytes"].to_numpy())
                with _open_input_file(f"{path}/frames/{run['file'][0]}") as file:
                    frames = memoryview(
                        file.read_at(offsets[-1], run["byte_offset"][0].as_py())
                    )
                payloads = (
                    decompressor.decompress(frames[start:end])
                    for start, end in itertools.pairwise(offsets)
                )
                ids = [
                    np.frombuffer(payload, dtype).astype("<u4").tobytes()
                    for payload in payloads
                ]
                yield pa.record_batch(
                    {
                        "doc_id": run["doc_id"],
                        "start": run["start"],
                        "ids": pa.array(ids),
                    }
                )

        entries = (
            self.index()
            if doc_ids is None
            else self.index().filter(col("doc_id").isin(list(doc_ids)))
        )
        # Repartition for parallelism: the index is far smaller than the frames, so its input splits give too few tasks.
        by_file = entries.repartition(max(len(entries.inputFiles()), 1), "file")
        return by_file.sortWithinPartitions("start").mapInArrow(
            decompress, "doc_id bigint, start bigint, ids binary"
        )


def _coalesce_frame_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries into size-bounded runs of contiguous frames that can each be fetched in a single read."""
    starts = entries["start"].to_numpy()
    n_tokens = entries["n_tokens"].to_numpy()
    is_contiguous = (starts[1:] == (starts + n_tokens)[:-1]) & (
        entries["byte_offset"].to_numpy()[1:] > 0
    )
    split_points = (
        np.flatnonzero(~is_contiguous | (np.diff(4 * starts // _DECODED_BYTES) > 0)) + 1
    )
    for start, end in itertools.pairwise([0, *split_points, len(entries)]):
        yield entries.slice(start, end - start)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_training_documents: int = TRAINING_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> TokenStore:
    """Tokenise each text without truncation, append ``end_id``, and write a new store at ``path``.

    Every row is stored, including duplicates. A null or empty text is stored as just ``end_id``. Rows with the same
    ``doc_id`` are ordered by text hash, and null ids sort last. An empty corpus produces an empty store. The
    dictionary is trained on at most ``max_training_documents`` documents, which affects only the compressed size.
    """
    spark = docs.sparkSession
    path, tokenizer_definition = qualify_path(spark, path), Path(
        tokenizer_path
    ).read_text(encoding="utf-8")
    if read_text_file(spark, f"{path}/manifest.json"):
        raise FileExistsError(f"{path} already holds a token store")
    encoder = TextEncoder(tokenizer_definition)
    dtype = "<u2" if max(encoder.n_ids, end_id + 1) <= 2**16 else "<u4"
    samples = _serialise_texts(
        encoder, _sample_training_texts(docs, max_training_documents), end_id, dtype
    )
    dictionary = train_dictionary([ids.tobytes() for ids in samples], dictionary_bytes)
    # A worker process keeps the broadcast value while it serves this job, so its tasks can share one cached encoder.
    worker_cache = spark.sparkContext.broadcast({"definition": tokenizer_definition})

    def write_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_batches(batches, max_size=_ENCODING_BYTES)
        if (first_batch := next(sub_batches, None)) is None:
            return
        cache = worker_cache.value
        if "encoder" not in cache:
            cache["encoder"] = TextEncoder(cache["definition"])
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
        tokens_written = 0
        with _open_output_stream(f"{path}/frames/{file_name}") as file:
            for batch in itertools.chain([first_batch], sub_batches):
                id_arrays, position = (
                    _serialise_texts(cache["encoder"], batch["text"], end_id, dtype),
                    file.tell(),
                )
                n_bytes = np.array(
                    [file.write(compressor.compress(ids)) for ids in id_arrays]
                )
                n_tokens = np.array([len(ids) for ids in id_arrays])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": pa.repeat(file_name, len(batch)),
                        "byte_offset": position + lengths_to_offsets(n_bytes)[:-1],
                        "n_bytes": n_bytes,
                        "id_offset": tokens_written + lengths_to_offsets(n_tokens)[:-1],
                        "n_tokens": n_tokens,
                    }
                )
                tokens_written += n_tokens.sum()

    partitioned = salt_duplicate_rows(
        select_keyed_text(docs), "rank"
    ).repartitionByRange(*DOC_KEY, "part")
    sorted_docs = partitioned.sortWithinPartitions(*DOC_KEY).select("doc_id", "text")
    sorted_docs.mapInArrow(write_frames, _INDEX_SCHEMA).write.parquet(f"{path}/index")
    sizes = (
        scan_parquet(spark, f"{path}/index", _INDEX_SCHEMA)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_ids"))
    )
    # An unpartitioned window is safe here because there is only one row per write task.
    file_offset = F.sum("n_ids").over(Window.orderBy("file")) - col("n_ids")
    sizes.select("file", file_offset.alias("ids_before")).write.parquet(f"{path}/files")

    with _open_output_stream(f"{path}/dictionary.zstd") as file:
        file.write(dictionary)
    manifest = {
        "dtype": dtype,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    write_text_file(spark, f"{path}/manifest.json", json.dumps(manifest))
    return TokenStore.open(spark, path)
