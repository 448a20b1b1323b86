import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from styledrift.llm import queries
from styledrift.llm.byte_pairs import TextEncoder
from styledrift.llm.tables import BYTE_PAIR_FILE, resolve_tokenizer_path
from styledrift.llm.token_store import TokenStore, write_token_store
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, text

EOS_ID = 2


def make_reference_encoder(filename):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(filename))
    tokenizer.encode_special_tokens = True
    return lambda content: tokenizer.encode(content or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return make_reference_encoder(BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(resolve_tokenizer_path(BYTE_PAIR_FILE)).read_text())


@pytest.fixture
def stored(corpus, tmp_path):
    def write_store(rows, end_id=EOS_ID):
        return write_token_store(
            corpus(rows),
            f"{tmp_path}/a store",
            resolve_tokenizer_path(BYTE_PAIR_FILE),
            end_id,
        )

    return write_store


def collect_documents(df):
    """Collect ``(doc_id, start, ids)`` tuples, ordered by start offset."""
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in df.orderBy("start").collect()
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("  \n\t'stlre1.|é\u00a0\u0085\u2003à日", max_size=25), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    filename = "word_bpe_49k.json"
    texts = [content or "" for content in EDGE_CASE_TEXTS]
    actual = TextEncoder(Path(resolve_tokenizer_path(filename)).read_text()).encode(
        pa.array(texts)
    )
    assert actual.to_pylist() == list(map(make_reference_encoder(filename), texts))


def test_edge_case_rows_round_trip_in_doc_id_order(stored, ids_of, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text(1, 200_000)], -3),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    expected = [[*ids_of(content), EOS_ID] for _, content in rows]
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    store = stored(rows[::-1])
    assert collect_documents(store.read()) == [
        (row[0], start, ids) for row, start, ids in zip(rows, starts, expected)
    ]
    assert store.index().select("file").distinct().count() > 1


def test_duplicate_rows_are_written_by_multiple_tasks(stored, ids_of, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store = stored([(5, "again")] * 3500)
    ids = [*ids_of("again"), EOS_ID]
    assert collect_documents(store.read()) == [
        (5, i * len(ids), ids) for i in range(3500)
    ]
    assert store.index().select("file").distinct().count() >= 3


def test_short_document_is_one_dictionary_compressed_frame(
    stored, ids_of, sample_texts, tmp_path
):
    texts = [content[:300] for content in sample_texts.values()]
    store = stored(texts)
    entry = store.index().filter("doc_id = 77").first()
    frame = (tmp_path / "a store/frames" / entry.file).read_bytes()[
        entry.byte_offset :
    ][: entry.n_bytes]
    decompressed = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    ).decompress(frame)
    assert np.frombuffer(decompressed, "<u2").tolist() == [*ids_of(texts[77]), EOS_ID]
    assert [ids[:-1] for *_, ids in collect_documents(store.read([900, 77, 78]))] == [
        ids_of(texts[i]) for i in (77, 78, 900)
    ]

    size_without_dict = sum(
        len(zstandard.compress(np.array([*ids_of(content), EOS_ID], "<u2")))
        for content in texts
    )
    assert store.index().groupBy().sum("n_bytes").first()[0] < 0.85 * size_without_dict


def test_token_ids_above_uint16_use_wider_dtype(stored, ids_of):
    assert collect_documents(stored(["wide"], end_id=70_000).read()) == [
        (0, 0, [*ids_of("wide"), 70_000])
    ]


def test_empty_corpus_produces_empty_store(stored):
    assert stored([]).read().collect() == []


def test_store_ignores_orphaned_files_and_rejects_overwrite_and_invalid_state(
    spark, stored, tmp_path
):
    store = stored(["some text"])
    (tmp_path / "a store/frames/00000000-lost.zst").write_bytes(b"half a frame")
    assert TokenStore.open(spark, store.path).read().count() == 1
    with pytest.raises(FileExistsError):
        stored(["other text"])
    (tmp_path / "a store/dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="hash"):
        TokenStore.open(spark, store.path)
    with pytest.raises(ValueError, match="not a finished"):
        TokenStore.open(spark, str(tmp_path))


def test_stored_token_ids_query_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, ids_of
):
    ids = [
        np.array([*ids_of(content), EOS_ID], "<u4") for content in sample_texts.values()
    ]
    expected = zip(
        sample_texts,
        np.cumsum([0, *map(len, ids)]),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_rows_equal(queries.stored_token_ids(spark, sample_dir), expected)
