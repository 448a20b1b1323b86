"""Tests for the double-array trie, unigram encoding and decoding, and token counting."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from styledrift.llm import queries
from styledrift.llm.double_array import ABSENT, ROOT, DoubleArrayTrie
from styledrift.llm.pieces import PieceModel
from styledrift.llm.tables import PIECE_FILE, resolve_tokenizer_path
from styledrift.llm.token_counts import count_tokens, count_pieces, build_trie_levels
from styledrift.llm.unigram import (
    viterbi_encode,
    decode_documents,
    decode_ids,
    encode_documents,
    encode_texts,
)
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, text

hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def plain():
    return brute_force.ReferenceViterbi(resolve_tokenizer_path(PIECE_FILE))


@hypothesis_settings
@given(
    st.lists(st.binary(min_size=1, max_size=3), max_size=40, unique=True),
    st.binary(min_size=1, max_size=3),
)
def test_double_array_trie_contains_exactly_the_inserted_keys(keys, extra_key):
    entries = {key: i for i, key in enumerate(keys)}
    trie = DoubleArrayTrie.build(entries)
    for probe in (
        extra_key,
        *keys,
        *(key[:1] for key in keys),
        *(key + extra_key for key in keys),
    ):
        states = np.array([ROOT])
        for byte in probe:
            _, states = trie.step(states, byte)
        assert (trie.value[states[0]] if len(states) else ABSENT) == entries.get(
            probe, ABSENT
        )


@hypothesis_settings
@given(st.lists(st.text("  theinger.=1\né▁🙂𝄞", max_size=30), max_size=5))
def test_encoders_match_reference_viterbi_and_round_trip(pieces, plain, texts):
    ids = encode_texts(pieces, pa.array(texts, pa.string()))
    expected = list(map(plain.encode, texts))
    assert ids.to_pylist() == expected
    assert decode_ids(pieces, ids).to_pylist() == texts
    unsplit_texts = [f" {content}".encode() for content in texts if content]
    assert [viterbi_encode(pieces, content) for content in unsplit_texts] == list(
        filter(None, expected)
    )
    assert count_pieces(pieces, pa.array(unsplit_texts, pa.binary())).tolist() == [
        len(tokens) for tokens in expected if tokens
    ]


def test_encoding_matches_sentencepiece_with_unigram_model(
    pieces, sample_texts, tmp_path
):
    # Quantized scores produce many ties and keep SentencePiece's single-precision sums exact.
    model = brute_force.convert_to_unigram_model(
        resolve_tokenizer_path(PIECE_FILE), (4 * pieces.scores).round() / 4
    )
    (tmp_path / "model").write_bytes(model)
    texts = [
        *sample_texts.values(),
        *(content for content in EDGE_CASE_TEXTS if content and "▁" not in content),
    ]
    actual = encode_texts(PieceModel.load(f"{tmp_path}/model"), pa.array(texts))
    assert actual.to_pylist() == SentencePieceProcessor(model_proto=model).encode(texts)


def test_rank_derived_scores_do_not_split_common_words(pieces, plain):
    sentence = "the history of music is longer than that of writing"
    assert encode_texts(pieces, pa.array([sentence])).to_pylist() == [
        plain.source.encode(sentence)
    ]


def test_sentencepiece_decodes_encoded_ids(pieces, plain):
    texts = [content or "" for content in EDGE_CASE_TEXTS]
    assert (
        list(
            map(plain.source.decode, encode_texts(pieces, pa.array(texts)).to_pylist())
        )
        == texts
    )


def test_build_trie_levels_merges_shared_prefixes():
    levels = list(build_trie_levels(pa.array([b"then", b"to", b"the", b"they"])))
    assert [bytes(level.labels) for level in levels] == [b"t", b"ho", b"e", b"ny"]
    assert [level.terminal_tokens.tolist() for level in levels] == [
        [],
        [1],
        [2],
        [0, 3],
    ]


def test_handles_edge_case_rows_without_shuffle(corpus, pieces, plain):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text(1, 8_000), "ab" * 20_000]),
        (1, "twice"),
        (1, "twice"),
        (None, "no id"),
    ]
    expected = [plain.encode(content) for _, content in rows]
    encoded_df = encode_documents(corpus(rows), pieces, verify=True)
    counts_df = count_tokens(corpus(rows), pieces)
    assert_rows_equal(
        encoded_df, [(row[0], ids, len(ids), True) for row, ids in zip(rows, expected)]
    )
    assert_rows_equal(
        decode_documents(encoded_df, pieces),
        [(doc_id, content or "") for doc_id, content in rows],
    )
    assert_rows_equal(
        counts_df,
        [
            (row[0], len(ids), len((row[1] or "").encode()))
            for row, ids in zip(rows, expected)
        ],
    )
    assert "Exchange" not in get_physical_plan(encoded_df) + get_physical_plan(
        counts_df
    )


def test_text_longer_than_batch_is_not_truncated(corpus, pieces, plain):
    sentence = "a very long text"
    docs = corpus([" ".join([sentence] * 300_000)])
    n_tokens = 300_000 * len(plain.encode(sentence))
    assert encode_documents(docs, pieces, verify=True).drop("ids").collect() == [
        (0, n_tokens, True)
    ]
    assert count_tokens(docs, pieces).first().n_tokens == n_tokens


def test_decode_handles_null_special_and_invalid_ids(frame, pieces):
    lone_lead_byte = 3 + 0xE2
    rows = [
        (1, None),
        (2, []),
        (3, [1, 2]),
        (4, [None]),
        (5, [-1]),
        (6, [10**6]),
        (7, [lone_lead_byte]),
    ]
    decoded_df = decode_documents(frame(rows, "doc_id int, ids array<int>"), pieces)
    assert_rows_equal(
        decoded_df,
        enumerate(["", "", "", "⁇ ", "⁇ ", "⁇ ", "\N{REPLACEMENT CHARACTER}"], 1),
    )


def test_empty_corpus_returns_no_rows(corpus, pieces):
    assert (
        decode_documents(encode_documents(corpus([]), pieces), pieces).collect() == []
    )
    assert count_tokens(corpus([]), pieces).collect() == []


def test_rejects_model_that_normalizes_input(tmp_path):
    # Append a second normalizer record that enables removal of extra whitespace.
    with open(resolve_tokenizer_path(PIECE_FILE), "rb") as file:
        (tmp_path / "model").write_bytes(file.read() + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="normalises"):
        PieceModel.load(str(tmp_path / "model"))


def test_queries_agree_on_token_counts_and_all_documents_round_trip(
    spark, sample_dir, sample_texts
):
    encoded = (
        queries.sentence_piece_ids(spark, sample_dir)
        .filter("round_trip")
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert len(encoded) == len(sample_texts)
    assert_rows_equal(
        queries.unigram_token_counts(spark, sample_dir).drop("n_bytes"), encoded
    )
