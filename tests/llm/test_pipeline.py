import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from styledrift.llm.__main__ import main
from styledrift.llm.unigram import decode_documents
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_words, generate_words, text

# Synthetic benchmark item.
BENCHMARK_TEXT = text(900, 15)


@pytest.fixture
def folder(corpus, frame, tmp_path):
    def write(rows):
        corpus(rows).withColumn("n_chars", length("text")).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        frame([(1, BENCHMARK_TEXT)], "item_id bigint, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_pipeline_applies_all_stages(spark, folder, pieces):
    clean_rows = [(seed, text(seed, 100)) for seed in range(40)] + [
        (None, text(40, 100_000))
    ]
    duplicate_passage_row = (
        50,
        f"{text(50, 60)} {' '.join(generate_words(1, 100)[10:70])}",
    )
    dropped_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (51, " ### ".join(generate_words(51, 80))),
        (52, clean_rows[2][1]),
        (53, " ".join(replace_words(generate_words(3, 100), {50}))),
        (54, f"{text(54, 70)} {BENCHMARK_TEXT}", None, None),
        clean_rows[4],
    ]
    encoded_df = corpus_pipeline.run(
        spark, folder([*clean_rows, duplicate_passage_row, *dropped_rows])
    )
    assert_rows_equal(
        decode_documents(encoded_df, pieces), [*clean_rows, (50, text(50, 60))]
    )


def test_deduplicate_passages_preserves_schema_and_updates_n_chars(spark, folder):
    data_dir = folder([text(1, 30), f"{text(1, 30)} é!", None])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated_df = corpus_pipeline.deduplicate_passages(spark, docs, data_dir)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "n_chars"),
        [(0, len(text(1, 30))), (1, 2), (2, None)],
    )


def test_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).collect() == []


def test_cli_runs_operator(spark, folder, tmp_path):
    main(["unigram_token_counts", folder(["the"]), f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [(0, 1, 3)]
