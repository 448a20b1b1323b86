"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output
of the previous stage. Every stage except the last preserves the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from styledrift.llm.decontamination import drop_contaminated
from styledrift.llm.near_duplicates import drop_near_duplicates
from styledrift.llm.quality import drop_low_quality
from styledrift.llm.scratch import materialize_result
from styledrift.llm.substrings import deduplicate_substrings
from styledrift.llm.tables import load_piece_model, read_corpus_table, read_documents
from styledrift.llm.unigram import encode_documents


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and highly repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of duplicate rows, identical texts and near-duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words, and drop documents with no remaining content.

    Null, empty and short texts pass through unchanged. ``n_chars`` is recomputed if the column is present.
    """
    deduplicated_df = deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, verified by round-trip decoding. Null and empty texts produce no ids."""
    return encode_documents(docs, load_piece_model(), verify=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(stage(spark, docs, sf_dir), name)
    return docs
