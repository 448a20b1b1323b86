"""Corpus queries: each applies one operator to a full table in a data directory and takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from styledrift.llm.decontamination import find_leaks
from styledrift.llm.documents import text_or_empty
from styledrift.llm.near_duplicates import cluster_near_duplicates
from styledrift.llm.quality import evaluate_quality
from styledrift.llm.sharding import shuffle_into_shards
from styledrift.llm.substrings import remove_repeated_passages
from styledrift.llm.tables import (
    BYTE_PAIR_FILE,
    load_piece_model,
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from styledrift.llm.token_counts import count_tokens
from styledrift.llm.token_store import write_token_store
from styledrift.llm.toxicity import fit_toxicity, score_toxicity
from styledrift.llm.unigram import encode_documents
from styledrift.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    classify_urls,
    label_by_rules,
)
from styledrift.operators.joins import broadcast_if_small
from styledrift.sources.workspace import scratch_path

END_ID = 2
N_SHARDS = 40
# Size of a stored record, excluding its text.
RECORD_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store = write_token_store(
        docs,
        scratch_path(spark, "token-store"),
        resolve_tokenizer_path(BYTE_PAIR_FILE),
        END_ID,
    )
    return store.read().selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SentencePiece token count and byte count of each document."""
    return count_tokens(read_documents(spark, data_dir), load_piece_model())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the matching items."""
    return find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that repeat an earlier passage, and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir)).withColumn(
        "text", col("document.text")
    )
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    return encode_documents(
        read_documents(spark, data_dir), load_piece_model(), verify=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree classifier trained on the rule-labeled pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, UrlClassifier.fit(pages, label_by_rules(pages, URL_RULES))
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 40 shards balanced by row count."""
    shuffled = shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS
    )
    return shuffled.withColumn("text", col("document.text")).select(
        "document.doc_id",
        (octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    """Return a predicate matching the 25% of document ids whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the positive labels outside the holdout set.

    Negative labels are only used to estimate the class prior.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    toxic_ids = broadcast_if_small(labels.filter("toxic = 1").select("doc_id"))
    model = fit_toxicity(
        docs.join(toxic_ids, "doc_id", "semi"), docs.filter(~_is_held_out()), prior
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the heuristic rules and the outlier test."""
    return evaluate_quality(read_documents(spark, data_dir))
