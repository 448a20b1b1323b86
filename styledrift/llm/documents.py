"""Document key and word tokenization helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents even when ids are null or duplicated. Rows with the same key
# are treated as one document.
DOC_KEY = ("rank", "tie")
DOC_KEY_SCHEMA = "rank bigint, tie bigint"
_NULL_ID_RANK = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words() -> Column:
    """Split the ``text`` column into words on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns: the id (nulls last) and a text hash as a tiebreaker for duplicate ids."""
    rank = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_RANK))
    return [rank.alias("rank"), xxhash64(text_or_empty()).alias("tie")]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``(rank, tie, doc_id, text)``, replacing null text with an empty string."""
    return docs.select(
        *key_columns(), col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def wrap_documents(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``DOC_KEY`` and ``columns``, nesting the original row in a ``document`` struct to avoid name conflicts."""
    return docs.select(*key_columns(), *columns, struct("*").alias("document"))


def hint_shuffle_hash(per_doc_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow, one-row-per-document table that will be joined with the texts.

    The table grows with the corpus, so it is never broadcast. A hash join avoids sorting the texts.
    """
    return per_doc_df.hint("shuffle_hash")
