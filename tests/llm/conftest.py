import pytest
from pyspark.sql.functions import lit

from styledrift.llm.tables import load_piece_model, read_corpus_table
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds a documents DataFrame from texts or ``(doc_id, text, lang, source)`` tuples.

    The DataFrame has extra columns whose names collide with the operators' internal columns.
    """

    def build(rows):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        docs = frame([(*row, "en", "web")[:4] for row in rows], DOCUMENTS_SCHEMA)
        return docs.select(
            "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        ).coalesce(3)

    return build


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """Return the shared sample texts keyed by ``doc_id``, in ascending order."""
    return dict(
        sorted(
            read_corpus_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )


@pytest.fixture(scope="session")
def pieces():
    return load_piece_model()
