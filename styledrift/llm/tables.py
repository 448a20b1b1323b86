"""Loaders for the corpus tables in a data directory and the tokenizer files used by the built-in jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from styledrift.llm.pieces import PieceModel
from styledrift.operators.evaluation import repartition_if_few_files
from styledrift.sources.tables import scan_parquet, table_path

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return scan_parquet(spark, table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if needed to parallelize expensive per-row work."""
    return repartition_if_few_files(read_corpus_table(spark, data_dir, "documents"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model with a 32,000-piece vocabulary."""
    return PieceModel.load(resolve_tokenizer_path(PIECE_FILE, tokenizer_dir))
