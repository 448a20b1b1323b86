"""Reproducible Bernoulli sampling without replacement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from styledrift.functions.hashing import hash_to_uniform

# Rows with the same id are duplicates, so sampling by id depends on row content and is stable across table rewrites.
TRACK_KEY = ("id",)


def sample_fraction(
    df: DataFrame,
    fraction: float = 0.1,
    seed: int = 42,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each row with probability ``fraction``.

    With ``key``, sampling hashes only those columns, so it is independent of partitioning and rows with the
    same key are kept or dropped together. Without it, the sample is reproducible only under the same partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    if key is None:
        return df.sample(fraction=float(fraction), seed=seed)
    return df.filter(hash_to_uniform(*key, seed=seed) < fraction)


def sample_approx_n(
    df: DataFrame,
    n: int = 1000,
    seed: int = 42,
    key: Sequence[str] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample about ``n`` rows, or return all rows if there are at most ``n``. Pass ``n_rows`` to skip the count."""
    total = df.count() if n_rows is None else n_rows
    return df if total <= n else sample_fraction(df, n / total, seed, key)
