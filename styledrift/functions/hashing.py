"""Deterministic, hash-based pseudorandom numbers."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def hash_to_uniform(*columns: str | Column, seed: int) -> Column:
    """Hash the column values and seed to a uniform number in [0, 1) that is stable across task retries."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _MANTISSA_BITS)
        / 2.0**_MANTISSA_BITS
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_rows_to_uniform(rows: np.ndarray, seed: int) -> np.ndarray:
    """Hash each matrix row to [0, 1), like ``hash_to_uniform``. Differences beyond single precision are ignored."""
    hashes = np.full(len(rows), seed % 2**64, np.uint64)
    for column in (rows.astype(np.float32) + 0).view(np.uint32).T:
        hashes = splitmix64(splitmix64(hashes) ^ column)
    return (hashes >> (64 - _MANTISSA_BITS)) / 2.0**_MANTISSA_BITS
