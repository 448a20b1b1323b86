"""Equi-joins that handle skewed join keys."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from styledrift.functions.vectors import quoted
from styledrift.sources.tables import local_frame
from styledrift.sources.workspace import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Keys with more rows than this are hot, and are either broadcast-joined or salted.
HOT_KEY_ROWS = 20_000
# Maximum number of hot keys in an IN filter. Above this, the join falls back to salting.
MAX_LISTED_KEYS = 1_000
_PROBES_PER_HOT_KEY = 20


def _size_in_bytes_sql(expr: str, kind: DataType) -> str:
    """Build SQL that estimates a value's size in a row: an 8-byte slot plus any variable-length data."""
    if isinstance(kind, StringType | BinaryType):
        variable_size = f"octet_length({expr})"
    elif isinstance(kind, ArrayType):
        variable_size = f"aggregate({expr}, 0L, (total, item) -> total + {_size_in_bytes_sql('item', kind.elementType)})"
    elif isinstance(kind, StructType):
        variable_size = " + ".join(
            [
                "0",
                *(
                    _size_in_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in kind
                ),
            ]
        )
    elif isinstance(kind, MapType | UserDefinedType):
        variable_size = f"octet_length(string({expr}))"
    else:
        return "8L"
    return f"8L + coalesce({variable_size}, 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within the broadcast row and byte limits. Only the totals reach the driver."""
    row_bytes = " + ".join(
        _size_in_bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    ((n_rows, n_bytes),) = df.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes}), 0)"
    ).collect()
    return n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES


class MeasuredTable(NamedTuple):
    """A materialized table, with a broadcast hint if it is small enough."""

    table: DataFrame
    is_small: bool


def measure_table(df: DataFrame) -> MeasuredTable:
    """Materialize ``df`` and check whether it can be broadcast.

    Spark can't estimate the size of an aggregate, and only detects that it is small after shuffling the
    other side of the join. Measuring it first avoids that shuffle.
    """
    materialized = materialize(df)
    is_small = fits_broadcast(materialized)
    return MeasuredTable(
        broadcast(materialized) if is_small else materialized, is_small
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a join, adding a broadcast hint if it is within the broadcast limits."""
    return measure_table(df).table


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(
        *(col(key).cast(df.schema[key].dataType.simpleString()) for key in keys)
    )


def _detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    Counts are estimated from a small sample, which can affect the balance of a join but not its result. Keys
    outside the ``MAX_BROADCAST_ROWS`` most frequent hold too small a share of the rows to skew a shuffle.
    """
    fraction = min(1.0, _PROBES_PER_HOT_KEY / HOT_KEY_ROWS)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(_key_hash(df, keys).alias("hash"))
        .count()
    )
    hot_counts = sample_counts.filter(col("count") >= fraction * HOT_KEY_ROWS).orderBy(
        desc("count"), "hash"
    )
    return {
        key_hash: math.ceil(count / fraction / HOT_KEY_ROWS)
        for key_hash, count in hot_counts.take(MAX_BROADCAST_ROWS)
    }


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Join by salting the hot keys in ``left`` and replicating their matches in ``right`` to every salt bucket."""
    bucket_counts = broadcast(
        local_frame(left.sparkSession, hot_keys.items(), "_hash bigint, _width int")
    )
    hash_matches = _key_hash(left, keys) == col("_hash")
    n_buckets = coalesce("_width", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(bucket_counts, hash_matches, "left")
            .withColumn("_salt", salt)
            .drop("_hash", "_width")
        )

    replicated = add_salt(
        right.dropDuplicates(keys), explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        add_salt(left, spark_partition_id() % n_buckets)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def skew_join_parts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> list[DataFrame]:
    """Return the ``skew_join`` result as parts with disjoint keys, so the shuffled part keeps its partitioning."""
    keys = list(keys)
    hot_keys = _detect_hot_keys(left, keys)
    if not hot_keys:
        return [left.join(right.dropDuplicates(keys), keys, how)]
    if len(hot_keys) <= MAX_LISTED_KEYS:
        is_hot = _key_hash(left, keys).isin(list(hot_keys))
        hot_matches, is_small = measure_table(right.filter(is_hot).dropDuplicates(keys))
        if is_small:
            return [
                left.filter(~is_hot).join(
                    right.filter(~is_hot).dropDuplicates(keys), keys, how
                ),
                left.filter(is_hot).join(hot_matches, keys, how),
            ]
    return [_salted_join(left, right, keys, how, hot_keys)]


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``left`` to a large ``right``, in which rows sharing a key are assumed to be duplicates.

    ``right`` is deduplicated by key, so the join never fans out. Hot keys use a broadcast join if their matches are
    few and small enough, and are salted otherwise. Spark's adaptive skew join optimization doesn't apply here
    because one side is an aggregate. ``how`` is ``inner``, ``left`` or ``semi``.
    """
    return reduce(DataFrame.union, skew_join_parts(left, right, keys, how))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, broadcasting it if small and using ``skew_join`` otherwise."""
    materialized, is_small = measure_table(lookup)
    return (
        df.join(materialized, list(keys), how)
        if is_small
        else skew_join(df, materialized, keys, how)
    )


def join_metadata(
    df: DataFrame, metadata: DataFrame, key: str = "id", how: str = "inner"
) -> DataFrame:
    """Join separately stored descriptive or computed columns onto ``df`` by ``key``.

    Columns already in ``df`` are not taken from ``metadata``. Duplicate rows in ``df`` are preserved.
    """
    new_columns = [name for name in metadata.columns if name not in df.columns]
    return skew_join(df, metadata.select(key, *new_columns), [key], how)


def join_distinct(left: DataFrame, right: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate both sides by ``key`` and inner join them. Duplicates collapse before the shuffle, which the join reuses."""
    return left.dropDuplicates([key]).join(right.dropDuplicates([key]), key)


def enrich_report(report: DataFrame, metadata: DataFrame, key: str = "id") -> DataFrame:
    """Add metadata columns to a small report without shuffling the catalogue. Unmatched keys get nulls."""
    materialized = materialize(report)
    if not fits_broadcast(materialized.select(key)):
        return skew_join(materialized, metadata, [key], "left")
    matched_metadata = metadata.join(
        broadcast(materialized.select(key)), key, "semi"
    ).dropDuplicates([key])
    return materialized.join(matched_metadata, key, "left")
