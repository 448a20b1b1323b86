"""Salt heavily duplicated rows to spread them across tasks, independently of input partitioning and task retries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, xxhash64

from styledrift.operators.joins import broadcast_if_small

COPIES_PER_PART = 1_000


def salt_duplicate_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Add a zero-based salt column, ``part``, so that at most ``COPIES_PER_PART`` identical rows share each value.

    Hashing cannot distinguish identical rows, so they are counted with map-side partial aggregation and then
    exploded back out for each salt value. Only rows with hot keys are shuffled, and hot key detection reads only
    the id column.
    """
    hashed_df = df.withColumn("id_hash", xxhash64(id_column))
    hot_keys_df = broadcast_if_small(
        hashed_df.groupBy("id_hash").count().filter(col("count") > COPIES_PER_PART)
    )
    default_salt = lit(0).cast("bigint").alias("part")
    if hot_keys_df.isEmpty():
        return df.select("*", default_salt)
    counts_df = (
        hashed_df.join(hot_keys_df, "id_hash", "semi")
        .groupBy(*hashed_df.columns)
        .count()
    )
    salted_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, (count - 1) DIV {COPIES_PER_PART})) AS part"
    )
    n_copies = least(lit(COPIES_PER_PART), col("count") - COPIES_PER_PART * col("part"))
    repartitioned_df = salted_df.repartition(
        xxhash64(struct(*df.columns).cast("string"), "part")
    )
    exploded_df = repartitioned_df.withColumn(
        "copy", explode(sequence(lit(1), n_copies))
    ).select(*df.columns, "part")
    return (
        hashed_df.join(hot_keys_df, "id_hash", "anti")
        .select(*df.columns, default_salt)
        .union(exploded_df)
    )
