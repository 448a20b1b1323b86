from collections import Counter

from pyspark.sql.functions import expr, spark_partition_id

from styledrift.llm import copies
from styledrift.llm.copies import salt_duplicate_rows


def test_salting_preserves_duplicates_and_limits_rows_per_salt(frame, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_PART", 3)
    counts = {(1, "a"): 7, (1, "b"): 1, (2, "a"): 3, (None, None): 6, (None, ""): 2}
    df = frame(list(Counter(counts).elements()), "doc_id bigint, text string")
    salted_df = salt_duplicate_rows(
        df.withColumn("tags", expr("map('kind', text)")), "doc_id"
    )
    expected = Counter(
        (*row, i // 3) for row, count in counts.items() for i in range(count)
    )
    assert Counter(map(tuple, salted_df.drop("tags").collect())) == expected


def test_salting_spreads_duplicates_across_partitions(spark, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    salted_df = salt_duplicate_rows(
        spark.range(200_000).selectExpr("7 AS doc_id"), "doc_id"
    )
    partition_sizes = [
        row["count"]
        for row in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 50_000
