"""Per-genre views of tracks: each track counts once for each of its tags."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    desc,
    explode,
    lit,
    nullif,
)

from styledrift.functions.parsing import parse_list
from styledrift.operators.joins import lookup_join, skew_join_parts
from styledrift.operators.ranking import top_n_per_group
from styledrift.sources.workspace import materialize


def explode_tags(
    genres: DataFrame, column: str = "genres", key: str = "id"
) -> DataFrame:
    """Explode parseable tag lists into ``(key, tag)`` rows, skipping null keys. Duplicates are kept."""
    return genres.filter(col(key).isNotNull()).select(
        key, explode(parse_list(column)).alias("tag")
    )


def join_tags(
    tracks: DataFrame,
    genres: DataFrame,
    column: str = "genres",
    key: str = "id",
    with_totals: bool = False,
) -> DataFrame:
    """Join ``tracks`` to their parseable tag lists, returning one deduplicated row per track and ``tag``.

    The lists are shuffled as strings and exploded after the join, where deduplication needs no further shuffle.
    ``with_totals`` adds a row with a null tag for every tagged track, so that grouping by tag also counts tracks.
    """
    tags = parse_list(column)
    if with_totals:
        tags = array_append(nullif(tags, array()), lit(None).cast("string"))
    joined_parts = skew_join_parts(genres.select(key, column), tracks, [key])
    exploded_parts = (
        part.select(*tracks.columns, explode(tags).alias("tag")).distinct()
        for part in joined_parts
    )
    return reduce(DataFrame.union, exploded_parts)


def get_top_tags_by_label(
    labelled: DataFrame, genres: DataFrame, label: str = "cluster", n: int = 10
) -> DataFrame:
    """Return the ``n`` most common tags among the tagged tracks of each label.

    ``share`` is the fraction of those tracks that have the tag, and ``lift`` is its ratio to the same fraction
    across all labels.
    """
    tagged = join_tags(labelled.select("id", label), genres, with_totals=True)
    counts = materialize(tagged.groupBy(label, "tag").agg(count("*").alias("n_tracks")))
    label_sizes = counts.filter("tag IS NULL").selectExpr(
        label, "n_tracks AS size", "sum(n_tracks) OVER () AS total"
    )
    share = col("n_tracks") / col("size")
    base_rate = F.sum("n_tracks").over(Window.partitionBy("tag")) / col("total")
    tag_stats = lookup_join(
        counts.filter("tag IS NOT NULL"), label_sizes, [label]
    ).select(
        label,
        "tag",
        "n_tracks",
        share.alias("share"),
        (share / base_rate).alias("lift"),
    )
    return top_n_per_group(tag_stats, [label], [desc("n_tracks"), "tag"], n)
