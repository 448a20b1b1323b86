"""Cluster exact and near duplicates using Order MinHash and banded alignment.

Identical texts are deduplicated into one *node*. Nodes that share a sketch value form a *bucket*. Overlapping
buckets are grouped into a *cell*, so each text is shuffled about once, and tasks verify bounded-size *tiles* of a
cell. Tasks emit only enough edges to connect similar texts, and the clusters are the connected components.

Skew is handled without capping bucket sizes or enumerating all pairs in a bucket:

- Near duplicates share many buckets, so each node can skip some of its largest ones. This prunes the buckets that
  boilerplate fills with unrelated texts.
- A multi-tile cell is first linked within each tile, which takes linear time and merges large groups of duplicates.
- The cell is then split with an exact prefix filter, which separates texts that only share a template. In each
  subcell, only the nodes outside the largest cluster are compared with the other nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftleft,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from styledrift.llm.arrays import Words, split_batches, to_list_array
from styledrift.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_text,
    hint_shuffle_hash,
    wrap_documents,
)
from styledrift.llm.order_minhash import (
    N_SKETCHES,
    SimilarityRule,
    hash_labelled_shingles,
    compute_sketches,
    find_spanning_edges,
)
from styledrift.llm.scratch import Store, materialize_result, scratch_tables
from styledrift.operators.graph import component_labels

# Target weight per block; a tile contains one or two blocks. A text's weight is its word count plus a fixed
# overhead, which also bounds the number of texts per block.
BLOCK_WEIGHT = 400_000
_PER_TEXT_OVERHEAD = 1_000


def _sketch_documents(documents: DataFrame, width: int) -> DataFrame:
    """Return ``(rank, tie, doc_id, digest, n_words, sketch)`` for each row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.normalised(batch["text"])
            sketch_values = (
                compute_sketches(hash_labelled_shingles(words, width))
                .view(np.int64)
                .ravel()
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(words.offsets))
            )
            yield with_counts.append_column(
                "sketch",
                to_list_array(sketch_values, N_SKETCHES * np.arange(len(batch) + 1)),
            )

    with_digest = documents.withColumn("digest", unhex(sha2("text", 256)))
    schema = f"{DOC_KEY_SCHEMA}, doc_id bigint, digest binary, n_words bigint, sketch array<bigint>"
    return with_digest.mapInArrow(sketch_batches, schema)


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Keep the first document per distinct text, adding a ``node`` id in corpus order and a ``weight``."""
    deduplicated = sketches.groupBy("digest", "tie", "n_words").agg(
        *(F.min(name).alias(name) for name in ("rank", "doc_id"))
    )
    nodes = deduplicated.orderBy(*DOC_KEY).withColumn(
        "node", monotonically_increasing_id()
    )
    return nodes.withColumn("weight", col("n_words") + _PER_TEXT_OVERHEAD)


def _assign_cells(
    sketches: DataFrame, nodes: DataFrame, min_matches: int, store: Store
) -> DataFrame:
    """Return ``(cell, node, weight)`` such that any two nodes with ``min_matches`` equal sketch values share a cell."""
    non_empty_nodes = nodes.filter("n_words > 0").select(*DOC_KEY, "node")
    node_sketches = store(
        sketches.select(*DOC_KEY, "sketch")
        .dropDuplicates(list(DOC_KEY))
        .join(non_empty_nodes, list(DOC_KEY))
    )
    bucket_entries = node_sketches.select("node", explode("sketch").alias("bucket"))
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("pivot")
    )
    memberships = bucket_entries.join(store(bucket_stats.filter("size > 1")), "bucket")
    sorted_buckets = sort_array(collect_list(struct("size", "bucket", "pivot"))).alias(
        "buckets"
    )
    # Prefix filter: a matching pair's smallest shared bucket sorts before its other shared buckets in both lists,
    # so it stays in both prefixes.
    pivots = array_distinct(
        F.slice("buckets.pivot", lit(1), F.size("buckets") - (min_matches - 1))
    )
    buckets_by_node = (
        memberships.groupBy("node")
        .agg(sorted_buckets)
        .filter(F.size("buckets") >= min_matches)
    )
    members = _group_buckets_into_cells(
        store(buckets_by_node.select("node", pivots.alias("pivots")))
    )
    return members.join(nodes.select("node", "weight"), "node")


def _group_buckets_into_cells(nodes: DataFrame) -> DataFrame:
    """Return ``(cell, node)`` given each node's ``pivots``, the minimum node id in each of its buckets.

    A bucket's cell id is the minimum pivot of its own pivot node. Following only one hop prevents cells from
    merging transitively.
    """
    pivot_cells = nodes.select(
        col("node").alias("pivot"), array_min("pivots").alias("home")
    )
    assignments = nodes.select("node", explode("pivots").alias("pivot")).join(
        pivot_cells, "pivot", "left"
    )
    return assignments.select(
        coalesce("home", "pivot").alias("cell"), "node"
    ).distinct()


def _block_count(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT)


def _block_id(n_blocks_col: str, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "node"), n_blocks_col)


def _links(
    tile_assignments: DataFrame, texts: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    """Return ``(source, target)`` edges between different clusters, given ``(cell, tiles, node, component)`` rows."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = find_spanning_edges(
            tile["text"].combine_chunks(), tile["component"].to_numpy(), similarity
        )
        sources, targets = tile["node"].to_numpy()[
            np.array(edges, np.int64).reshape(-1, 2).T
        ]
        return pa.table({"source": sources, "target": targets})

    tile_rows = tile_assignments.join(texts, "node").select(
        "cell", explode("tiles").alias("tile"), "node", "component", "text"
    )
    return tile_rows.groupBy("cell", "tile").applyInArrow(
        verify_tile, "source bigint, target bigint"
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each cell into blocks with two seeds so that blocks overlap. A single-block cell is one tile."""
    tiles = array_distinct(array(_block_id("n_blocks", 1), _block_id("n_blocks", 2)))
    return members.withColumns({"tiles": tiles, "component": col("node")})


def _compare_to_templates(
    members: DataFrame, similarity: SimilarityRule, store: Store
) -> DataFrame:
    """Compute each member's ``size``, ``n_common`` (shingles shared with the cell's template) and ``probes``.

    The template is the set of shingles found in more than a quarter of the texts in one sample block. The probes
    are the smallest non-template shingles, at most one more than a near duplicate may be missing. The choice of
    template affects only performance, not the resulting edges.
    """

    def shingle_block(block: pa.Table) -> list[np.ndarray]:
        return hash_labelled_shingles(
            Words.normalised(block["text"].combine_chunks()), similarity.width
        )

    def find_template(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate(shingle_block(block)), return_counts=True
        )
        template = shingles[4 * counts > len(block)].tobytes()
        return (
            block.select(["cell", "n_blocks"])
            .slice(0, 1)
            .append_column("template", [[template]])
        )

    def compute_template_stats(block: pa.Table, template_rows: pa.Table) -> pa.Table:
        template = np.frombuffer(
            b"".join(template_rows["template"].to_pylist()), np.uint64
        )
        text_shingles = shingle_block(block)
        non_template = [
            np.sort(np.setdiff1d(shingles, template, assume_unique=True)).view(np.int64)
            for shingles in text_shingles
        ]
        sizes, n_non_template = (
            np.fromiter(map(len, arrays), np.int64)
            for arrays in (text_shingles, non_template)
        )
        probes = [
            shingles[: similarity.allowance(size) + 1]
            for shingles, size in zip(non_template, sizes)
        ]
        stats = {
            "size": sizes,
            "n_common": sizes - n_non_template,
            "probes": pa.array(probes, pa.list_(pa.int64())),
        }
        return pa.table(
            {name: block[name] for name in ("cell", "node", "component")} | stats
        )

    blocks = members.withColumn("block", _block_id("n_blocks", 1))
    samples = blocks.filter("block = 0").groupBy("cell")
    templates = store(
        samples.applyInArrow(
            find_template, "cell bigint, n_blocks bigint, template binary"
        )
    )
    block_templates = templates.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    schema = "cell bigint, node bigint, component bigint, size bigint, n_common bigint, probes array<bigint>"
    cogrouped = blocks.groupBy("cell", "block").cogroup(
        block_templates.groupBy("cell", "block")
    )
    return store(cogrouped.applyInArrow(compute_template_stats, schema))


def _split_cells(
    template_stats: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Return ``(cell, node)`` for smaller cells such that near duplicates in different clusters still share a cell.

    If two near duplicates share any non-template shingles, the smallest one is a probe for both. Otherwise, their
    similarity must come from the template alone, which can be checked from their shingle counts.
    """
    probe_entries = template_stats.select(
        "node", "component", explode("probes").alias("bucket")
    )
    spans_components = (F.min("component") != F.max("component")).alias("is_mixed")
    buckets = store(
        probe_entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), spans_components)
        .filter("is_mixed")
    )
    pivots = (
        probe_entries.join(buckets, "bucket")
        .groupBy("node")
        .agg(collect_set("pivot").alias("pivots"))
    )

    n_common = col("n_common") + 1e-9
    size = col("size")
    mostly_template = template_stats.filter(n_common >= threshold * size)
    min_sizes = store(
        mostly_template.groupBy("cell").agg(F.min(size).alias("smallest"))
    )
    template_candidates = mostly_template.join(min_sizes, "cell").filter(
        n_common >= threshold * (size + col("smallest") - n_common)
    )
    return _group_buckets_into_cells(store(pivots)).union(
        template_candidates.select(-1 - col("cell"), "node")
    )


def _build_remaining_tiles(labelled_members: DataFrame, store: Store) -> DataFrame:
    """Assign tiles so that each node outside its cell's largest cluster is compared with all other nodes in the cell."""
    cluster_weights = labelled_members.groupBy("cell", "component").agg(
        F.sum("weight").alias("weight")
    )
    cells = cluster_weights.groupBy("cell").agg(
        max_by("component", "weight").alias("largest"),
        _block_count(F.sum("weight") - F.max("weight")).alias("n_outer"),
        _block_count(F.max("weight")).alias("n_inner"),
    )
    in_largest_cluster = col("component") == col("largest")
    block = when(
        in_largest_cluster, col("n_outer") + _block_id("n_inner", 3)
    ).otherwise(_block_id("n_outer", 3))
    n_paired_blocks = col("n_outer") + when(in_largest_cluster, 0).otherwise(
        col("n_inner")
    )
    tiles = transform(
        sequence(lit(0), n_paired_blocks - 1),
        lambda other_block: shiftleft(least(block, other_block), 32)
        + greatest(block, other_block),
    )
    return labelled_members.join(store(cells.filter("n_outer > 0")), "cell").withColumn(
        "tiles", tiles
    )


def _find_components(
    documents: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    similarity: SimilarityRule,
    store: Store,
) -> DataFrame:
    """Return ``(node, component)`` for the nodes that have a near duplicate."""
    cell_sizes = members.groupBy("cell").agg(
        count("*").alias("n"), _block_count(F.sum("weight")).alias("n_blocks")
    )
    cells = store(cell_sizes.filter("n > 1"))
    candidate_nodes = nodes.join(members, "node", "semi").select(*DOC_KEY, "node")
    texts = store(
        documents.join(hint_shuffle_hash(candidate_nodes), list(DOC_KEY))
        .dropDuplicates(list(DOC_KEY))
        .select("node", "text")
    )
    members = members.join(cells, "cell")

    components = component_labels(
        store(_links(_build_initial_tiles(members), texts, similarity))
    )
    if cells.filter("n_blocks > 1").isEmpty():
        return components
    labelled_nodes = nodes.join(components, "node", "left").selectExpr(
        "node", "weight", "nvl(component, node) AS component"
    )
    large_cell_members = members.filter("n_blocks > 1").select(
        "cell", "n_blocks", "node"
    )
    labels = store(labelled_nodes.join(large_cell_members, "node", "semi"))
    template_stats = _compare_to_templates(
        large_cell_members.join(labels, "node").join(texts, "node"), similarity, store
    )
    subcells = store(
        _split_cells(template_stats, similarity.threshold, store).join(labels, "node")
    )
    new_edges = store(
        _links(_build_remaining_tiles(subcells, store), texts, similarity)
    )
    return (
        components
        if new_edges.isEmpty()
        else component_labels(new_edges.union(components))
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityRule) -> DataFrame:
    """Return the output of ``cluster_near_duplicates`` plus the ``DOC_KEY`` columns."""
    documents = select_keyed_text(docs)
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        sketches = store(_sketch_documents(documents, similarity.width))
        nodes = store(_build_nodes(sketches))
        members = store(_assign_cells(sketches, nodes, similarity.min_matches, store))
        components = _find_components(documents, nodes, members, similarity, store)

        canonical_ids = nodes.select(
            col("node").alias("component"), col("doc_id").alias("leader_id")
        )
        duplicates = components.filter("node != component").join(
            canonical_ids, "component"
        )
        is_canonical = col("component").isNull()
        clusters_by_digest = nodes.join(duplicates, "node", "left").select(
            "digest",
            when(is_canonical, col("doc_id"))
            .otherwise(col("leader_id"))
            .alias("class_id"),
            when(is_canonical, col("rank")).alias("kept_rank"),
        )
        clustered = sketches.select(*DOC_KEY, "doc_id", "digest").join(
            clusters_by_digest, "digest"
        )
        return materialize_result(
            clustered.select(
                *DOC_KEY, "doc_id", "class_id", expr("rank <=> kept_rank AS kept")
            ),
            "classes",
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster exact and near duplicates, returning ``(doc_id, class_id, kept)`` for every row.

    A cluster contains all documents transitively connected by exact or near-duplicate matches. ``class_id`` is the
    cluster's smallest id, and that document is marked ``kept``. The threshold is inclusive, and texts are not
    truncated. Null text is treated as empty, and texts without words match only exact duplicates. Duplicate rows
    count as one document. Different texts with the same id are ordered by hash, and null ids sort last.
    """
    return _cluster_documents(docs, similarity).drop(*DOC_KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``cluster_near_duplicates`` cluster, preserving all columns."""
    canonical_keys = (
        _cluster_documents(docs, similarity).filter("kept").select(*DOC_KEY).distinct()
    )
    return (
        wrap_documents(docs)
        .join(hint_shuffle_hash(canonical_keys), list(DOC_KEY), "semi")
        .dropDuplicates(list(DOC_KEY))
        .select("document.*")
    )
