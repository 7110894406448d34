"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector gets a signature of its nearest pivots and is added to their inverted lists. Within a list, pairs that
share enough pivots are verified by cosine similarity. Tasks return link counts and a spanning forest, never the pairs.

Large duplicate groups take linear time. Identical vectors collapse into one weighted point. Vectors close enough to
a common centre to be linked by the triangle inequality form a dense cluster, whose internal links are counted without
pairwise comparison. Vectors are stored once and shuffled only to their inverted lists; results are joined back to
the input rows on a 128-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from ballotlens.functions.hashing import seeded_hash
from ballotlens.llm.frames import materialize
from ballotlens.llm.graph import component_roots, relabel
from ballotlens.llm.pivot_index import PivotIndex, normalize_rows
from ballotlens.llm.tiles import TILE, assign_tiles, tile_pairs
from ballotlens.operators.joins import collect_small

DEFAULT_INDEX = PivotIndex()
BLOCK_VECTORS = 1024
# Number of vectors sampled to find dense cluster centres. No other vectors are collected to the driver.
DENSE_CLUSTER_SAMPLE_SIZE = 2048
COMPONENTS_PER_BATCH = 1 << 21


def find_similar_vectors(
    vectors: DataFrame,
    index: PivotIndex = DEFAULT_INDEX,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    min_cluster_size: int = 256,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Vectors are compared in double precision, and only if they share a dimension and a non-null label; without a
    ``label_col`` labels are ignored. Null, empty and zero vectors, and those with a null or non-finite element, have
    no links. Duplicate rows link to each other and get the same result, and null ids sort last. Other columns are
    ignored, and empty input gives empty output. As an optimization, dense clusters of at least ``min_cluster_size``
    vectors skip pairwise comparison between their members.
    """
    vector = col(vector_col)
    label = col(label_col) if label_col else lit(0)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_usable = (
        label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    ).eqNullSafe(True)
    blocking_key = struct(label.alias("label"), size(vector).alias("dimension"))
    input_df = vectors.select(id_col, blocking_key, vector, is_usable).toDF(
        "id", "space", "vector", "is_usable"
    )
    hash_parts = (
        seeded_hash(part, index.seed, struct("space", "vector")).alias(part)
        for part in ("high", "low")
    )
    valid_df = input_df.where("is_usable").withColumn(
        "fingerprint", struct(*hash_parts)
    )
    duplicate_groups = valid_df.groupBy("fingerprint", "space", "vector")
    distinct_df = duplicate_groups.agg(
        F.min("id").alias("first_id"), count("*").alias("weight")
    )
    points = materialize(distinct_df.withColumn("node", monotonically_increasing_id()))

    signatures_df = _compute_signatures(points, index, min_cluster_size)
    links = _find_intra_cluster_links(signatures_df).unionByName(
        _find_inter_cluster_links(signatures_df, points, index, block_vectors)
    )
    results = _summarize_links(points, materialize(links, compact_by="node"))

    valid_results = valid_df.join(results, "fingerprint").select(
        "id", "n_links", "component_id"
    )
    invalid_results = input_df.where(~col("is_usable")).select(
        "id", lit(0).alias("n_links"), col("id").alias("component_id")
    )
    is_canonical = col("id").eqNullSafe(col("component_id"))
    return (
        valid_results.unionByName(invalid_results)
        .withColumn("kept", is_canonical)
        .withColumnRenamed("id", id_col)
    )


def _summarize_links(points: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(fingerprint, n_links, component_id)`` for each point."""
    roots = component_roots(
        links.select(col("node").alias("a"), col("partner").alias("b"))
    )
    link_counts = points.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = col("weight") - 1 + zeroifnull("links")
    members = link_counts.select(
        "fingerprint", "first_id", n_links.alias("n_links"), col("node").alias("group")
    )
    members = materialize(relabel(members, "group", roots))
    components = materialize(
        members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    return members.join(components, "group").select(
        "fingerprint", "n_links", "component_id"
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def _group_by_dimension(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[pa.RecordBatch | pa.Table, np.ndarray]]:
    """Yield the rows and their unit vectors for each vector dimension."""
    dimensions = pc.list_value_length(batch["vector"])
    for dimension in pc.unique(dimensions):
        group = batch.filter(pc.equal(dimensions, dimension))
        yield group, normalize_rows(_to_matrix(group["vector"]).astype(np.float64))


def _compute_signatures(
    points: DataFrame, index: PivotIndex, min_cluster_size: int
) -> DataFrame:
    """Return ``(node, space, weight, signature, clan)``; ``clan`` is a negative dense cluster id, or the node id."""
    max_space_sizes = (
        points.groupBy("space").count().groupBy("space.dimension").agg(F.max("count"))
    )
    pivot_counts = {
        dim: index.pivot_count(dim, n_rows)
        for dim, n_rows in collect_small(max_space_sizes, "vector lengths")
    }
    sample = (
        points.select("vector")
        .orderBy(seeded_hash("crowds", index.seed, col("vector")))
        .limit(DENSE_CLUSTER_SAMPLE_SIZE)
    )
    min_samples = (
        min_cluster_size
        * DENSE_CLUSTER_SAMPLE_SIZE
        / max(points.count(), DENSE_CLUSTER_SAMPLE_SIZE)
    )
    centres = {
        vectors.shape[1]: index.crowd_centres(vectors, min_samples)
        for _, vectors in _group_by_dimension(sample.toArrow())
    }

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, unit_vectors in _group_by_dimension(batch):
                dimension = unit_vectors.shape[1]
                signatures = index.signatures(
                    unit_vectors, index.pivots(dimension, pivot_counts[dimension])
                )
                centre_indices = index.crowd_of(
                    unit_vectors, centres.get(dimension, unit_vectors[:0])
                )
                cluster_ids = pa.array(
                    np.where(
                        centre_indices >= 0,
                        -1 - centre_indices,
                        group["node"].to_numpy(),
                    )
                )
                with_signatures = group.drop_columns("vector").append_column(
                    "signature", pa.array(list(signatures))
                )
                yield with_signatures.append_column("clan", cluster_ids)

    added_columns = {
        "signature": lit(None).cast("array<int>"),
        "clan": lit(None).cast("long"),
    }
    input_df = points.select("node", "space", "weight", "vector")
    return materialize(
        input_df.mapInArrow(
            add_signatures, input_df.drop("vector").withColumns(added_columns).schema
        )
    )


def _find_intra_cluster_links(signatures_df: DataFrame) -> DataFrame:
    """Return ``(node, links, partner)`` for each member of a dense cluster."""
    members = signatures_df.where(col("clan") < 0)
    clusters = members.groupBy("space", "clan").agg(
        F.sum("weight").alias("total"), F.min("node").alias("partner")
    )
    n_links = col("total") - col("weight")
    return members.join(materialize(clusters), ["space", "clan"]).select(
        "node", n_links.alias("links"), "partner"
    )


def _find_inter_cluster_links(
    signatures_df: DataFrame, points: DataFrame, index: PivotIndex, block_vectors: int
) -> DataFrame:
    """Return ``(node, links, partner)`` per tile: each node's count of linked rows and its local component root."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right, candidate_mask = tile_pairs(tile)
        signatures = _to_matrix(tile["signature"])
        candidate_mask &= index.candidates(
            tile["bucket"][0]["pivot"].as_py(), signatures[left], signatures[right]
        )
        rows, columns = np.nonzero(candidate_mask)
        src, dst = _verify_pairs(tile, left[rows], right[columns], index.threshold)
        nodes = tile["node"].to_numpy()
        weights = tile["weight"].to_numpy()
        n_links = np.bincount(src, weights[dst], len(tile)) + np.bincount(
            dst, weights[src], len(tile)
        )
        roots = nodes[_connected_components(len(tile), src, dst)]
        return pa.table(
            {"node": nodes, "links": n_links.astype(np.int64), "partner": roots}
        ).filter(n_links > 0)

    postings = signatures_df.select(
        "node",
        "clan",
        "space",
        explode(F.slice("signature", 1, index.posted)).alias("pivot"),
    )
    members = postings.select(
        struct("space", "pivot").alias("bucket"), "node", "clan", lit(1).alias("load")
    )
    node_data = signatures_df.select("node", "weight", "signature").join(
        points.select("node", "vector"), "node"
    )
    tiles = assign_tiles(members, block_vectors).join(node_data, "node")
    return tiles.groupBy(*TILE).applyInArrow(
        search_tile, "node long, links long, partner long"
    )


def _verify_pairs(
    tile: pa.Table, src: np.ndarray, dst: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors = normalize_rows(_to_matrix(tile["vector"]).astype(np.float64))
    is_linked = np.zeros(len(src), bool)
    batch_size = max(1, COMPONENTS_PER_BATCH // unit_vectors.shape[1])
    for start in range(0, len(src), batch_size):
        batch = slice(start, start + batch_size)
        is_linked[batch] = (
            np.einsum("ij,ij->i", unit_vectors[src[batch]], unit_vectors[dst[batch]])
            >= threshold
        )
    return src[is_linked], dst[is_linked]


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's component root for a graph that fits in a single task's memory."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
