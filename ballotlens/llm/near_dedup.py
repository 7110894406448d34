"""Near-duplicate detection with Order MinHash, verified by banded alignment.

Texts with a matching sketch share a bucket. The resulting groups are identical to those from aligning every pair
in every bucket, but take far fewer comparisons:

1. Merge texts with the same word sequence into one node.
2. Align each node with one leader, a central member of its buckets. This clusters most near duplicates.
3. Prune nodes from hot buckets if too few of their shingles occur outside their own cluster. This empties the
   buckets created by frequently quoted passages.
4. Compare the remaining nodes across clusters, one tile at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    mode,
    monotonically_increasing_id,
    struct,
)

from ballotlens.llm.frames import (
    document_key,
    select_canonical_documents,
    valid_utf8_text,
    materialize,
    replicate_documents,
)
from ballotlens.llm.graph import component_roots, relabel, tree_roots
from ballotlens.llm.order_minhash import OrderMinHash, with_occurrence_labels
from ballotlens.llm.private_shingles import count_exclusive_shingles
from ballotlens.llm.tiles import (
    TILE,
    assign_tiles,
    tile_pairs,
    find_multi_cluster_buckets,
)
from ballotlens.llm.words import Words, fold_unicode, text_slices

DEFAULT_METHOD = OrderMinHash()
BLOCK_TEXTS = 256
# A text's load is its shingle count, floored at this value to bound both the shingles and the texts per block.
MIN_LOAD = 1024
# A bucket is hot if its load exceeds this fraction of a block's capacity.
HOT_BUCKET_SHARE = 0.25
OVERLAP_COLUMNS = 4096

Batches = Iterable[pa.RecordBatch]


def find_near_duplicates(
    documents: DataFrame,
    method: OrderMinHash = DEFAULT_METHOD,
    id_col: str = "doc_id",
    text_col: str = "text",
    texts_per_block: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``(key, keep_id, group_size, kept)`` per document, keeping the smallest id in each group.

    A group is a connected component of near-duplicate pairs. Whole texts are compared, ignoring case and
    punctuation. Texts without words match only identical texts, and null equals empty. Null ids sort last.
    Rows with the same id and text count as one document. Other columns are ignored; empty input gives empty output.
    ``texts_per_block`` sizes the tasks that compare large buckets and does not affect the result.
    """
    keyed = documents.select(
        document_key(id_col, text_col), valid_utf8_text(text_col).alias("text")
    )
    schema = f"key {keyed.schema['key'].dataType.simpleString()}, digest binary, length long, sketches array<long>"
    sketched = materialize(
        keyed.mapInArrow(partial(_compute_sketches, method), schema), compact_by="key"
    )
    deduplicated = sketched.groupBy("digest").agg(
        *(first(name).alias(name) for name in ("key", "length", "sketches"))
    )
    nodes = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))

    capacity = texts_per_block * MIN_LOAD
    candidates = _find_candidates(nodes)
    sequences = _word_sequences(keyed, nodes.join(candidates, "node", "semi"))
    clusters = tree_roots(_link_to_leaders(method, candidates, sequences))
    members = _bucket_members(candidates, sequences, clusters, capacity)
    remaining_members = _prune_hot_buckets(
        method, members, sequences, HOT_BUCKET_SHARE * capacity
    )
    tiles = (
        assign_tiles(remaining_members, capacity).join(sequences, "node").groupBy(*TILE)
    )
    edges = tiles.applyInArrow(
        lambda tile: _link_clusters(method, tile), "a long, b long"
    )

    groups = nodes.select("digest", col("node").alias("group"))
    groups = relabel(
        relabel(groups, "group", clusters), "group", component_roots(edges)
    )
    canonical_key = min_by("key", struct(col("key.id").isNull(), "key"))
    return select_canonical_documents(
        sketched.join(groups, "digest").select("key", "group"), canonical_key
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: OrderMinHash = DEFAULT_METHOD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps from each group, with all columns unchanged."""
    dedup_results = find_near_duplicates(documents, method, id_col, text_col)
    return replicate_documents(documents, dedup_results, col("kept"), id_col, text_col)


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the word hashes of each text. A text without words is hashed whole, as a single word."""
    words = Words(fold_unicode(texts))
    word_hashes = np.split(words.hashes(), words.bounds[1:-1])
    for row in np.flatnonzero(words.counts == 0):
        word_hashes[row] = np.frombuffer(
            hashlib.blake2b(texts[row].as_buffer(), digest_size=8).digest(), np.uint64
        )
    return word_hashes


def _compute_sketches(
    method: OrderMinHash, batches: Batches
) -> Iterator[pa.RecordBatch]:
    orderings = method.orderings()
    for batch in text_slices(batches):
        word_hashes = _hash_words(batch["text"])
        shingles = [method.shingles(words) for words in word_hashes]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": [
                    hashlib.blake2b(words, digest_size=16).digest()
                    for words in word_hashes
                ],
                "length": [len(sequence) for sequence in shingles],
                "sketches": [
                    method.sketch(sequence, orderings).view(np.int64)
                    for sequence in shingles
                ],
            }
        )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with the shared ``buckets`` and their total size as ``centrality``."""
    postings = nodes.select("node", explode("sketches").alias("bucket"))
    shared_buckets = materialize(
        postings.groupBy("bucket").count().where(col("count") > 1)
    )
    per_node = postings.join(shared_buckets, "bucket").groupBy("node")
    return materialize(
        per_node.agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )


def _word_sequences(keyed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(node, length, sketches, words)`` for verification, with ``words`` encoded as 32-bit hashes."""

    def encode_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = [
                hashes.astype(np.uint32).tobytes()
                for hashes in _hash_words(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "words", pa.array(words, pa.binary())
            )

    texts = (
        keyed.dropDuplicates(["key"])
        .join(nodes, "key")
        .select("node", "length", "sketches", "text")
    )
    encoded = texts.mapInArrow(
        encode_words, "node long, length long, sketches array<long>, words binary"
    )
    return materialize(encoded, compact_by="node")


def _compute_shingles(method: OrderMinHash, words: pa.BinaryScalar) -> np.ndarray:
    return method.shingles(np.frombuffer(words.as_buffer(), np.uint32))


def _link_to_leaders(
    method: OrderMinHash, candidates: DataFrame, sequences: DataFrame
) -> DataFrame:
    """Return verified edges from each node to its most frequent bucket leader.

    A leader always ranks higher by ``(centrality, node)``, so the edges form a forest.
    """

    def verify_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["words"], batch["parent_words"])
            is_match = [
                method.are_near(
                    _compute_shingles(method, child), _compute_shingles(method, parent)
                )
                for child, parent in pairs
            ]
            yield batch.select(["node", "parent"]).filter(
                pa.array(is_match, pa.bool_())
            )

    members = candidates.select(
        "node", "centrality", explode("buckets").alias("bucket")
    )
    leaders = materialize(
        members.groupBy("bucket").agg(
            max_by("node", struct("centrality", "node")).alias("parent")
        )
    )
    followers = members.join(leaders, "bucket").where(col("node") != col("parent"))
    parents = followers.groupBy("node").agg(
        mode("parent", deterministic=True).alias("parent")
    )
    words = sequences.select("node", "words")
    pairs = parents.join(words, "node").join(
        words.toDF("parent", "parent_words"), "parent"
    )
    return pairs.mapInArrow(verify_pairs, "node long, parent long")


def _bucket_members(
    candidates: DataFrame, sequences: DataFrame, clusters: DataFrame, capacity: int
) -> DataFrame:
    """Return ``(bucket, node, clan, load)`` for each node and shared bucket, where ``clan`` is the cluster id."""
    loads = sequences.select(
        "node", least(greatest("length", lit(MIN_LOAD)), lit(capacity)).alias("load")
    )
    clustered = materialize(
        relabel(
            candidates.join(loads, "node").withColumn("clan", col("node")),
            "clan",
            clusters,
        )
    )
    return clustered.select(explode("buckets").alias("bucket"), "node", "clan", "load")


def _prune_hot_buckets(
    method: OrderMinHash,
    members: DataFrame,
    sequences: DataFrame,
    load_threshold: float,
) -> DataFrame:
    """Remove nodes from hot buckets if they cannot match any hot-bucket node in another cluster.

    Each labelled shingle exclusive to a node's cluster adds one edit to any such alignment.
    """
    buckets = find_multi_cluster_buckets(members).select(
        "bucket", (col("total") > load_threshold).alias("crowded")
    )
    unresolved = materialize(members.join(buckets, "bucket"))
    hot_nodes = (
        unresolved.where("crowded")
        .select("node", "clan")
        .distinct()
        .join(sequences.drop("sketches"), "node")
    )
    exclusive_counts = count_exclusive_shingles(
        hot_nodes,
        lambda words: with_occurrence_labels(_compute_shingles(method, words)),
    )
    unmatchable = exclusive_counts.where(
        col("n_private") > ceil((1 - method.threshold) * col("length"))
    )
    retained = unresolved.where("crowded").join(unmatchable, "node", "anti")
    return materialize(
        unresolved.where("NOT crowded").unionByName(retained).drop("crowded")
    )


def _link_clusters(method: OrderMinHash, tile: pa.Table) -> pa.Table:
    """Return edges between a tile's clusters that give the same connectivity as all its near-duplicate pairs.

    Each pair is compared only in its lowest common bucket.
    """
    left, right, candidate_mask = tile_pairs(tile)
    sketches = (
        tile["sketches"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    is_lower = sketches[left, None] < tile["bucket"][0].as_py()
    candidate_mask &= ~((sketches[left, None] == sketches[right]) & is_lower).any(
        axis=2
    )
    clusters = tile["clan"].to_numpy().copy()
    edges = []
    if candidate_mask.any():
        shingles = [_compute_shingles(method, words) for words in tile["words"]]
        lengths = tile["length"].to_numpy()
        max_lengths = np.maximum(lengths[left, None], lengths[right])
        candidate_mask &= _count_shared_shingles(
            shingles, left, right
        ) >= max_lengths - method.allowed_edits(max_lengths)
        for row, row_mask in zip(left, candidate_mask):
            for other in right[row_mask & (clusters[right] != clusters[row])]:
                if clusters[other] != clusters[row] and method.are_near(
                    shingles[row], shingles[other]
                ):
                    edges.append((clusters[row], clusters[other]))
                    clusters[clusters == clusters[other]] = clusters[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _count_shared_shingles(
    shingles: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the labelled shingles shared by each pair of left and right texts."""
    text_indices = np.repeat(
        np.arange(len(shingles)), [len(sequence) for sequence in shingles]
    )
    labelled = np.concatenate(
        [with_occurrence_labels(sequence) for sequence in shingles]
    )
    order = np.argsort(labelled)
    _, doc_freqs = np.unique(labelled[order], return_counts=True)
    text_indices = text_indices[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(doc_freqs), OVERLAP_COLUMNS):
        chunk = slice(*np.searchsorted(columns, (start, start + OVERLAP_COLUMNS)))
        incidence = np.zeros(
            (len(shingles), min(OVERLAP_COLUMNS, len(doc_freqs) - start)), np.float32
        )
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
