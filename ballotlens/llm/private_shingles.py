"""Count the shingles of each text that occur in no other cluster.

Texts are hash-partitioned into blocks. Each block looks up every distinct shingle once, however many of its texts
contain it, and requests and responses are shuffled as arrays. This keeps very common shingles from becoming hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64, zeroifnull

from ballotlens.llm.frames import materialize
from ballotlens.llm.words import lengths_to_offsets
from ballotlens.runtime import get_shuffle_partitions

SHINGLES_PER_TASK = 1_000_000
MULTIPLE_CLUSTERS = -1


def count_exclusive_shingles(
    texts: DataFrame, shingle_fn: Callable[[pa.Scalar], np.ndarray]
) -> DataFrame:
    """Count each text's shingles that are exclusive to its cluster.

    Takes ``(node, clan, length, words)`` and returns ``(node, length, n_private)``. The cluster ids in ``clan``
    must be non-negative.
    """
    (total_shingles,) = texts.agg(zeroifnull(F.sum("length"))).first()
    n_partitions = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(total_shingles / SHINGLES_PER_TASK),
    )

    def explode_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles = [shingle_fn(words).view(np.int64) for words in block["words"]]
        return np.concatenate(shingles), np.repeat(
            np.arange(len(block)), list(map(len, shingles))
        )

    def build_requests(block: pa.Table) -> pa.Table:
        shingles, text_indices = explode_shingles(block)
        clusters = _find_exclusive_clusters(
            shingles, block["clan"].to_numpy()[text_indices]
        )
        distinct, first_indices = np.unique(shingles, return_index=True)
        requests = _group_by_key(
            "part",
            distinct % n_partitions,
            shingles=distinct,
            clans=clusters[first_indices],
        )
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def resolve_requests(requests: pa.Table) -> pa.Table:
        shingles, clusters = (
            pc.list_flatten(requests[name]).to_numpy() for name in ("shingles", "clans")
        )
        block_ids = np.repeat(
            requests["block"].to_numpy(),
            pc.list_value_length(requests["shingles"]).to_numpy(),
        )
        is_shared = _find_exclusive_clusters(shingles, clusters) == MULTIPLE_CLUSTERS
        return _group_by_key("block", block_ids[is_shared], common=shingles[is_shared])

    def count_exclusive(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, text_indices = explode_shingles(block)
        is_exclusive = ~np.isin(
            shingles, pc.list_flatten(responses["common"]).to_numpy()
        )
        counts = np.bincount(text_indices[is_exclusive], minlength=len(block))
        return block.select(["node", "length"]).append_column(
            "n_private", pa.array(counts)
        )

    blocks = materialize(
        texts.withColumn("block", pmod(xxhash64("node"), lit(n_partitions)))
    ).groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, "part long, shingles array<long>, clans array<long>, block long"
    )
    responses = materialize(
        requests.groupBy("part").applyInArrow(
            resolve_requests, "block long, common array<long>"
        )
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        count_exclusive, "node long, length long, n_private long"
    )


def _find_exclusive_clusters(shingles: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Return each entry's cluster id, or ``MULTIPLE_CLUSTERS`` if its shingle occurs in more than one cluster."""
    _, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    return np.where(
        np.bincount(inverse, clusters != clusters[first_indices][inverse])[inverse] > 0,
        MULTIPLE_CLUSTERS,
        clusters,
    )


def _group_by_key(key_name: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per distinct key, collecting each column's values into an array."""
    order = np.argsort(keys, kind="stable")
    distinct, counts = np.unique(keys, return_counts=True)
    offsets = lengths_to_offsets(counts).astype(np.int32)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, column[order])
        for name, column in columns.items()
    }
    return pa.table({key_name: distinct, **arrays})
