"""Tiled pairwise comparison within buckets of any size, with bounded task size and without a row per pair.

Members are ``(bucket, node, clan, load)`` rows, where ``clan`` identifies a cluster of already matched members.
Each bucket is hash-partitioned into blocks of about ``capacity`` load, and a tile is a pair of blocks. Blocks of a
bucket's largest cluster are never paired with each other, so one huge near-duplicate cluster takes linear work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ballotlens.llm.frames import materialize

TILE = ("bucket", "low_block", "high_block")


def find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return buckets that span multiple clusters, with their ``total`` load and ``largest`` cluster (load and id).

    Buckets with identical members are deduplicated, keeping the lowest bucket id.
    """
    clusters_df = members.groupBy("bucket", "clan").agg(
        F.sum("load").alias("load"), bit_xor(xxhash64("node")).alias("roster")
    )
    buckets_df = clusters_df.groupBy("bucket").agg(
        count("*").alias("clans"),
        F.sum("load").alias("total"),
        F.max(struct("load", "clan")).alias("largest"),
        bit_xor("roster").alias("roster"),
    )
    by_membership = buckets_df.where(col("clans") > 1).groupBy(
        "roster", "total", "largest"
    )
    return materialize(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("roster")
    )


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Return one row per member and tile.

    Members of different clusters are compared in one tile of their lowest common bucket.
    """
    skewed_load = when(col("largest.load") > capacity, col("largest.load")).otherwise(0)
    n_skewed_blocks = ceil(skewed_load / capacity)
    n_regular_blocks = ceil((col("total") - skewed_load) / capacity)
    in_skewed_cluster = (skewed_load > 0) & (col("clan") == col("largest.clan"))
    node_hash = xxhash64("node")
    block = when(
        in_skewed_cluster, n_regular_blocks + pmod(node_hash, n_skewed_blocks)
    ).otherwise(pmod(node_hash, n_regular_blocks))
    partner_blocks = sequence(
        lit(0),
        n_regular_blocks + when(in_skewed_cluster, 0).otherwise(n_skewed_blocks) - 1,
    )
    exploded_df = members.join(find_multi_cluster_buckets(members), "bucket").select(
        "bucket",
        "node",
        "clan",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    tile_columns = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return exploded_df.withColumns(tile_columns).drop("partner")


def tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each cross-cluster pair once."""
    block_ids = tile["block"].to_numpy()
    cluster_ids = tile["clan"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    pair_mask = cluster_ids[left, None] != cluster_ids[right]
    return left, right, np.triu(pair_mask, 1) if low == high else pair_mask
