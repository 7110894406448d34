"""Scoring, feature importance and decision paths for a random forest stored as a table of nodes.

Each node row has ``tree_id``, ``node_no``, ``feature_idx``, ``threshold``, ``n_lost`` and ``n_won``.
The root is node 1. A value at or below the threshold goes from node n to 2n, any other to 2n + 1.
A ``feature_idx`` of -1 marks a leaf.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    first,
    greatest,
    lit,
    product,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from ballotlens.domain import KEY
from ballotlens.functions.matrices import to_lists, to_matrix
from ballotlens.functions.numeric import predicted_class, ratio
from ballotlens.operators.joins import split_into_chunks
from ballotlens.runtime import checkpoint, pickle_module_by_value
from ballotlens.sources.tables import inline_table

pickle_module_by_value(__name__)

ROOT = 1
LEAF = -1
# Each executor receives about 35 bytes per node for scoring, and about 300 per leaf for explanations.
NODES_PER_CHUNK = 2_000_000
LEAVES_PER_CHUNK = 100_000
LEAVES_PER_BLOCK = 64

# Computes the contribution of a subset of leaves: attributions per row and feature, a constant term, and ``p1``.
Explainer = Callable[
    [np.ndarray, Iterator[pa.RecordBatch], int],
    tuple[np.ndarray, np.ndarray, np.ndarray],
]


def count_nodes(nodes: DataFrame) -> tuple[int, int, int]:
    """Return the tree, node and leaf counts."""
    counts = nodes.agg(
        count_if(col("node_no") == ROOT),
        count("*"),
        count_if(col("feature_idx") == LEAF),
    )
    n_trees, n_nodes, n_leaves = counts.first()
    if not n_trees:
        raise ValueError("The forest has no trees.")
    return n_trees, n_nodes, n_leaves


def score_with_forest(
    df: DataFrame, nodes: DataFrame, nodes_per_chunk: int = NODES_PER_CHUNK
) -> DataFrame:
    """Add ``p1``, ``n_votes`` and ``prediction`` to a batch or streaming DataFrame.

    The ``features`` array must have no missing values. ``p1`` is the mean positive-class (elected)
    probability of the leaves reached; ``n_votes`` counts the trees where that probability exceeds 0.5.
    Trees are traversed with NumPy, because nested CASE expressions would be too large for the JVM
    to compile. A large forest is sent to executors in chunks of whole trees, and the results are summed.
    """
    n_trees, n_nodes, _ = count_nodes(nodes)
    scored_df = df.withColumns({"p1": lit(0.0), "n_votes": lit(0)})
    for chunk_idx, chunk in enumerate(
        split_into_chunks(nodes, n_nodes, nodes_per_chunk, "tree_id")
    ):
        if (trees := chunk.toArrow()).num_rows:
            partial_df = (
                checkpoint(scored_df) if chunk_idx and not df.isStreaming else scored_df
            )
            sums = {name: col(name) + col("walked")[name] for name in ("p1", "n_votes")}
            scored_df = (
                partial_df.withColumn("walked", _traverse_trees(trees))
                .withColumns(sums)
                .drop("walked")
            )
    return scored_df.withColumn("p1", col("p1") / n_trees).withColumn(
        "prediction", predicted_class(col("p1"))
    )


def _traverse_trees(forest: pa.Table) -> Column:
    """Return a struct of each row's summed leaf probabilities (``p1``) and ``n_votes`` over the given trees."""
    forest = forest.sort_by(
        [("tree_id", "ascending"), ("node_no", "ascending")]
    ).to_pandas()
    is_leaf = forest.feature_idx == LEAF
    node_keys = forest.set_index(["tree_id", "node_no"]).index
    left_children = node_keys.get_indexer(list(zip(forest.tree_id, 2 * forest.node_no)))

    # After sorting, a right child directly follows its left sibling. Leaves point to themselves for any value.
    left = np.where(is_leaf, forest.index, left_children)
    feature = np.where(is_leaf, 0, forest.feature_idx)
    threshold = np.where(is_leaf, np.inf, forest.threshold)
    probabilities = (forest.n_won / (forest.n_lost + forest.n_won)).to_numpy()
    votes = (forest.n_won > forest.n_lost).to_numpy()
    roots = np.flatnonzero(forest.node_no == ROOT)
    depth = int(forest.node_no.max()).bit_length() - 1

    @arrow_udf("p1 double, n_votes int")
    def score_batch(features: pa.Array) -> pa.Array:
        values = to_matrix(features)
        node_idx = np.tile(roots, (len(values), 1))
        for _ in range(depth):
            node_idx = left[node_idx] + (
                np.take_along_axis(values, feature[node_idx], axis=1)
                > threshold[node_idx]
            )
        columns = [
            probabilities[node_idx].sum(axis=1),
            votes[node_idx].sum(axis=1, dtype=np.int32),
        ]
        return pa.StructArray.from_arrays(columns, ["p1", "n_votes"])

    return score_batch("features")


def leaf_blocks(paths: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield ``leaf_paths`` rows grouped by condition count, in blocks small enough for the CPU cache."""
    lengths = pc.list_value_length(paths["conditions"])
    for length in pc.unique(lengths):
        leaves = paths.filter(pc.equal(lengths, length))
        for start in range(0, len(leaves), LEAVES_PER_BLOCK):
            yield leaves.slice(start, LEAVES_PER_BLOCK)


def sum_over_leaves(
    df: DataFrame,
    nodes: DataFrame,
    explainer: Explainer,
    leaves_per_chunk: int = LEAVES_PER_CHUNK,
) -> DataFrame:
    """Sum the ``explainer`` output over all leaves, returning each row's key, ``values``, ``constant`` and ``p1``.

    Input rows are not shuffled. Leaves are sent to executors one chunk at a time to support forests of any size.
    """
    n_trees, _, n_leaves = count_nodes(nodes)

    def add_contributions(
        paths: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.column_stack(
                explainer(to_matrix(batch["features"]), leaf_blocks(paths), n_trees)
            )
            yield batch.set_column(2, "sums", to_lists(sums + to_matrix(batch["sums"])))

    totals_df = df.select(
        KEY, "features", array(lit(0.0)).cast("array<double>").alias("sums")
    )
    for chunk_idx, chunk in enumerate(
        split_into_chunks(
            leaf_paths(nodes), n_leaves, leaves_per_chunk, "tree_id", "node_no"
        )
    ):
        sorted_paths = chunk.toArrow().sort_by(
            [("tree_id", "ascending"), ("node_no", "ascending")]
        )
        for paths in sorted_paths.combine_chunks().to_batches():
            totals_df = (checkpoint(totals_df) if chunk_idx else totals_df).mapInArrow(
                partial(add_contributions, paths), totals_df.schema
            )
    constant = element_at("sums", -2).alias("constant")
    p1 = element_at("sums", -1).alias("p1")
    return totals_df.select(
        KEY, F.slice("sums", 1, size("features")).alias("values"), constant, p1
    )


def _nodes_with_parents(nodes: DataFrame) -> DataFrame:
    """Return every non-root node with its ``parent`` as a struct."""
    parents = nodes.where(col("feature_idx") != LEAF).select(
        "tree_id",
        col("node_no").alias("parent_no"),
        struct("feature_idx", "threshold", "n_lost", "n_won").alias("parent"),
    )
    return nodes.withColumn("parent_no", shiftright("node_no", 1)).join(
        parents, ["tree_id", "parent_no"]
    )


def impurity_importance(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's ``n_splits`` and ``importance``, its mean share of a tree's Gini impurity decrease.

    Trees with no impurity decrease are skipped; features never used in a split get 0.
    """
    n_left = (col("n_lost") + col("n_won")).cast("double")
    n_parent = col("parent.n_lost") + col("parent.n_won")
    n_right = n_parent - n_left
    rate_diff = col("n_won") / n_left - (col("parent.n_won") - col("n_won")) / n_right
    # Equivalent to the parent's weighted impurity minus its children's, but exactly 0 for an uninformative split.
    gain = 2 * n_left * n_right / n_parent * rate_diff * rate_diff
    gain_shares = (
        _nodes_with_parents(nodes)
        .where(col("node_no") == 2 * col("parent_no"))
        .groupBy("tree_id", col("parent.feature_idx").alias("feature_idx"))
        .agg(F.sum(gain).alias("gain"), count("*").alias("n_splits"))
        .withColumn(
            "share",
            ratio(col("gain"), F.sum("gain").over(Window.partitionBy("tree_id"))),
        )
        .groupBy("feature_idx")
        .agg(F.sum("share").alias("share"), F.sum("n_splits").alias("n_splits"))
    )
    # Shares sum to 1 within each contributing tree, so their grand total is the number of those trees.
    importance = ratio(col("share"), F.sum("share").over(Window.partitionBy()))
    feature_lookup = inline_table(
        nodes.sparkSession, enumerate(features), "feature_idx int, feature string"
    )
    return feature_lookup.join(gain_shares, "feature_idx", "left").select(
        "feature_idx",
        "feature",
        coalesce("n_splits", lit(0)).alias("n_splits"),
        coalesce(importance, lit(0.0)).alias("importance"),
    )


def leaf_paths(nodes: DataFrame) -> DataFrame:
    """Return each leaf's positive-class ``share`` and decision path ``conditions``, one per split feature.

    A condition holds if ``low < value <= high``; its ``fraction`` is the share of training rows that
    took those branches. A single-leaf tree gets one condition that is always true.
    """
    is_left_child = col("node_no") == 2 * col("parent_no")
    edges = _nodes_with_parents(nodes).select(
        "tree_id",
        col("node_no").alias("step_no"),
        col("parent.feature_idx").alias("tested"),
        when(~is_left_child, col("parent.threshold")).alias("low"),
        when(is_left_child, col("parent.threshold")).alias("high"),
        (
            (col("n_lost") + col("n_won"))
            / (col("parent.n_lost") + col("parent.n_won"))
        ).alias("fraction"),
    )
    depth = F.length(F.bin("node_no")) - 1
    path_nodes = (
        nodes.where(col("feature_idx") == LEAF)
        .withColumn("share", col("n_won") / (col("n_lost") + col("n_won")))
        .withColumn("levels_up", explode(sequence(lit(0), greatest(depth - 1, lit(0)))))
        .select(
            "tree_id",
            "node_no",
            "share",
            expr("shiftright(node_no, levels_up)").alias("step_no"),
        )
    )
    condition = struct(
        coalesce("tested", lit(LEAF)).alias("feature_idx"),
        coalesce(F.max("low"), lit(-math.inf)).alias("low"),
        coalesce(F.min("high"), lit(math.inf)).alias("high"),
        coalesce(product("fraction"), lit(1.0)).alias("fraction"),
    )
    return (
        path_nodes.join(edges, ["tree_id", "step_no"], "left")
        .repartition("tree_id", "node_no")
        .groupBy("tree_id", "node_no", "tested")
        .agg(first("share").alias("share"), condition.alias("condition"))
        .groupBy("tree_id", "node_no")
        .agg(
            first("share").alias("share"),
            sort_array(collect_list("condition")).alias("conditions"),
        )
    )
