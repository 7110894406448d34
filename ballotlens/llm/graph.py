"""Distributed connected components for edge lists of any size. Node ids are 64-bit integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from ballotlens.llm.frames import materialize


def relabel(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root; nodes missing from ``roots`` are left unchanged."""
    lookup_df = roots.select(
        col("node").alias(node_col), col("root").alias("new_label")
    )
    return (
        df.join(lookup_df, node_col, "left")
        .withColumn(node_col, coalesce("new_label", node_col))
        .select(*df.columns)
    )


def tree_roots(parents: DataFrame) -> DataFrame:
    """Resolve a forest's ``(node, parent)`` edges to ``(node, root)``; each pointer-jumping step halves the depth."""
    roots = materialize(
        parents.select("node", col("parent").alias("root")), compact_by="node"
    )
    while True:
        ancestors = roots.select(col("node").alias("root"), col("root").alias("above"))
        joined_df = materialize(roots.join(ancestors, "root", "left"))
        if joined_df.where(col("above").isNotNull()).isEmpty():
            return roots
        roots = joined_df.select("node", coalesce("above", "root").alias("root"))


def component_roots(edges: DataFrame) -> DataFrame:
    """Map edges ``(a, b)`` to ``(node, root)`` for every non-root node; a component's root is its smallest node.

    Each iteration attaches nodes to their smallest neighbour and contracts the resulting trees, until no edges remain.
    """
    edges = _normalize_edges(edges)
    roots = edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
    while not edges.isEmpty():
        new_roots = tree_roots(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        )
        roots = materialize(relabel(roots, "root", new_roots).unionByName(new_roots))
        edges = _normalize_edges(
            relabel(relabel(edges, "a", new_roots), "b", new_roots)
        )
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    return materialize(oriented_edges.where(col("a") != col("b")).distinct())
