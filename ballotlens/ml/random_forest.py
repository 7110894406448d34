"""Train deep random forests in a few Spark jobs, following Panda et al. (2009).

``RandomForestClassifier`` scans all rows for every few thousand nodes, and a deep forest has millions. Here only
large nodes are split using distributed histograms, with one job per level across all trees. A single shuffle
then groups the rows by the remaining nodes, and each of those subtrees is grown to its leaves within one task.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, count, inline, size

from ballotlens.domain import FOREST_BINS, FOREST_DEPTH, KEY, LABEL, SEED
from ballotlens.errors import TrainingDataError
from ballotlens.functions.hashing import seeded_hash, uniform
from ballotlens.functions.matrices import downcast_to_uint8, to_matrix
from ballotlens.ml.base import (
    MAX_PARTITION_ROWS,
    Classifier,
    ClassifierModel,
    Sample,
    with_probability,
)
from ballotlens.ml.gini import NODE, Splitter, bootstrap_counts
from ballotlens.ml.persistence import Stage
from ballotlens.operators.forest import LEAF, ROOT
from ballotlens.runtime import checkpoint, run_concurrently, pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate number of rows, sampled by key, used to compute quantile bin edges.
EDGE_ROWS = 50_000
BATCHES_PER_BLOCK = 8
# Target bytes of row data per task; determines the number of partitions for growing subtrees.
BRANCH_BYTES_PER_TASK = 32 << 20
# Number of levels to traverse between passes that filter out rows that have reached a leaf.
LEVELS_PER_STRIDE = 4


@dataclass(eq=False)
class Forest(Stage):
    """Stores one row per tree, with the node columns of ``operators.forest`` as lists ordered by ``node_no``."""

    trees: pa.Table
    n_features: int

    @classmethod
    def of(cls, nodes: np.ndarray, edges: np.ndarray) -> Forest:
        """Build a forest from trained nodes, converting bin indices to thresholds in feature units."""
        nodes = nodes.take(np.lexsort((nodes["number"], nodes["tree"])))
        columns = {
            "node_no": nodes["number"],
            "feature_idx": nodes["feature"],
            "threshold": np.where(
                nodes["feature"] == LEAF, 0.0, edges[nodes["feature"], nodes["cut"]]
            ),
            "n_lost": nodes["weight"][:, 0],
            "n_won": nodes["weight"][:, 1],
        }
        offsets = np.append(np.flatnonzero(nodes["number"] == ROOT), len(nodes)).astype(
            np.int32
        )
        lists = {
            name: pa.ListArray.from_arrays(offsets, values.copy())
            for name, values in columns.items()
        }
        return cls(
            pa.table({"tree_id": np.arange(len(offsets) - 1), **lists}), len(edges)
        )

    @property
    def featureImportances(self) -> DenseVector:
        """Gini importance of each feature, normalized per tree and averaged, as in Spark ML's tree models."""
        gains = [
            _gini_gains(left, feature, *weights, self.n_features)
            for left, feature, _, *weights in self._linked_trees()
        ]
        return DenseVector(_mean_normalized_gains(gains))

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per node."""
        trees_df = spark.createDataFrame(self.trees).repartition(
            spark.sparkContext.defaultParallelism
        )
        return trees_df.select("tree_id", inline(arrays_zip(*trees_df.columns[1:])))

    def probability_function(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that scores each row by its leaf's positive-class (elected) fraction, averaged over trees."""
        # Leaves point to themselves, so further traversal is a no-op for any feature value.
        trees = [
            (
                left,
                np.maximum(feature, 0),
                np.where(feature == LEAF, np.inf, threshold),
                won / (lost + won),
            )
            for left, feature, threshold, lost, won in self._linked_trees()
        ]

        def predict_proba(values: np.ndarray) -> np.ndarray:
            flat = values.ravel()
            total = np.zeros(len(values))
            for left, feature, threshold, node_proba in trees:
                left = left.astype(np.intp)
                feature = feature.astype(np.intp)
                row_idx = np.arange(len(values))
                node_idx = np.zeros(len(values), np.intp)
                while len(row_idx):
                    offsets = row_idx * values.shape[1]
                    for _ in range(LEVELS_PER_STRIDE):
                        goes_right = flat.take(
                            offsets + feature.take(node_idx)
                        ) > threshold.take(node_idx)
                        node_idx = left.take(node_idx) + goes_right
                    is_leaf = left.take(node_idx) == node_idx
                    finished = np.flatnonzero(is_leaf)
                    active = np.flatnonzero(~is_leaf)
                    total[row_idx.take(finished)] += node_proba.take(
                        node_idx.take(finished)
                    )
                    row_idx = row_idx.take(active)
                    node_idx = node_idx.take(active)
            return total / len(trees)

        return predict_proba

    def _linked_trees(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each tree's node columns, replacing ``node_no`` with the left child's index (its own for a leaf)."""
        for lists in zip(*self.trees.columns[1:]):
            node_no, feature, *others = (values.values.to_numpy() for values in lists)
            left = np.searchsorted(node_no, 2 * node_no.astype(np.int64))
            yield np.where(feature == LEAF, np.arange(len(node_no)), left).astype(
                np.int32
            ), feature, *others


@dataclass(eq=False)
class RandomForestModel(ClassifierModel):
    """A fitted forest and the indices of its input features."""

    fitted: Forest
    features: Sequence[int]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predict_proba = self.fitted.probability_function()
        features = list(self.features)

        @arrow_udf("double")
        def probability(values: pa.Array) -> pa.Array:
            return pa.array(predict_proba(to_matrix(values)[:, features]))

        return with_probability(dataset, probability("features"))


class BinnedRows(NamedTuple):
    """A binned training sample in checkpointed ``blocks``, with the feature ``columns`` that a forest may use."""

    blocks: DataFrame
    edges: np.ndarray
    columns: list[int]
    n_rows: int
    lightest: float
    class_totals: list[float]


@dataclass(eq=False)
class RandomForest(Classifier):
    """Fits deep Gini trees on bootstrap samples, considering ``sqrt(n_features)`` features at each split.

    Each leaf holds at least ``min_leaf_share`` of the rows, which bounds the model size regardless of data size.
    A subtree with at most ``task_rows`` sampled rows is grown within one task; this setting never affects results.
    """

    n_trees: int = 100
    max_depth: int = FOREST_DEPTH
    max_bins: int = FOREST_BINS
    min_leaf_share: float = 5e-5
    seed: int = SEED
    task_rows: int = 400_000

    def __post_init__(self) -> None:
        super().__post_init__()
        if (
            self.n_trees < 1
            or not 0 <= self.max_depth <= 30
            or not 2 <= self.max_bins <= 2**16
        ):
            raise ValueError(
                "n_trees must be positive, max_depth from 0 to 30, and max_bins from 2 to 65,536."
            )

    def fit_each(
        self, df: DataFrame, samples: Sequence[Sample]
    ) -> list[RandomForestModel]:
        """Fit one forest per sample, concurrently."""
        return run_concurrently(
            df.sparkSession, lambda sample: self._fit_sample(df, sample), samples
        )

    def bin_rows(self, df: DataFrame, sample: Sample) -> BinnedRows:
        """Bin and checkpoint a sample once, for reuse by forests trained on any subset of its features."""
        train_df = df.where(sample.includes_row).select(
            "features",
            LABEL,
            sample.weight.cast("double").alias("weight"),
            seeded_hash("forest", self.seed, col(KEY)).alias("hashed_key"),
        )
        class_sums = [
            F.sum(col("weight") * indicator)
            for indicator in (1 - col(LABEL), col(LABEL))
        ]
        n_rows, n_features, min_weight, *class_totals = train_df.agg(
            count("*"), F.max(size("features")), F.min("weight"), *class_sums
        ).first()
        if not n_rows:
            raise TrainingDataError("There are no rows to fit a forest on.")
        features = list(
            range(n_features) if sample.features is None else sample.features
        )
        edges = _bin_edges(
            train_df.where(uniform(col("hashed_key")) < EDGE_ROWS / n_rows),
            features,
            self.max_bins,
        )
        cores = df.sparkSession.sparkContext.defaultParallelism
        blocks_df = _build_binned_blocks(
            train_df.coalesce(max(cores, math.ceil(n_rows / MAX_PARTITION_ROWS))),
            features,
            edges,
        )
        return BinnedRows(
            blocks_df,
            edges,
            list(range(len(features))),
            n_rows,
            min_weight,
            class_totals,
        )

    def fit_importances(self, binned: BinnedRows, columns: Sequence[int]) -> np.ndarray:
        """Compute ``featureImportances`` for a forest on ``columns`` without collecting its subtrees to the driver."""

        def compute_gains(nodes: np.ndarray) -> np.ndarray:
            nodes = nodes.take(nodes["number"].argsort())
            left = nodes["number"].searchsorted(2 * nodes["number"].astype(np.int64))
            return _gini_gains(left, nodes["feature"], *nodes["weight"].T, len(columns))

        upper_nodes, subtree_roots, subtree_gains = self._grow(
            binned._replace(columns=list(columns)), compute_gains
        )
        driver_nodes = np.concatenate([upper_nodes, subtree_roots])
        gains_by_tree = np.array(
            [
                compute_gains(driver_nodes[driver_nodes["tree"] == tree_id])
                for tree_id in range(self.n_trees)
            ],
            float,
        )
        np.add.at(
            gains_by_tree,
            subtree_roots["tree"],
            np.reshape(subtree_gains, (len(subtree_roots), len(columns))),
        )
        return _mean_normalized_gains(gains_by_tree)

    def _fit_sample(self, df: DataFrame, sample: Sample) -> RandomForestModel:
        binned = self.bin_rows(df, sample)
        upper_nodes, _, subtrees = self._grow(binned, np.asarray)
        nodes = np.concatenate([upper_nodes, *subtrees])
        # With very few rows, a tree's bootstrap sample can be empty; fall back to the overall class totals.
        nodes["weight"][nodes["weight"].sum(axis=1) == 0] = binned.class_totals
        features = binned.columns if sample.features is None else list(sample.features)
        return RandomForestModel(Forest.of(nodes, binned.edges), features)

    def _grow(
        self, binned: BinnedRows, finalize: Callable[[np.ndarray], Any]
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Grow all trees and return the upper nodes, the subtree roots, and the result of ``finalize`` per subtree."""
        blocks_df, _, columns, n_rows, min_weight, class_totals = binned
        min_leaf_weight = max(self.min_leaf_share * sum(class_totals), min_weight / 2)
        splitter = Splitter(
            len(columns), self.max_bins, self.max_depth, min_leaf_weight, self.seed
        )

        nodes = np.array(
            [(tree_id, ROOT, LEAF, 0, class_totals) for tree_id in range(self.n_trees)],
            NODE,
        )
        upper_nodes = subtree_roots = nodes[:0]
        while len(nodes):
            is_large = nodes["weight"].sum(axis=1) > self.task_rows * min_weight
            subtree_roots = np.concatenate([subtree_roots, nodes[~is_large]])
            nodes = nodes[is_large]
            if len(nodes):
                level = _split_across_tasks(splitter, binned, upper_nodes, nodes)
                can_split = (
                    level["number"] > nodes["number"].max()
                ) & splitter.may_split(level)
                upper_nodes = np.concatenate([upper_nodes, level[~can_split]])
                nodes = level[can_split]
        n_bytes = (1 - math.exp(-1)) * n_rows * self.n_trees * (len(columns) + 2)
        cores = blocks_df.sparkSession.sparkContext.defaultParallelism
        n_partitions = cores * math.ceil(n_bytes / BRANCH_BYTES_PER_TASK / cores)
        return (
            upper_nodes,
            subtree_roots,
            _grow_branches(
                splitter, binned, upper_nodes, subtree_roots, n_partitions, finalize
            ),
        )


def _gini_gains(
    left: np.ndarray,
    feature: np.ndarray,
    lost: np.ndarray,
    won: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Sum the Gini impurity decrease per feature. ``left`` holds the index of each node's left child."""
    parents = np.flatnonzero(feature != LEAF)
    weight = lost + won
    left_idx = left[parents]
    right_idx = left[parents] + 1
    contrast = won[left_idx] / weight[left_idx] - won[right_idx] / weight[right_idx]
    return np.bincount(
        feature[parents],
        weight[left_idx] * weight[right_idx] / weight[parents] * contrast**2,
        n_features,
    )


def _mean_normalized_gains(gains_by_tree: Sequence[np.ndarray]) -> np.ndarray:
    importances = sum(gains / (gains.sum() or 1) for gains in gains_by_tree)
    return importances / (importances.sum() or 1)


def _bin_edges(sampled_df: DataFrame, features: list[int], n_bins: int) -> np.ndarray:
    """Compute each feature's bin edges as midpoints between adjacent distinct values.

    Features with more than ``n_bins`` distinct values use only the midpoints at their quantiles.
    """

    def find_edges(table: pa.Table) -> pa.Table:
        edges = np.full((len(features), n_bins - 1), np.inf)
        for feature_edges, column in zip(
            edges, to_matrix(table["features"].combine_chunks()).T[features]
        ):
            values, counts = np.unique(column, return_counts=True)
            lower_idx = np.arange(len(values) - 1)
            if len(values) > n_bins:
                quantile_idx = np.searchsorted(
                    counts.cumsum(), np.arange(1, n_bins) * len(column) / n_bins
                )
                lower_idx = np.unique(np.minimum(quantile_idx, lower_idx[-1]))
            midpoints = values[lower_idx] / 2 + values[lower_idx + 1] / 2
            feature_edges[: len(lower_idx)] = np.where(
                midpoints < values[lower_idx + 1], midpoints, values[lower_idx]
            )
        return pa.table({"edges": [edges.tolist()]})

    (row,) = (
        sampled_df.select("features")
        .groupBy()
        .applyInArrow(find_edges, "edges array<array<double>>")
        .collect()
    )
    return np.array(row.edges)


def _build_binned_blocks(
    train_df: DataFrame, features: list[int], edges: np.ndarray
) -> DataFrame:
    """Checkpoint the rows as serialized blocks of bins (indexed by feature and row), labels, weights and hashed keys."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, batched(batches, BATCHES_PER_BLOCK)):
            columns = to_matrix(batch["features"]).T[features]
            bins = np.array(
                list(map(np.searchsorted, edges, columns)),
                np.min_scalar_type(edges.shape[1]),
            )
            labels, weights, keys = (
                batch[name].to_numpy() for name in (LABEL, "weight", "hashed_key")
            )
            block = (
                bins,
                labels.astype(np.uint8),
                downcast_to_uint8(weights),
                keys.view(np.uint64),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return checkpoint(train_df.mapInArrow(serialize_blocks, "block binary"))


def _rows_by_node(
    columns: list[int],
    upper_nodes: np.ndarray,
    nodes: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Yield (node index, block bins, row indices, labels, weights) for each node's bootstrapped rows in each block."""
    splits = {
        (tree_id, node_no): split
        for tree_id, node_no, *split, _ in upper_nodes.tolist()
    }

    def get_node_mask(bins: np.ndarray, tree_id: int, node_no: int) -> np.ndarray:
        mask = np.ones(bins.shape[1], bool)
        while node_no > ROOT:
            node_no, is_right_child = divmod(node_no, 2)
            feature, cut = splits[tree_id, node_no]
            mask &= bins[feature] > cut if is_right_child else bins[feature] <= cut
        return mask

    for block in (block for batch in batches for block in batch["block"]):
        bins, labels, weights, hashed_keys = pickle.loads(block.as_buffer())
        bins = bins[columns]
        for node_idx, (tree_id, node_no, *_) in enumerate(nodes.tolist()):
            row_idx = np.flatnonzero(get_node_mask(bins, tree_id, node_no))
            counts = bootstrap_counts(hashed_keys.take(row_idx), tree_id)
            in_bag = np.flatnonzero(counts > 0)
            row_idx = row_idx.take(in_bag)
            yield node_idx, bins, row_idx, labels.take(row_idx), np.multiply(
                weights.take(row_idx), counts.take(in_bag), dtype=float
            )


def _split_across_tasks(
    splitter: Splitter, binned: BinnedRows, upper_nodes: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Split the given nodes of one level and return them with their children. Only histograms are shuffled."""
    feature_subsets = splitter.tried_features(nodes)
    n_bins = splitter.n_bins
    columns = binned.columns

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros((len(nodes), 2, feature_subsets.shape[1], n_bins))
        for node_idx, bins, row_idx, labels, weights in _rows_by_node(
            columns, upper_nodes, nodes, batches
        ):
            hist_offsets = labels * np.intp(n_bins)
            for i, feature in enumerate(feature_subsets[node_idx]):
                counts = np.bincount(
                    hist_offsets + bins[feature].take(row_idx), weights, 2 * n_bins
                )
                histograms[node_idx, :, i] += counts.reshape(2, n_bins)
        yield pa.record_batch(
            {
                "place": np.arange(len(nodes)),
                "part": list(map(pickle.dumps, histograms)),
            }
        )

    def split_node(node_idx: int, histograms: Iterator[np.ndarray]) -> np.ndarray:
        return np.concatenate(
            splitter.split(
                nodes[[node_idx]], feature_subsets[[node_idx]], sum(histograms)[:, None]
            )
        )

    return np.concatenate(
        _collect_by_position(
            binned.blocks.mapInArrow(build_histograms, "place long, part binary"),
            split_node,
        )
    )


def _grow_branches(
    splitter: Splitter,
    binned: BinnedRows,
    upper_nodes: np.ndarray,
    subtree_roots: np.ndarray,
    n_partitions: int,
    finalize: Callable[[np.ndarray], Any],
) -> list:
    """Shuffle rows by subtree root, grow each subtree within one task, and collect the results of ``finalize``."""
    columns = binned.columns

    def emit_node_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node_idx, bins, row_idx, labels, weights in _rows_by_node(
            columns, upper_nodes, subtree_roots, batches
        ):
            payload = pa.array(
                [
                    pickle.dumps(
                        (bins.take(row_idx, axis=1), labels, downcast_to_uint8(weights))
                    )
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {"place": pa.array([node_idx], pa.int64()), "part": payload}
            )

    def grow_subtree(node_idx: int, parts: Iterator[tuple]) -> Any:
        train_arrays = (np.concatenate(arrays, axis=-1) for arrays in zip(*parts))
        return finalize(splitter.grow_branch(subtree_roots[[node_idx]], *train_arrays))

    return _collect_by_position(
        binned.blocks.mapInArrow(emit_node_rows, "place long, part binary").repartition(
            n_partitions, "place"
        ),
        grow_subtree,
    )


def _collect_by_position(
    parts_df: DataFrame, combine: Callable[[int, Iterator], Any]
) -> list:
    """Combine parts by node index (``place``), collect the results in order, and free shuffle files immediately."""

    def combine_group(table: pa.Table) -> pa.Table:
        node_idx = table["place"][0].as_py()
        parts = (pickle.loads(part.as_buffer()) for part in table["part"])
        return pa.table(
            {"place": [node_idx], "result": [pickle.dumps(combine(node_idx, parts))]}
        )

    results_rdd = (
        parts_df.groupBy("place")
        .applyInArrow(combine_group, "place long, result binary")
        .rdd
    )
    results = [pickle.loads(row.result) for row in sorted(results_rdd.collect())]
    results_rdd.cleanShuffleDependencies()
    return results
