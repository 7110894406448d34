"""Tests for random forest training: split selection, Spark job counts and the stored tree representation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from ballotlens.ml import RandomForest, Sample, training_rows
from ballotlens.ml.gini import NODE, Splitter, bootstrap_counts
from ballotlens.operators.forest import LEAF, ROOT
from tests.job_counts import count_jobs
from tests.tables import make_labelled_rows


@pytest.fixture(scope="module")
def noise(spark):
    """Generate training data with random labels, which require deep trees to fit."""
    rng = np.random.default_rng(1)
    return training_rows(
        make_labelled_rows(
            spark, rng.normal(size=(2_000, 4)), rng.integers(0, 2, 2_000)
        )
    )


def test_job_count_is_independent_of_tree_depth(spark, noise):
    def count_fit_jobs(depth):
        return count_jobs(
            spark,
            lambda: RandomForest(n_trees=4, max_depth=depth).fit_each(
                noise, [Sample()]
            ),
        )

    assert count_fit_jobs(30) == count_fit_jobs(1)


def test_distributed_and_task_local_training_produce_same_trees(noise):
    forest = RandomForest(n_trees=3, max_depth=4)
    samples = [Sample(col("candidate_id") % 3)]
    (task_local_model,) = forest.fit_each(noise, samples)
    for task_rows in (0, 700):
        (distributed_model,) = replace(forest, task_rows=task_rows).fit_each(
            noise.repartition(3), samples
        )
        assert distributed_model.fitted.trees.equals(task_local_model.fitted.trees)


def test_each_node_selects_best_gini_split_among_sampled_features():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 8, (5, 300), np.uint8)
    labels = rng.integers(0, 2, 300, np.uint8)
    weights = rng.integers(1, 4, 300)
    splitter = Splitter(5, 8, max_depth=30, min_leaf_weight=5, seed=0)
    nodes = splitter.grow_branch(
        np.array([(0, ROOT, LEAF, 0, (0, 0))], NODE), bins, labels, weights
    )

    def impurity(row_mask):
        neg_weight, pos_weight = np.bincount(labels[row_mask], weights[row_mask], 2)
        return (
            2 * neg_weight * pos_weight / (neg_weight + pos_weight)
            if neg_weight + pos_weight >= 5
            else np.inf
        )

    node_masks = {ROOT: np.ones(300, bool)}
    for (_, node_id, feature, split_bin, class_weights), sampled_features in zip(
        nodes.tolist(), splitter.tried_features(nodes)
    ):
        mask = node_masks.pop(node_id)
        assert list(class_weights) == list(np.bincount(labels[mask], weights[mask], 2))
        left_masks = [
            column <= threshold
            for column in bins[sampled_features]
            for threshold in range(8)
        ]
        min_impurity = min(
            impurity(mask),
            *(impurity(mask & left) + impurity(mask & ~left) for left in left_masks),
        )
        subsets = (
            [mask]
            if feature == LEAF
            else [
                mask & (bins[feature] <= split_bin),
                mask & (bins[feature] > split_bin),
            ]
        )
        assert sum(map(impurity, subsets)) == pytest.approx(min_impurity)
        if feature != LEAF:
            node_masks[2 * node_id], node_masks[2 * node_id + 1] = subsets
    assert len(nodes) > 50 and not node_masks


def test_trees_draw_independent_poisson_samples():
    keys = np.random.default_rng(3).integers(0, 2**64, 100_000, np.uint64)
    counts = np.array([bootstrap_counts(keys, tree) for tree in range(10)])
    assert counts.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert (counts == 0).mean() == pytest.approx(np.exp(-1), abs=0.005)
    assert np.cov(counts) == pytest.approx(np.eye(10), abs=0.03)
