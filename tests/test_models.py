"""Tests for classifiers and ensembles: agreement with exact solutions and absence of data leakage."""

from dataclasses import replace

import numpy as np
import pytest
from ballotlens.ml import (
    training_rows,
)
from ballotlens.ml.blocks import RowBlocks
from ballotlens.operators.metrics import evaluate
from ballotlens.operators.sampling import (
    assign_ordered_folds,
    assign_shuffled_folds,
    with_bootstrap_draws,
)
from tests.tables import make_labelled_rows


def collect_column(df, column="p1"):
    return np.array([row[column] for row in df.orderBy("candidate_id").collect()])


@pytest.fixture(scope="module")
def rings():
    """Generate data that is not linearly separable: a central positive class surrounded by negatives."""
    rng = np.random.default_rng(8)
    features = rng.normal(size=(300, 3))
    return features, (
        (features[:, :2] ** 2).sum(axis=1) + rng.normal(0, 0.2, 300) < 0.8
    ).astype(int)


@pytest.fixture(scope="module")
def ring_rows(spark, rings):
    return training_rows(make_labelled_rows(spark, *rings))


def test_blocks_are_recomputed_after_cache_eviction(spark):
    def get_cached_rdds():
        return list(spark.sparkContext._jsc.getPersistentRDDs().values())

    def accumulate_ids(acc, block):
        acc += block["ids"].sum()

    with RowBlocks(
        spark.range(0, 100, 1, 3), lambda batch: [{"ids": batch["id"].to_numpy()}]
    ) as blocks:
        for step in range(1, 11):
            blocks.update(lambda block: {"ids": block["ids"] + 1})
            assert blocks.sum((), accumulate_ids) == 4_950 + 100 * step
            if step in (2, 9):
                (cached_rdd,) = get_cached_rdds()
                cached_rdd.unpersist(True)
    assert not get_cached_rdds()
