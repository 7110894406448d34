"""Test task counts, result aggregation and checkpoint retention for passes over cached blocks."""

import os
from pathlib import Path
from urllib.parse import urlparse

from pyspark import SparkContext, TaskContext

from ballotlens.ml import blocks
from ballotlens.ml.blocks import RowBlocks


def to_blocks():
    return lambda batch: [{"ids": batch["id"].to_numpy()}]


def add_ids():
    def accumulate(total, block):
        total += block["ids"].sum()

    return accumulate


def test_partial_sums_are_merged_and_finalized_on_executor(spark):
    with RowBlocks(
        spark.range(0, 100, 1, 4), to_blocks(), n_partitions=18
    ) as row_blocks:
        total, is_in_task = row_blocks.sum(
            (), add_ids(), lambda total: (float(total), TaskContext.get() is not None)
        )
    assert (total, is_in_task) == (4_950, True)


def test_sum_runs_one_task_per_core(spark, monkeypatch):
    def count_rows_by_partition(counts, block):
        counts[TaskContext.get().partitionId()] += len(block["ids"])

    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    with RowBlocks(spark.range(0, 60, 1, 6), to_blocks()) as row_blocks:
        assert row_blocks.sum((6,), count_rows_by_partition).tolist() == [
            30,
            30,
            0,
            0,
            0,
            0,
        ]


def test_retains_only_latest_checkpoint(spark, monkeypatch):
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 1)
    with RowBlocks(spark.range(0, 10, 1, 1), to_blocks()) as row_blocks:
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        initial_checkpoints = set(os.listdir(checkpoint_dir))
        for step in range(1, 4):
            row_blocks.update(lambda block: {"ids": block["ids"] + 1})
            assert row_blocks.sum((), add_ids()) == 45 + 10 * step
            assert len(set(os.listdir(checkpoint_dir)) - initial_checkpoints) == 1
    assert set(os.listdir(checkpoint_dir)) <= initial_checkpoints
