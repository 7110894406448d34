"""Training rows cached on the executors as NumPy blocks for iterative algorithms.

This is the library's only use of RDDs. Training makes hundreds of short passes over the same arrays
and keeps state alongside them; with DataFrames, each pass would plan a query and convert every row
to Arrow again. Blocks on a lost executor are recomputed from the last checkpoint in the shared directory.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ballotlens.runtime import enable_checkpoints
from ballotlens.sources.folders import drop_checkpoint

Block = dict[str, Any]

UPDATES_PER_CHECKPOINT = 8
# Approximate limit on the number of partial sums merged, or input partitions read, by one task.
MERGE_FAN_IN = 16
# The blocks are already bytes; a serialized storage level would require decompressing them on every pass.
_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


class RowBlocks:
    """A DataFrame cached as an RDD of blocks. Exiting the context manager unpersists the cache.

    Passes are short, so partitions are coalesced to one task per core where possible. If ``n_partitions`` is set,
    blocks are repartitioned evenly instead. ``merge_blocks`` may combine a partition's blocks into larger ones.
    """

    def __init__(
        self,
        df: DataFrame,
        to_blocks: Callable[[pa.RecordBatch], Iterable[Block]],
        n_partitions: int | None = None,
        merge_blocks: Callable[[Iterator[Block]], Iterator[Block]] = iter,
    ) -> None:
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {"block": [pickle.dumps(block) for block in to_blocks(batch)]}
                )

        self._spark = df.sparkSession
        enable_checkpoints(self._spark)
        serialized_df = df.mapInArrow(serialize_blocks, "block binary")
        if n_partitions:
            partitioned_rdd = serialized_df.repartition(n_partitions).rdd
        else:
            n_input_partitions = serialized_df.rdd.getNumPartitions()
            n_tasks = max(
                self._spark.sparkContext.defaultParallelism,
                math.ceil(n_input_partitions / MERGE_FAN_IN),
            )
            partitioned_rdd = (
                serialized_df.rdd.coalesce(n_tasks)
                if n_tasks < n_input_partitions
                else serialized_df.rdd
            )
        self._cached = [
            partitioned_rdd.map(lambda row: pickle.loads(row.block))
            .mapPartitions(merge_blocks)
            .persist(_STORAGE)
        ]
        self._checkpointed = []
        self._n_updates = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release(keep=0)

    def sum(
        self,
        shape: tuple[int, ...],
        accumulate: Callable[[np.ndarray, Block], None],
        finalize: Callable[[np.ndarray], Any] = np.asarray,
    ) -> Any:
        """Sum all blocks into an array using the in-place ``accumulate`` and return ``finalize`` of the total.

        Each task computes a partial sum. These are tree-reduced and finalized on the executors, so the driver
        receives a single result regardless of the number of rows and tasks.
        """

        def sum_partition(blocks: Iterator[Block]) -> list[np.ndarray]:
            total = np.zeros(shape)
            for block in blocks:
                accumulate(total, block)
            return [total]

        sums_rdd = self._cached[-1].mapPartitions(sum_partition)
        while (n_sums := sums_rdd.getNumPartitions()) > 1:
            shuffled_rdd = sums_rdd.repartition(math.ceil(n_sums / MERGE_FAN_IN))
            sums_rdd = shuffled_rdd.mapPartitions(
                lambda partials: [reduce(operator.iadd, partials, np.zeros(shape))]
            )
        result_rdd = sums_rdd.map(finalize)
        (result,) = result_rdd.collect()
        result_rdd.cleanShuffleDependencies()
        self._release(keep=1)
        return result

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Apply ``transform`` to each block lazily, as part of the next pass."""
        self._cached.append(self._cached[-1].map(transform).persist(_STORAGE))
        self._n_updates += 1
        if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()
            self._checkpointed.append(self._cached[-1])

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while (
            len(self._checkpointed) > keep and self._checkpointed[-1].isCheckpointed()
        ):
            if (stale_rdd := self._checkpointed.pop(0)).isCheckpointed():
                drop_checkpoint(self._spark, stale_rdd)
