"""Helpers for Spark session setup, checkpointing, partitioning and concurrent job execution."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS_SETTING = "spark.ballotlens.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 8
ROWS_PER_TASK = 500_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One quantile sketch per state and feature fits in memory; the default would fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # Recording the call site of every column operation takes longer than planning a wide query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings; ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("ballotlens").config(
        map={**SESSION_SETTINGS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ballotlens-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job: str, chosen: str | None = None
) -> str:
    """Return ``chosen`` if provided, otherwise a unique path for this run under the shared folder."""
    return (
        chosen.rstrip("/")
        if chosen
        else f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
    )


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory to the shared folder, unless one is already set."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work, unless there are already enough partitions to balance the load."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < 4 * parallelism
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, which serves as a proxy for data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partitions needed to process ``df`` in memory, assuming narrow rows. Triggers a count."""
    return math.ceil(df.count() / ROWS_PER_TASK)


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce input splits so that the number of sketches to merge does not grow with the file count."""
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that their Spark jobs run concurrently.

    Results preserve the order of ``items``. The threads inherit the caller's job group and tags.
    """
    max_workers = int(
        spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS))
    )
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
