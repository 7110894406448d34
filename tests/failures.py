"""Fault injection helpers that simulate executor loss in a local session by dropping shuffle output."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ballotlens.runtime import run_concurrently
from tests.comparing import collect_rows

POLL_SECONDS = 0.02

Job = Callable[[SparkSession, str], DataFrame]


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Drop the output of each new shuffle once, and yield the ids of the shuffles that Spark has recomputed."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    stop_event = threading.Event()
    times_seen_complete, recomputed = Counter(), set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(POLL_SECONDS):
            registered = set(
                map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
            )
            for shuffle_id in registered - recomputed - set(range(first_shuffle_id)):
                missing = tracker.findMissingPartitions(shuffle_id)
                if missing.isDefined() and missing.get().isEmpty():
                    times_seen_complete[shuffle_id] += 1
                    # Wait one poll: the scheduler may still be reading output sizes, which a real loss never interrupts.
                    if times_seen_complete[shuffle_id] == 2:
                        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    elif times_seen_complete[shuffle_id] > 2:
                        recomputed.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield recomputed
        finally:
            stop_event.set()
        future.result()


def run_with_and_without_shuffle_loss(
    spark: SparkSession, jobs: Sequence[Job], data_dir: str
) -> dict[Job, tuple]:
    """Run the jobs concurrently in two passes, and return each job's rows as (with shuffle loss, baseline)."""

    def run_all() -> list[list[dict]]:
        return run_concurrently(
            spark, lambda job: collect_rows(job(spark, data_dir)), jobs
        )

    baseline_results = run_all()
    with losing_shuffle_output(spark) as recomputed:
        results_with_loss = run_all()
    assert len(recomputed) >= len(
        jobs
    ), "too few losses came before their output was read"
    return dict(zip(jobs, zip(results_with_loss, baseline_results)))
