"""Helper for counting the Spark jobs triggered by a callable."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action``, including those submitted from its threads."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
