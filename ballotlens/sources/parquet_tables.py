"""Parquet tables that are fully overwritten on each run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

SECTION = "section"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame backed by the written files."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_with_quarantine(
    df: DataFrame, is_rejected: Column, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Write good rows to ``path/section=accepted`` and the rest to ``path/section=quarantine``.

    Each section reads as a table of its own. One write fills both, so the input is computed once
    and the two can never stem from different runs. Returns all rows as read back.
    """
    routed = df.withColumn(SECTION, when(is_rejected, QUARANTINE).otherwise(ACCEPTED))
    return write_table(routed, path, [SECTION, *partition_by]).drop(SECTION)


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Read the accepted partition of a table written by ``write_with_quarantine``."""
    return spark.read.parquet(path).where(col(SECTION) == ACCEPTED).drop(SECTION)
