"""Streaming sources for input tables and sinks for stored tables.

Each run processes all available data and stops. Its checkpoint and state are stored alongside the output,
so the next run with the same output folder resumes from there, whether after a failure or on a schedule.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ballotlens.runtime import checkpoint
from ballotlens.sources.folders import exists, is_folder
from ballotlens.sources.tables import inline_table, read_table, table_path
from ballotlens.sources.versioned_tables import SnapshotTable, UpsertTable

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# There is no watermark, so deduplication state is never evicted. Use RocksDB to keep it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_UPSERT_SETTINGS = _STATE_SETTINGS | {
    # A large aggregate overflows Spark's small first-level hash map, which would cost an extra memory page.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Each task writes a single bucket. Allowing a second concurrent writer lets Spark skip the sort by bucket.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    work_dir: str,
) -> DataFrame:
    """Validate the given columns of an input table and stream them in multiple micro-batches.

    A folder is streamed directly, so files added later are picked up. For a single-file table,
    each run first stages any new rows under ``work_dir``.
    """
    df = read_table(spark, data_dir, table, columns)
    source_path = table_path(data_dir, table)
    if not is_folder(spark, source_path):
        source_path = f"{work_dir}/arrivals"
        _stage_new_rows(df, source_path)
    n_files = len(spark.read.schema(df.schema).parquet(source_path).inputFiles())
    files_per_batch = min(max(1, math.ceil(n_files / MIN_BATCHES)), MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def _stage_new_rows(df: DataFrame, staging_dir: str) -> None:
    """Append rows that are not yet staged, split across multiple files. A retry writes only the missing rows."""
    if exists(df.sparkSession, staging_dir):
        df = checkpoint(
            df.exceptAll(df.sparkSession.read.schema(df.schema).parquet(staging_dir))
        )
    df.write.mode("append").option(
        "maxRecordsPerFile", math.ceil(df.count() / MIN_BATCHES)
    ).parquet(staging_dir)


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    work_dir: str,
    defaults: Mapping[str, str] = _STATE_SETTINGS,
) -> None:
    """Process all available data and stop, raising if a batch fails. Session settings override ``defaults``."""
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        query = (
            writer.option("checkpointLocation", f"{work_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _idempotent_batch_writer(
    table: SnapshotTable, write_fn: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Return a callback that writes batch n as version n + 1. Already written batches use the noop sink to commit state."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id + 1):
            batch.write.format("noop").mode("append").save()
        else:
            write_fn(batch, batch_id + 1)

    return write_batch


def write_stream_snapshot(
    aggregate: DataFrame,
    work_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Snapshot a small streaming aggregate after each batch, applying ``transform`` first; return the latest snapshot."""
    table = SnapshotTable(aggregate.sparkSession, f"{work_dir}/table")
    sink = _idempotent_batch_writer(
        table, lambda batch, version: table.publish(transform(batch), version)
    )
    run_available_now(
        aggregate.sparkSession,
        aggregate.writeStream.outputMode("complete").foreachBatch(sink),
        work_dir,
    )
    return table.read()


def write_stream_upsert(aggregate: DataFrame, key: str, work_dir: str) -> DataFrame:
    """Upsert the changed rows of a large streaming aggregate after each batch; return the full table."""
    spark = aggregate.sparkSession
    table = UpsertTable(spark, f"{work_dir}/table", key, bucket_changes=True)
    table.create(inline_table(spark, [], aggregate.schema))
    sink = _idempotent_batch_writer(table.changes, table.upsert)
    run_available_now(
        spark,
        aggregate.writeStream.outputMode("update").foreachBatch(sink),
        work_dir,
        _UPSERT_SETTINGS,
    )
    return table.read()


def write_stream_append(df: DataFrame, work_dir: str) -> DataFrame:
    """Append a stream to a table with exactly-once semantics; return the full table."""
    path = f"{work_dir}/table"
    run_available_now(
        df.sparkSession, df.writeStream.format("parquet").option("path", path), work_dir
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
