"""Versioned tables that support concurrent reads during updates.

Each update is a plain Parquet write to a new version folder, and is committed once Spark writes the
``_SUCCESS`` marker. A failed write therefore leaves the previous version readable, and a retried
update is detected by its version number. Old versions are never deleted here; use the storage
system's retention policy to clean them up.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from ballotlens.functions.sql_text import quoted, string_literal
from ballotlens.runtime import get_shuffle_partitions, estimate_partition_count
from ballotlens.sources.folders import list_child_names, exists, qualify_path
from ballotlens.sources.tables import inline_table

VERSION = "version"
BUCKETS = "buckets"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table in which each version is a full snapshot."""

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        """Return the fully qualified path of a version."""
        return qualify_path(self.spark, f"{self.folder}/{VERSION}={version}")

    def has(self, version: int) -> bool:
        """Return whether the version is committed."""
        return exists(self.spark, f"{self.path(version)}/_SUCCESS")

    def versions_after(self, version: int) -> list[int]:
        """Return the committed versions after ``version``, in ascending order."""
        return [v for v in self._started() if v > version and self.has(v)]

    def latest(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next((v for v in reversed(self._started()) if self.has(v)), None)

    def publish(self, df: DataFrame, version: int) -> None:
        """Write a version, unless it is already committed."""
        if not self.has(version):
            self._write(df, version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(
                f"No complete version of the table in {self.folder}"
            )
        return self._read(version)

    def read_several(self, versions: Sequence[int]) -> DataFrame:
        """Read one or more versions, including the ``version`` partition column."""
        return self.spark.read.option("basePath", self.folder).parquet(
            *map(self.path, versions)
        )

    def _write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").options(**_SUCCESS_MARKER_OPTIONS).parquet(
            self.path(version)
        )

    def _read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version))

    def _started(self) -> list[int]:
        matches = (
            re.fullmatch(rf"{VERSION}=(\d+)", name)
            for name in list_child_names(self.spark, self.folder)
        )
        return sorted(int(match[1]) for match in matches if match)


@dataclass(frozen=True)
class BucketedTable(SnapshotTable):
    """A snapshot table that is bucketed and sorted by a key, so joins on that key do not shuffle it.

    Bucketing requires the Spark catalog, which may not persist across sessions. Each version's schema and bucket
    count are therefore stored in an empty sidecar table, and the version is re-registered for every read and write.
    Each bucket is sorted by a single task, so ``min_buckets`` should scale with the row count of a large table.
    If ``prepartitioned`` by the key, data is written without a shuffle or sort, with one bucket per partition.
    """

    key: str
    min_buckets: int = 1
    prepartitioned: bool = False

    def read_several(self, versions: Sequence[int]) -> DataFrame:
        """Read one or more versions with a ``version`` column, preserving bucketing if their layouts match."""
        layout, *other_layouts = map(self._layout, versions)
        if layout is None or any(other != layout for other in other_layouts):
            return super().read_several(versions)
        base_path = qualify_path(self.spark, self.folder)
        version_list = ",".join(map(str, versions))
        options = f"OPTIONS (basePath {string_literal(base_path)})"
        return self._scan(
            layout.add(VERSION, "integer"),
            f"{base_path}/{VERSION}={{{version_list}}}",
            options,
        )

    def _write(self, df: DataFrame, version: int) -> None:
        if self.prepartitioned:
            n_buckets = max(self.min_buckets, df.rdd.getNumPartitions())
            writer = df.write.bucketBy(n_buckets, self.key)
        else:
            n_buckets = max(self.min_buckets, get_shuffle_partitions(self.spark))
            writer = (
                df.repartition(n_buckets, self.key)
                .write.bucketBy(n_buckets, self.key)
                .sortBy(self.key)
            )
        layout = inline_table(self.spark, [], df.schema).withMetadata(
            self.key, {BUCKETS: n_buckets}
        )
        layout.write.mode("overwrite").parquet(self._layout_path(version))
        with self._catalog_entry() as name:
            writer.options(
                path=self.path(version), **_SUCCESS_MARKER_OPTIONS
            ).saveAsTable(name, "parquet", "overwrite")

    def _read(self, version: int) -> DataFrame:
        layout = self._layout(version)
        return (
            super()._read(version)
            if layout is None
            else self._scan(layout, self.path(version))
        )

    def _scan(self, layout: StructType, location: str, options: str = "") -> DataFrame:
        key = quoted(self.key)
        sort_clause = "" if self.prepartitioned else f"SORTED BY ({key})"
        with self._catalog_entry() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({layout.toDDL()}) USING parquet {options} CLUSTERED BY ({key}) {sort_clause} "
                f"INTO {layout[self.key].metadata[BUCKETS]} BUCKETS LOCATION {string_literal(location)}"
            )
            return self.spark.table(name)

    def _layout(self, version: int) -> StructType | None:
        """Return a version's schema with bucket count metadata, or ``None`` if the version predates bucketing."""
        path = self._layout_path(version)
        return (
            self.spark.read.parquet(path).schema if exists(self.spark, path) else None
        )

    def _layout_path(self, version: int) -> str:
        return f"{self.folder}/layouts/{version}"

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit, leaving its data files intact."""
        name = f"ballotlens_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, where each upsert writes only the changed rows.

    Reads merge pending changes with the latest snapshot. After ``compact_every`` upserts the table is
    compacted into a new snapshot, which bounds the cost of a read. Only the changes are shuffled.
    If they are already partitioned by the key, ``bucket_changes`` stores them bucketed to avoid that shuffle too.
    """

    spark: SparkSession
    folder: str
    key: str
    compact_every: int = 16
    bucket_changes: bool = False

    @property
    def snapshots(self) -> BucketedTable:
        """Full snapshots of the table; version 0 is the initial load."""
        return BucketedTable(self.spark, f"{self.folder}/snapshots", self.key)

    @property
    def changes(self) -> SnapshotTable:
        """The changelog, with one version per upsert, starting at 1."""
        folder = f"{self.folder}/changes"
        if self.bucket_changes:
            return BucketedTable(self.spark, folder, self.key, prepartitioned=True)
        return SnapshotTable(self.spark, folder)

    def create(self, df: DataFrame, min_buckets: int = 1) -> None:
        """Write the initial snapshot, unless the table already exists."""
        replace(self.snapshots, min_buckets=min_buckets).publish(df, 0)

    def version(self) -> int:
        """Return the version of the latest committed upsert, or 0 if there is none."""
        return self.changes.latest() or 0

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have one row per key. Idempotent for a given version."""
        self.changes.publish(df, version)
        if (
            len(self.changes.versions_after(self.snapshots.latest()))
            >= self.compact_every
        ):
            current = self.read()
            replace(
                self.snapshots, min_buckets=estimate_partition_count(current)
            ).publish(current, self.version())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_version = self.snapshots.latest()
        snapshot = self.snapshots.read(snapshot_version)
        pending_versions = self.changes.versions_after(snapshot_version)
        if not pending_versions:
            return snapshot
        changes = self.changes.read_several(pending_versions)
        unchanged = snapshot.join(changes, self.key, "left_anti")
        if len(pending_versions) > 1:
            dedup_window = Window.partitionBy(self.key).orderBy(desc(VERSION))
            changes = changes.withColumn("age", row_number().over(dedup_window)).where(
                col("age") == 1
            )
        return unchanged.unionByName(changes.select(*snapshot.columns))
