"""Hadoop FileSystem helpers for path lookups, checkpoint cleanup and temporary folders on shared storage."""

from __future__ import annotations

from pyspark import RDD
from pyspark.sql import SparkSession

from ballotlens.runtime import resolve_output_folder


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that the catalog and readers resolve it to the same location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the path is an existing folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def drop_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint folder this application wrote for ``rdd``. The RDD must no longer be in use."""
    file_system, path = _resolve_hadoop_path(spark, rdd.getCheckpointFile())
    file_system.delete(path, True)


def create_temp_folder(spark: SparkSession) -> str:
    """Create a unique subfolder of the shared folder. Only that subfolder is deleted on application exit."""
    folder = resolve_output_folder(spark, "scratch")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder
