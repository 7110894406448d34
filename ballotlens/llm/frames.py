"""DataFrame helpers shared by the operators.

Operators that filter documents identify rows by a composite key of id and text. Rows that match on both are
treated as duplicates of one document, so ids may be null or non-unique.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    try_add,
    xxhash64,
)

from ballotlens.runtime import get_shuffle_partitions
from ballotlens.sources.folders import create_temp_folder
from ballotlens.sources.parquet_tables import write_table

INPUT_BYTES_PER_FILE = 4 << 20


def materialize(df: DataFrame, compact_by: str | None = None) -> DataFrame:
    """Write an intermediate result to a temporary table in shared storage and read it back.

    The table survives executor loss and has a known size. A join against it also starts from a fresh
    exchange, which adaptive query execution can split on a skewed key; a join against an aggregate cannot be split.

    To avoid small files, the result of a small input is written as a single file, and a narrow result
    of a large scan is rebalanced into larger partitions on the ``compact_by`` column.
    """
    n_files = math.ceil(_input_bytes(df) / INPUT_BYTES_PER_FILE)
    if n_files <= 1:
        df = df.repartition(1)
    elif compact_by:
        df = df.hint("rebalance", compact_by).coalesce(
            min(n_files, get_shuffle_partitions(df.sparkSession))
        )
    return write_table(df, f"{create_temp_folder(df.sparkSession)}/rows")


def _input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a query's input tables. Spark assumes a very large size when it is unknown."""
    tables = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        tables.apply(index).stats().sizeInBytes() for index in range(tables.size())
    )


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_col), lit(""))


def valid_utf8_text(text_col: str) -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced by U+FFFD so that Python can decode it."""
    return make_valid_utf8(text_or_empty(text_col))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), body)[0]


def document_key(id_col: str, text_col: str) -> Column:
    """Build the composite ``key`` column from a document's id and text hash."""
    # try_add makes the hash nullable to match a stored key. Otherwise a join would cast it and add a shuffle.
    text_hash = try_add(xxhash64(text_or_empty(text_col)), lit(0))
    return struct(col(id_col).alias("id"), text_hash.alias("text_hash")).alias("key")


def select_canonical_documents(groups: DataFrame, key_agg: Column) -> DataFrame:
    """Map ``(key, group)`` to ``(key, keep_id, group_size, kept)``; ``key_agg`` selects each group's canonical key."""
    groups = materialize(groups.distinct())
    canonical_df = materialize(
        groups.groupBy("group").agg(
            key_agg.alias("keeper"), count("*").alias("group_size")
        )
    )
    return groups.join(canonical_df, "group").select(
        "key",
        col("keeper.id").alias("keep_id"),
        "group_size",
        (col("key") == col("keeper")).alias("kept"),
    )


def replicate_documents(
    documents: DataFrame,
    decisions: DataFrame,
    n_copies: Column,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each document ``n_copies`` times, as evaluated on its ``decisions`` row, with all columns unchanged."""
    copy_counts = decisions.select("key", n_copies.cast("int").alias("copies")).where(
        col("copies") > 0
    )
    keyed_df = documents.select(
        document_key(id_col, text_col), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return (
        keyed_df.join(copy_counts, "key")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )
