"""Size-checked collect and broadcast helpers, and a salted join for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence, Sized
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ballotlens.errors import SizeLimitError
from ballotlens.runtime import checkpoint, get_shuffle_partitions
from ballotlens.sources.tables import inline_table

Collected = TypeVar("Collected", bound=Sized)

SMALL_TABLE_ROWS = 100_000


def _require_within_limit(
    collected: Collected, description: str, limit: int
) -> Collected:
    if len(collected) > limit:
        raise SizeLimitError(
            f"Expected at most {limit} {description}, but there are more."
        )
    return collected


def collect_small(
    df: DataFrame, description: str, limit: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect ``df`` to the driver. Above ``limit`` rows, raise ``SizeLimitError`` rather than truncate."""
    return _require_within_limit(df.limit(limit + 1).collect(), description, limit)


def collect_arrow(df: DataFrame, description: str, limit: int) -> pa.Table:
    """Collect ``df`` as an Arrow table, with the same size check as ``collect_small``."""
    return _require_within_limit(df.limit(limit + 1).toArrow(), description, limit)


def split_into_chunks(
    df: DataFrame, n_rows: int, rows_per_chunk: int, *keys: str
) -> list[DataFrame]:
    """Hash-partition ``df`` by ``keys`` into chunks of up to roughly ``rows_per_chunk`` rows; some may be empty."""
    n_chunks = math.ceil(n_rows / rows_per_chunk)
    if n_chunks <= 1:
        return [df]
    checkpointed_df = checkpoint(df)
    return [
        checkpointed_df.where(pmod(xxhash64(*keys), lit(n_chunks)) == chunk_idx)
        for chunk_idx in range(n_chunks)
    ]


def broadcast_or_checkpoint(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Materialize ``df`` for reuse in joins: broadcast it if it has at most ``limit`` rows, else checkpoint it."""
    try:
        collected = collect_small(df, "rows", limit)
    except SizeLimitError:
        return checkpoint(df)
    return broadcast(inline_table(df.sparkSession, collected, df.schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def find_hot_keys(df: DataFrame, key: str, min_support: float = 0.005) -> list:
    """Return every non-null key whose share of the rows exceeds ``min_support``.

    The result may include false positives, but has at most ``1 / min_support`` keys.
    """
    (keys,) = df.select(key).dropna().freqItems([key], min_support).first()
    return keys


def salted_left_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    hot_keys: Sequence,
    spread_by: str,
) -> DataFrame:
    """Left-join a dimension of any size, salting hot and null keys to spread their fact rows across partitions.

    Only dimension rows for ``hot_keys`` are replicated. That list affects performance, not the result.
    """
    n_salts = get_shuffle_partitions(facts.sparkSession)
    is_hot = col(join_key).isin(list(hot_keys))
    fact_salt = when(
        col(join_key).isNull() | is_hot, pmod(xxhash64(spread_by), lit(n_salts))
    ).otherwise(0)
    dimension_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    return (
        facts.withColumn("salt", fact_salt.cast("int"))
        .join(
            dimension.withColumn("salt", explode(dimension_salts)),
            [join_key, "salt"],
            "left",
        )
        .drop("salt")
    )
