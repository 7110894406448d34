"""Size-balanced sharding using histogram sort.

Rows are sorted by text hash and then by id hash, which randomizes the corpus order but keeps identical texts
adjacent. Splitters are refined iteratively from exact byte histograms computed over the keys only. The full rows
are shuffled once, into range partitions that each map to a known part of one shard.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    count,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from ballotlens.llm.frames import let, materialize, text_or_empty
from ballotlens.runtime import get_shuffle_partitions
from ballotlens.sources.parquet_tables import write_table
from ballotlens.sources.tables import inline_table

ROW_OVERHEAD_BYTES = 8
HASH_DIGITS = 16
PROBES_PER_PASS = 1024
# Ranges within a shard exist only for parallelism, so their boundaries may be off by this fraction of the range size.
RANGE_TOLERANCE = 0.2


@dataclass(frozen=True)
class _HistogramBin:
    """Key bounds, bytes and row count between two adjacent probes, with cumulative totals for all lower keys."""

    low: str
    high: str
    size: int
    rows: int
    size_below: int = 0
    rows_below: int = 0

    @property
    def common_digits(self) -> int:
        return len(commonprefix([self.low, self.high]))

    def miss(self, target: float) -> float:
        """Return the distance in bytes from a target offset within the bin to the nearest bin edge."""
        return min(target - self.size_below, self.size_below + self.size - target)

    def nearer_edge(self, target: float) -> tuple[str, int]:
        """Return a splitter key at the bin edge nearest the target, and the number of rows below that key."""
        if target - self.size_below <= self.size / 2:
            return self.low, self.rows_below
        return self.high + "0", self.rows_below + self.rows


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    tolerance: float = 0.005,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 8), a zero-based ``shard`` and a contiguous zero-based ``slot`` within the shard.

    Each boundary is within ``tolerance`` times the shard size, or failing that half the largest row, of its ideal
    offset. Identical texts share a shard unless that bound forces a split. Null texts are treated as empty, null
    ids as ordinary values, and duplicate rows get adjacent slots. Some shards are empty if there are fewer rows
    than shards. Input columns are preserved, except that the three new columns overwrite any with the same name.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = documents.sparkSession
    text = text_or_empty(text_col)
    keyed_df = documents.select(
        concat(_hex_hash(text), _hex_hash(col(id_col))).alias("key"),
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        struct("*").alias("row"),
    )
    ranges_per_shard = math.ceil(get_shuffle_partitions(spark) / n_shards)
    keys_df = materialize(keyed_df.drop("row"), compact_by="key")
    splitters = [
        ("", 0),
        *_find_splitters(keys_df, n_shards, ranges_per_shard, tolerance),
    ]
    range_metadata = [
        (i, i // ranges_per_shard, rows_below - splitters[i - i % ranges_per_shard][1])
        for i, (_, rows_below) in enumerate(splitters)
    ]
    ranges_df = inline_table(
        spark, range_metadata, "range_no int, shard int, first_slot long"
    )

    partitioned_df = keyed_df.withColumn(
        "range_no", _find_range_index(col("key"), [key for key, _ in splitters])
    )
    partitioned_df = partitioned_df.repartitionById(len(splitters), "range_no")
    numbered_df = partitioned_df.withColumn(
        "place", row_number().over(Window.partitionBy("range_no").orderBy("key")) - 1
    )
    new_columns = {
        "size": col("size"),
        "shard": col("shard"),
        "slot": col("first_slot") + col("place"),
    }
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return (
        numbered_df.join(broadcast(ranges_df), "range_no")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` partitioned by shard, without another shuffle, and read it back."""
    return write_table(sharded_df, path, ["shard"])


def _hex_hash(value: Column) -> Column:
    return lpad(F.hex(xxhash64(value)), HASH_DIGITS, "0")


def _find_range_index(key: Column, splitters: list[str]) -> Column:
    """Return the index of the last splitter less than or equal to the key, using binary search."""
    splitter_array = split(lit(",".join(splitters)), ",")
    steps = lit([1 << power for power in reversed(range(len(splitters).bit_length()))])

    def binary_search(target: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda index, step: when(
                get(splitter_array, index + step) <= target, index + step
            ).otherwise(index),
        )

    return let(key, binary_search)


def _bin_aggregates() -> list[Column]:
    return [
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("size"),
        count("*"),
    ]


def _find_splitters(
    keys_df: DataFrame, n_shards: int, ranges_per_shard: int, tolerance: float
) -> list[tuple[str, int]]:
    """Return ``(key, rows_below)`` splitters for ``n_shards * ranges_per_shard`` ranges of about equal byte size."""
    *summary, max_row_size = keys_df.agg(*_bin_aggregates(), F.max("size")).first()
    root_bin = _HistogramBin(*summary)
    if not root_bin.rows:
        return []
    range_size = root_bin.size / (n_shards * ranges_per_shard)

    def has_converged(i: int, bin_: _HistogramBin) -> bool:
        max_error = range_size * (
            RANGE_TOLERANCE
            if i % ranges_per_shard
            else min(tolerance * ranges_per_shard, RANGE_TOLERANCE)
        )
        is_small_duplicate_group = (
            bin_.common_digits >= HASH_DIGITS and bin_.size <= max_row_size
        )
        return (
            bin_.miss(i * range_size) <= max_error
            or is_small_duplicate_group
            or bin_.low == bin_.high
        )

    splitter_bins = dict.fromkeys(range(1, n_shards * ranges_per_shard), root_bin)
    while pending_bins := {
        i: bin_ for i, bin_ in splitter_bins.items() if not has_converged(i, bin_)
    }:
        refined_bins = _compute_histogram(keys_df, set(pending_bins.values()))
        bin_offsets = [bin_.size_below for bin_ in refined_bins]
        splitter_bins |= {
            i: refined_bins[bisect_right(bin_offsets, i * range_size) - 1]
            for i in pending_bins
        }
    return sorted(bin_.nearer_edge(i * range_size) for i, bin_ in splitter_bins.items())


def _compute_histogram(
    keys_df: DataFrame, bins: set[_HistogramBin]
) -> list[_HistogramBin]:
    """Subdivide bins evenly and count exactly, using up to ``PROBES_PER_PASS`` probes but at least 16 per bin."""
    prefix_len = min(bin_.common_digits for bin_ in bins)
    extra_digits = max(1, int(math.log(PROBES_PER_PASS / len(bins), 16)))
    running_totals = {
        bin_.low[:prefix_len]: (bin_.size_below, bin_.rows_below) for bin_ in bins
    }
    filtered_df = keys_df.where(
        substring("key", 1, prefix_len).isin(list(running_totals))
    )
    histogram_df = filtered_df.groupBy(
        substring("key", 1, prefix_len + extra_digits)
    ).agg(*_bin_aggregates())
    refined_bins = []
    for _, low, high, size, n_rows in sorted(histogram_df.collect()):
        size_below, rows_below = running_totals[low[:prefix_len]]
        refined_bins.append(
            _HistogramBin(low, high, size, n_rows, size_below, rows_below)
        )
        running_totals[low[:prefix_len]] = size_below + size, rows_below + n_rows
    return refined_bins
