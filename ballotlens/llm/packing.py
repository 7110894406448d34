"""Bin packing of document pieces, using a grouping genetic algorithm to minimise the number of training sequences.

Pieces are hash-partitioned into pools of bounded size, each with the length distribution of the corpus. Each pool
evolves on several islands, one task each. After every epoch, an island's best packing migrates to the next island
in the pool's ring. The search shuffles only lengths and bin indices; token ids do not move until it has finished.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ballotlens.llm.bin_genetics import Island
from ballotlens.llm.frames import materialize
from ballotlens.llm.tokenizing import tokenize_into_pieces
from ballotlens.llm.words import lengths_to_offsets
from ballotlens.runtime import get_shuffle_partitions

SEQUENCE_TOKENS = 2048
POOL_BITS = 32


@dataclass(frozen=True, kw_only=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. Runtime is linear in corpus size for any settings."""

    pool_pieces: int = 16_384
    islands: int = 3
    population: int = 5
    epochs: int = 3
    generations: int = 12
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.pool_pieces, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "Pools, islands, populations and epochs need a size of at least one."
            )


DEFAULT_EVOLUTION_CONFIG = EvolutionConfig()


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = DEFAULT_EVOLUTION_CONFIG,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, packing sequences without gaps up to ``capacity``.

    Each ``length`` must be between 1 and ``capacity``. Duplicate rows are each packed, and empty input gives empty
    output. All columns are preserved, except that any existing ``sequence_id`` and ``offset`` are replaced.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        "length", struct("*").alias("row")
    )
    # Compact before assigning ids, since a retried task might number its rows in a different order.
    items = materialize(
        materialize(rows, compact_by="length").withColumn(
            "item", monotonically_increasing_id()
        )
    )
    is_valid = col("length").between(1, capacity).eqNullSafe(True)
    is_full = col("length") == capacity
    invalid_count, partial_count = items.agg(
        count_if(~is_valid), count_if(~is_full)
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have no length between 1 and {capacity}."
        )

    pool = pmod(
        xxhash64("item"), lit(max(1, math.ceil(partial_count / evolution.pool_pieces)))
    )
    members = sort_array(collect_list(struct("length", "item"))).alias("members")
    pools = materialize(items.where(~is_full).groupBy(pool.alias("pool")).agg(members))
    best_packings = _evolve_packings(
        pools.select("pool", col("members.length").alias("lengths")),
        capacity,
        evolution,
    )
    assignments = pools.join(best_packings, "pool").mapInArrow(
        _assign_sequence_offsets, "item long, sequence_id long, offset long"
    )
    # Each full-length piece gets its own sequence, with a negative id.
    return items.join(assignments, "item", "left").select(
        "row.*",
        coalesce("sequence_id", -1 - col("item")).alias("sequence_id"),
        coalesce("offset", lit(0)).alias("offset"),
    )


def pack_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack ``(doc_id, text)`` into one row per sequence, with its ``pieces`` and their concatenated token ``ids``."""
    packed = pack_pieces(
        tokenize_into_pieces(documents, capacity, tokenizer_path), capacity
    )
    span = struct("offset", "doc_id", "piece", "start", "length").alias("span")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(span, "ids"))).alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", col("parts.span").alias("pieces"), ids.alias("ids")
    )


def _evolve_packings(
    pools: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the best ``packing`` found for each pool.

    Populations are materialized after each epoch, so a failed task recomputes only one epoch.
    """
    empty_population = array().cast("array<array<int>>")
    islands = pools.withColumn(
        "island", explode(sequence(lit(0), lit(evolution.islands - 1)))
    )
    islands = islands.withColumn("population", empty_population)
    fittest = col("population")[0]
    for epoch in range(evolution.epochs):
        partitioned = islands.repartition(
            get_shuffle_partitions(pools.sparkSession), "pool", "island"
        )
        evolved = materialize(
            partitioned.mapInArrow(
                partial(_run_epoch, capacity, evolution, epoch), partitioned.schema
            ),
            "pool",
        )
        next_island = (col("island") + 1) % evolution.islands
        migrants = evolved.select(
            "pool", next_island.alias("island"), fittest.alias("migrant")
        )
        islands = evolved.join(migrants, ["pool", "island"])
        islands = islands.withColumn(
            "population", array_append("population", col("migrant"))
        ).drop("migrant")
    return evolved.groupBy("pool").agg(
        min_by(fittest, struct(array_max(fittest), "island")).alias("packing")
    )


def _run_epoch(
    capacity: int,
    evolution: EvolutionConfig,
    epoch: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            seed = (
                evolution.seed,
                epoch,
                batch["pool"][row].as_py(),
                batch["island"][row].as_py(),
            )
            lengths = batch["lengths"][row].values.to_numpy().astype(np.int64)
            island = Island(
                lengths, capacity, evolution.population, np.random.default_rng(seed)
            )
            island.admit(
                packing.values.to_numpy() for packing in batch["population"][row].values
            )
            if not island.population:
                island.found()
            island.evolve(evolution.generations)
            packings = pa.array(
                [packing.astype(np.int32) for packing in island.population],
                pa.list_(pa.int32()),
            )
            column_index = batch.schema.get_field_index("population")
            yield batch.slice(row, 1).set_column(
                column_index,
                "population",
                pa.ListArray.from_arrays([0, len(packings)], packings),
            )


def _assign_sequence_offsets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert each pool's packing into sequence ids and offsets."""
    for batch in batches:
        for pool, members, packing in zip(
            batch["pool"], batch["members"], batch["packing"]
        ):
            order = np.argsort(packing.values.to_numpy(), kind="stable")
            bins = packing.values.to_numpy()[order].astype(np.int64)
            members = members.values.take(order)
            starts = lengths_to_offsets(members.field("length").to_numpy())[:-1]
            yield pa.record_batch(
                {
                    "item": members.field("item"),
                    "sequence_id": (pool.as_py() << POOL_BITS) + bins,
                    "offset": starts - starts[np.searchsorted(bins, bins)],
                }
            )
