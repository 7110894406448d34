"""Mix sources to target weights using balanced sampling of whole documents.

A source with a sampling rate of 1.3 contributes each document once, and a second time with probability 0.3. The
cube method balances the sample so that the source's word and document counts both match their expected values.
Its flight phase runs on groups of bounded size. The few undecided units from each group are merged for another
round, and a source's remaining units are resolved together in the landing phase.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    spark_partition_id,
    try_divide,
    when,
)

from ballotlens.functions.hashing import seeded_hash
from ballotlens.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from ballotlens.llm.frames import (
    document_key,
    materialize,
    replicate_documents,
    text_or_empty,
)
from ballotlens.operators.joins import broadcast_or_checkpoint, union_all
from ballotlens.sources.tables import inline_table

WORD = r"[^\x20\x09-\x0D]+"
FLIGHT_UNITS = 8192


def cyclic_weights(
    documents: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sources = (
        documents.select(col(source_col).alias("source"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
    )
    indexed_df = materialize(
        sources.withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("part").agg(F.min("place"), F.count("*")).collect()
    )
    ranks = accumulate((count for _, _, count in partition_stats), initial=0)
    offsets = [
        (partition_id, rank - min_id)
        for (partition_id, min_id, _), rank in zip(partition_stats, ranks)
    ]
    ranked_df = indexed_df.join(
        broadcast(
            inline_table(documents.sparkSession, offsets, "part int, shift long")
        ),
        "part",
    )
    weight_idx = ((col("place") + col("shift")) % len(weights)).cast("int")
    return ranked_df.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_idx).alias("weight"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_repeats: int = 2,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    flight_units: int = FLIGHT_UNITS,
) -> DataFrame:
    """Return ``(key, source, size, source_size, target, copies)`` per document; sizes are in words.

    A budget of ``volume`` times the corpus size is allocated by ``weights``, a ``(source, weight)`` table. Each target
    is capped at ``max_repeats`` times the source size, and the excess is redistributed by weight. Sources without a
    positive weight contribute nothing, and null is a valid source. Null or empty text has size 0. Rows with the
    same id and text count as one document, assigned to the source that sorts first. Sampling is deterministic
    given the seed and the documents. Other columns are ignored, and empty input gives empty output.
    """
    word_count = regexp_count(text_or_empty(text_col), lit(WORD)).cast("long")
    sizes_df = documents.select(
        document_key(id_col, text_col),
        col(source_col).alias("source"),
        word_count.alias("size"),
    )
    units = materialize(
        sizes_df.groupBy("key", "size").agg(F.min("source").alias("source"))
    )
    targets = broadcast_or_checkpoint(
        _compute_source_targets(units, weights, volume, max_repeats).withColumnRenamed(
            "source", "name"
        )
    )

    sample_hash = seeded_hash("mix", seed, col("key"))
    n_groups = ceil(col("documents") / flight_units)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    pending_df = units.join(targets, col("source").eqNullSafe(col("name")))
    pending_df = pending_df.withColumns(
        {
            "draw": sample_hash,
            "flights": n_groups,
            "flight": pmod(sample_hash, n_groups),
            "copies": rate,
        }
    )
    pending_df = pending_df.drop("name", "documents")
    resolved_dfs = []
    merge_factor = max(2, flight_units // LANDING_UNITS)
    while not resolved_dfs or not pending_df.isEmpty():
        sampled_df = materialize(
            pending_df.groupBy("source", "flight").applyInArrow(
                _sample_balanced_group, pending_df.schema
            )
        )
        is_resolved = col("copies") == floor("copies")
        resolved_dfs.append(sampled_df.where(is_resolved))
        group_columns = {
            "flights": ceil(col("flights") / merge_factor),
            "flight": floor(col("flight") / merge_factor),
        }
        pending_df = sampled_df.where(~is_resolved).withColumns(group_columns)
    return union_all(resolved_dfs).select(
        "key", "source", "size", "source_size", "target", col("copies").cast("int")
    )


def apply_mix(
    documents: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each document by its copy count from ``plan_mix``, leaving its id and all other columns unchanged."""
    return replicate_documents(documents, plan, col("copies"), id_col, text_col)


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, volume: float, max_repeats: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    sizes_df = units.select("source", "size", lit(1).alias("documents"))
    combined_df = sizes_df.unionByName(
        weights.select("source", col("weight").cast("double")), allowMissingColumns=True
    )
    source_stats = combined_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum("documents").alias("documents"),
        greatest(F.max("weight"), lit(0.0)).alias("weight"),
    )
    sources = materialize(source_stats.where(col("documents") > 0))
    cap = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = cap <= level * col("weight")
        remaining_budget = volume * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, level * col("weight"))).drop(
                "weight"
            )
        level = next_level


def _sample_balanced_group(units: pa.Table) -> pa.Table:
    """Run the cube method's flight phase on one group, then the landing phase if it is the source's only group."""
    units = units.sort_by("draw")
    rng = np.random.default_rng([units["draw"][0].as_py() % 2**64, len(units)])
    probabilities, base_copies = np.modf(units["copies"].to_numpy())
    sizes = units["size"].to_numpy().astype(float)
    probabilities = run_flight_phase(probabilities, sizes, rng)
    if units["flights"][0].as_py() == 1:
        probabilities = run_landing_phase(probabilities, sizes, rng)
    return units.set_column(
        units.schema.get_field_index("copies"),
        "copies",
        pa.array(base_copies + probabilities),
    )
