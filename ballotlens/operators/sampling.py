"""Class weights, stratified folds and bootstrap samples.

Random row sampling hashes the row key, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from ballotlens.domain import KEY, LABEL, SEED
from ballotlens.functions.hashing import poisson, seeded_hash, uniform
from ballotlens.operators.joins import broadcast_or_checkpoint
from ballotlens.runtime import get_shuffle_partitions

N_FOLDS = 5
N_EXPLAINED = 100
MAX_RANGE_BITS = 15


def with_balanced_weights(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Add a ``weight`` column that gives every class the same total weight and sums to the row count."""
    window = Window.partitionBy()
    weight = F.sum("count").over(window) / (count("*").over(window) * col("count"))
    class_weights = (
        df.groupBy(label_col).count().select(label_col, weight.alias("weight"))
    )
    return df.join(broadcast_or_checkpoint(class_weights), label_col).select(
        *df.columns, "weight"
    )


def _range_bits(df: DataFrame) -> int:
    """Return log2 of the number of sort key ranges, targeting a few per shuffle partition."""
    return min(
        (4 * get_shuffle_partitions(df.sparkSession) - 1).bit_length(), MAX_RANGE_BITS
    )


def build_quantile_bucketizer(df: DataFrame, input_col: str) -> Bucketizer:
    """Build a Bucketizer that maps a numeric column to ascending ``range_no`` buckets of similar row count."""
    n_ranges = 2 ** _range_bits(df)
    quantiles = df.approxQuantile(
        input_col, [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol=input_col, outputCol="range_no")


def _with_class_positions(
    bucketed: DataFrame,
    order_cols: list[Column],
    label_col: str,
    subsets: Mapping[str, Column],
) -> DataFrame:
    """Add a struct per named subset with the row's 0-based ``position`` in its class and the class ``size``.

    A window over a whole class would run in one task. Instead, rows are numbered within each
    ``range_no`` and offset by the row counts of the preceding ranges.
    """
    counts = bucketed.groupBy(label_col, "range_no").agg(
        *[count_if(in_subset).alias(name) for name, in_subset in subsets.items()]
    )
    class_window = Window.partitionBy(label_col)
    offsets = counts.withColumns(
        {
            name: struct(
                (F.sum(name).over(class_window.orderBy("range_no")) - col(name)).alias(
                    "before"
                ),
                F.sum(name).over(class_window).alias("size"),
            )
            for name in subsets
        }
    )
    running_window = (
        Window.partitionBy(label_col, "range_no")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positions = {}
    for name, in_subset in subsets.items():
        position = col(name)["before"] + count_if(in_subset).over(running_window) - 1
        positions[name] = when(
            in_subset,
            struct(position.alias("position"), col(name)["size"].alias("size")),
        )
    return (
        bucketed.join(broadcast_or_checkpoint(offsets), [label_col, "range_no"])
        .withColumns(positions)
        .drop("range_no")
    )


def assign_shuffled_folds(
    df: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    label_col: str = LABEL,
    key_col: str = KEY,
) -> DataFrame:
    """Add a stratified, pseudo-random ``fold``; fold sizes within a class differ by at most 1."""
    key_hash = seeded_hash("fold", seed, col(key_col))
    bucketed = df.withColumn("range_no", shiftright(key_hash, 64 - _range_bits(df)))
    indexed = _with_class_positions(
        bucketed, [key_hash, col(key_col)], label_col, {"place": lit(True)}
    )
    return indexed.select(
        *df.columns, (col("place.position") % n_folds).cast("int").alias("fold")
    )


def _contiguous_fold_index(struct_col: str, n_folds: int) -> Column:
    return expr(f"cast({n_folds} * {struct_col}.position div {struct_col}.size as int)")


def assign_ordered_folds(
    df: DataFrame, n_folds: int = N_FOLDS, label_col: str = LABEL, key_col: str = KEY
) -> DataFrame:
    """Add ``class_position`` in key order and a stratified ``fold`` with one contiguous block of each class."""
    bucketed = build_quantile_bucketizer(df, key_col).transform(df)
    indexed = _with_class_positions(
        bucketed, [col(key_col)], label_col, {"place": lit(True)}
    )
    return indexed.select(
        *df.columns,
        col("place.position").alias("class_position"),
        _contiguous_fold_index("place", n_folds).alias("fold"),
    )


def assign_ordered_folds_by_subset(
    df: DataFrame,
    subsets: Mapping[str, Column],
    n_folds: int = N_FOLDS,
    label_col: str = LABEL,
    key_col: str = KEY,
) -> DataFrame:
    """Assign folds as in ``assign_ordered_folds`` for several subsets in one shuffle.

    Adds one fold column per subset, which is null for rows outside that subset.
    """
    bucketed = build_quantile_bucketizer(df, key_col).transform(df)
    indexed = _with_class_positions(bucketed, [col(key_col)], label_col, subsets)
    return indexed.select(
        *df.columns,
        *[_contiguous_fold_index(name, n_folds).alias(name) for name in subsets],
    )


def with_bootstrap_draws(
    df: DataFrame, n_members: int, row_fraction: float, seed: int, key_col: str = KEY
) -> DataFrame:
    """Add ``draws``, the number of times the row appears in each ensemble member's bootstrap sample.

    Independent Poisson counts need no total row count or shuffle; ``row_fraction`` holds in expectation.
    """
    member_ids = sequence(lit(0), lit(n_members - 1))
    uniforms = transform(
        member_ids,
        lambda member_id: uniform(
            seeded_hash("bootstrap", seed, col(key_col), member_id)
        ),
    )
    return df.withColumn(
        "draws", transform(uniforms, lambda u: poisson(u, row_fraction))
    )


def sample_feature_subsets(
    n_features: int, n_members: int, feature_fraction: float, seed: int
) -> list[tuple[int, ...]]:
    """Return sorted feature indices for each ensemble member, sampled without replacement."""
    rng = random.Random(seed)
    subset_size = max(1, int(feature_fraction * n_features))
    return [
        tuple(sorted(rng.sample(range(n_features), subset_size)))
        for _ in range(n_members)
    ]


def head_sample(
    df: DataFrame, n: int | None = N_EXPLAINED, key_col: str = KEY
) -> DataFrame:
    """Return the first ``n`` rows in key order, or all rows if ``n`` is None."""
    return df if n is None else df.orderBy(key_col).limit(n)


def uniform_sample(
    df: DataFrame, n: int, seed: int = SEED, key_col: str = KEY
) -> DataFrame:
    """Return a deterministic uniform sample of ``n`` rows without replacement, or all rows if there are fewer."""
    return df.orderBy(seeded_hash("sample", seed, col(key_col)), key_col).limit(n)
