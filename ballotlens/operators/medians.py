"""Compute exact medians for many features at once, at any scale.

Spark's ``median`` gathers every distinct value of a group in one task. Here a quantile sketch first
brackets each feature's median, and only the few values inside the bracket are then counted and
sorted. Two scans handle up to 40 million rows per group; each extra scan raises that limit 200-fold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    shiftright,
    try_divide,
    when,
)

from ballotlens.functions.sql_text import finite_sql
from ballotlens.operators.features import feature_name, unpivot_features
from ballotlens.operators.joins import broadcast_or_checkpoint
from ballotlens.runtime import coalesce_for_sketching

SKETCH_ACCURACY = 10_000
GRID_STEPS = 1_000
# A bracket spans at most four grid steps; the fifth allows for the sketch's approximation error.
BRACKET_SHARE = 5 / GRID_STEPS
MAX_BRACKET_VALUES = 200_000


def approx_medians(
    rows: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_values`` and an approximate ``median`` (0.01% rank error) per group and feature in one scan."""
    return (
        unpivot_features(coalesce_for_sketching(rows), features, keep=by)
        .groupBy(*by, "feature_idx")
        .agg(
            count("value").alias("n_values"),
            percentile_approx("value", 0.5, SKETCH_ACCURACY).alias("median"),
        )
        .withColumn("feature", feature_name(features))
    )


def exact_medians(
    rows: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    max_bracket: int = MAX_BRACKET_VALUES,
) -> DataFrame:
    """Compute ``n_values`` and the exact ``median`` of the finite values for each group and feature that has any.

    For an even count, the median is the mean of the two middle values. No task sorts more than about
    ``max_bracket`` values of a feature.
    """
    # The two middle values may never leave the bracket, so a limit below 2 could loop forever.
    max_bracket = max(max_bracket, 2)
    keys = [*by, "feature_idx"]
    values_df = unpivot_features(
        coalesce_for_sketching(rows), features, keep=by
    ).dropna(subset=["value"])
    bracketed_df = values_df.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    while True:
        brackets = broadcast_or_checkpoint(_narrow_brackets(bracketed_df, keys))
        bracketed_df = values_df.join(brackets, keys)
        if brackets.where(col("n_sketched") * BRACKET_SHARE > max_bracket).isEmpty():
            return _medians_from_brackets(bracketed_df, keys).withColumn(
                "feature", feature_name(features)
            )


def _median_ranks(n_values: Column) -> tuple[Column, Column]:
    """Return the 1-based ranks of the two middle values, which are equal for an odd count."""
    return shiftright(n_values + 1, 1), shiftright(n_values, 1) + 1


def _narrow_brackets(bracketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tighten ``low`` and ``high`` to approximate quantiles that still enclose both middle values."""
    value = col("value")
    low = col("low")
    high = col("high")
    # Exclude values equal to a bound from the sketch so that heavy ties cannot stall convergence.
    interior_value = when((value > low) & (value < high), value)
    quantile_levels = expr(
        f"array({', '.join(f'{step / GRID_STEPS}D' for step in range(GRID_STEPS + 1))})"
    )
    sketches = bracketed_df.groupBy(*keys).agg(
        first("low").alias("low"),
        first("high").alias("high"),
        count("*").alias("n_values"),
        count_if(value <= low).alias("n_below"),
        count(interior_value).alias("n_sketched"),
        percentile_approx(interior_value, quantile_levels, SKETCH_ACCURACY).alias(
            "grid"
        ),
    )

    def rank_to_grid_step(rank: Column) -> Column:
        return try_divide((rank - col("n_below")) * GRID_STEPS, col("n_sketched"))

    def get_quantile(step: Column) -> Column:
        return get("grid", step.try_cast("int"))

    lower_rank, upper_rank = _median_ranks(col("n_values"))
    lower_step = least(floor(rank_to_grid_step(lower_rank - 1)) - 1, lit(GRID_STEPS))
    upper_step = greatest(ceil(rank_to_grid_step(upper_rank)) + 1, lit(0))
    return sketches.select(
        *keys,
        coalesce(get_quantile(lower_step), low).alias("low"),
        coalesce(get_quantile(upper_step), high).alias("high"),
        "n_sketched",
    )


def _medians_from_brackets(bracketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute medians from cumulative counts. Clamping to the bracket does not change the middle values."""
    clamped = greatest("low", least("high", "value"))
    counts = bracketed_df.groupBy(*keys, clamped.alias("value")).count()
    window = Window.partitionBy(*keys)
    cumulative_counts = counts.withColumns(
        {
            "n_up_to": F.sum("count").over(window.orderBy("value")),
            "n_values": F.sum("count").over(window),
        }
    )
    lower, upper = (
        F.min(when(col("n_up_to") >= rank, col("value")))
        for rank in _median_ranks(col("n_values"))
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("n_values").alias("n_values"),
        when(lower == upper, lower).otherwise(lower / 2 + upper / 2).alias("median"),
    )


def group_medians(
    train_df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Build a lookup table of each group's ``medians`` in feature order, with null for features without values."""
    medians_sql = ", ".join(
        f"max(median) filter (where feature_idx = {index})"
        for index in range(len(features))
    )
    return broadcast_or_checkpoint(
        exact_medians(train_df, features, by)
        .groupBy(*by)
        .agg(expr(f"array({medians_sql}) as medians"))
    )


def impute_by_group(
    rows: DataFrame, medians: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Impute missing and non-finite values using the ``group_medians`` output.

    A feature with no median in a group is set to 0 for the whole group, so no statistic or tree uses it.
    """
    imputed_columns = {
        name: expr(
            f"if(medians[{index}] is null, 0D, {finite_sql(name, f'medians[{index}]')})"
        )
        for index, name in enumerate(features)
    }
    return (
        rows.join(medians, list(by), "left")
        .withColumns(imputed_columns)
        .drop("medians")
    )
