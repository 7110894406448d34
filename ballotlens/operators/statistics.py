"""Feature statistics: ANOVA against the label and pairwise Pearson correlation.

Both expect rows without missing values and aggregate them to a few moments per group and feature, in a
single scan with map-side aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    covar_pop,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    raise_error,
    row_number,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from ballotlens.domain import LABEL
from ballotlens.functions.numeric import f_upper_tail
from ballotlens.operators.features import feature_array, feature_name, unpivot_features
from ballotlens.operators.ranking import ordinal_rank

HIGH_CORRELATION = 0.8
N_TOP_PAIRS = 5
# Correlations equal to this many decimals are treated as ties; further digits depend on summation order.
CORRELATION_DECIMALS = 9


def _raise_on_overflow(sum_of_squares: Column, feature: Column) -> Column:
    """Return the sum of squares, or fail the query with the feature name if it overflowed a double."""
    error_message = concat(lit("Values too large to analyse in: "), feature)
    return when(sum_of_squares >= math.inf, raise_error(error_message)).otherwise(
        sum_of_squares
    )


def anova_f(
    rows: DataFrame, features: Sequence[str], label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a one-way ANOVA against a 0/1 label for each group and feature.

    Returns ``n_rows``, ``mean_lost``, ``mean_won``, ``f_score`` and ``p_value``. F is null for a constant
    feature, a single class or fewer than three rows, and infinite if the feature varies only between classes.
    """
    class_moments = (
        unpivot_features(rows, features, keep=[*by, label])
        .groupBy(*by, "feature_idx", label)
        .agg(
            struct(
                count("*").alias("n"),
                avg("value").alias("mean"),
                var_pop("value").alias("variance"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            ).alias("moments")
        )
    )
    pivoted_moments = class_moments.groupBy(*by, "feature_idx").agg(
        F.sum("moments.n").alias("n_rows"),
        F.max(when(col(label) == 0, col("moments"))).alias("lost"),
        F.max(when(col(label) == 1, col("moments"))).alias("won"),
    )

    n_rows = col("n_rows")
    lost = col("lost")
    won = col("won")
    ss_between = lost["n"] / n_rows * won["n"] * (won["mean"] - lost["mean"]) ** 2
    ss_within = lost["n"] * lost["variance"] + won["n"] * won["variance"]
    # Detect constant values by comparing min and max, since a computed variance may not be exactly 0.
    constant_per_class = (lost["low"] == lost["high"]) & (won["low"] == won["high"])
    is_undefined = (
        lost.isNull()
        | won.isNull()
        | (n_rows < 3)
        | (constant_per_class & (lost["low"] == won["low"]))
    )
    name = feature_name(features)
    f_score = (
        when(is_undefined, None)
        .when(constant_per_class, math.inf)
        .otherwise(
            try_divide(
                _raise_on_overflow(ss_between, name),
                _raise_on_overflow(ss_within, name) / (n_rows - 2),
            )
        )
    )
    return pivoted_moments.select(
        *by,
        "feature_idx",
        name.alias("feature"),
        "n_rows",
        lost["mean"].alias("mean_lost"),
        won["mean"].alias("mean_won"),
        f_score.alias("f_score"),
    ).withColumn("p_value", f_upper_tail(col("f_score"), lit(1), n_rows - 2))


def ranked_anova(
    rows: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return the ``anova_f`` results with a 1-based ``anova_rank`` by descending F score."""
    return anova_f(rows, features, label).withColumn(
        "anova_rank", ordinal_rank("f_score")
    )


def corr_matrix(
    rows: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's r for every ordered feature pair in each group; null if either feature is constant.

    Columns: ``idx1``, ``idx2``, ``feature1``, ``feature2``, ``correlation``.
    """
    covariance_rows = (
        rows.select(
            *by, *features, posexplode(feature_array(features)).alias("idx1", "value")
        )
        .groupBy(*by, "idx1")
        .agg(
            array(*[covar_pop("value", name) for name in features]).alias(
                "covariances"
            ),
            (F.min("value") < F.max("value")).alias("varies"),
        )
    )
    sorted_rows = sort_array(collect_list(struct("idx1", "varies", "covariances")))
    feature_indices = sequence(lit(0), lit(len(features) - 1))
    cells = (
        covariance_rows.groupBy(*by)
        .agg(sorted_rows.alias("matrix"))
        .where(size("matrix") > 0)
        .withColumn("idx1", explode(feature_indices))
        .withColumn("idx2", explode(feature_indices))
    )

    def get_stddev(index_col: str) -> Column:
        matrix_row = col("matrix")[col(index_col)]
        variance = _raise_on_overflow(
            matrix_row["covariances"][col(index_col)], feature_name(features, index_col)
        )
        return when(matrix_row["varies"], sqrt(variance))

    # Read (i, j) and (j, i) from the same entry so that the result is exactly symmetric.
    covariance = col("matrix")[least("idx1", "idx2")]["covariances"][
        greatest("idx1", "idx2")
    ]
    r = try_divide(covariance, get_stddev("idx1") * get_stddev("idx2"))
    is_perfect = (col("idx1") == col("idx2")) | (F.abs(r) > 1)
    return cells.select(
        *by,
        "idx1",
        "idx2",
        feature_name(features, "idx1").alias("feature1"),
        feature_name(features, "idx2").alias("feature2"),
        when(is_perfect, signum(r)).otherwise(r).alias("correlation"),
    )


def feature_pairs(matrix: DataFrame) -> DataFrame:
    """Return each pair of distinct features in a ``corr_matrix`` once, with the lower index first."""
    return matrix.where(col("idx1") < col("idx2"))


def high_corr_pairs(
    matrix: DataFrame, threshold: float = HIGH_CORRELATION, by: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs whose absolute correlation is strictly above ``threshold``, with a ``strength_rank``."""
    abs_corr = F.abs("correlation")
    rank_window = Window.partitionBy(*by).orderBy(
        F.round(abs_corr, CORRELATION_DECIMALS).desc(), "idx1", "idx2"
    )
    correlated_pairs = feature_pairs(matrix).where(abs_corr > threshold)
    return correlated_pairs.withColumn("strength_rank", row_number().over(rank_window))


def top_corr_pairs(pairs: DataFrame, k: int = N_TOP_PAIRS) -> DataFrame:
    """Return the ``k`` most strongly correlated pairs per group from ``high_corr_pairs``."""
    return pairs.where(col("strength_rank") <= k)
