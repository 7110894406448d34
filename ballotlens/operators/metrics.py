"""Confusion matrix counts, derived classification metrics, and ROC AUC.

Predictions are rows with a 0/1 label, a 0/1 ``prediction`` and the probability ``p1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    floor,
    lit,
    spark_partition_id,
    stddev_pop,
    when,
)

from ballotlens.domain import LABEL
from ballotlens.functions.numeric import ratio
from ballotlens.operators.joins import broadcast_or_checkpoint
from ballotlens.operators.sampling import build_quantile_bucketizer
from ballotlens.runtime import checkpoint

# The cells of the confusion matrix, as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
RATES = ("accuracy", "precision", "recall", "f1")


def confusion_counts(
    predictions: DataFrame,
    by: Sequence[str],
    label_col: str = LABEL,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn``, ``tp`` and any ``extra_aggs`` per group.

    Empty cells are 0. Supports streaming DataFrames.
    """
    return predictions.groupBy(*by).agg(
        *[
            count_if(
                (col(label_col) == actual) & (col("prediction") == predicted)
            ).alias(cell)
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        ],
        *extra_aggs,
    )


def confusion_matrix() -> Column:
    """Return the confusion counts as the nested array ``[[tn, fp], [fn, tp]]``."""
    return array(array("tn", "fp"), array("fn", "tp"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``n_won``, ``n_lost``, accuracy, precision, recall and F1.

    Precision, recall and F1 treat elected as the positive class and are 0 when the denominator is zero.
    """
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    n_rows = tn + fp + fn + tp
    return counts.withColumns(
        {
            "n_rows": n_rows,
            "n_won": fn + tp,
            "n_lost": tn + fp,
            "accuracy": ratio(tp + tn, n_rows),
            "precision": coalesce(ratio(tp, tp + fp), lit(0.0)),
            "recall": coalesce(ratio(tp, tp + fn), lit(0.0)),
            "f1": coalesce(ratio(2 * tp, 2 * tp + fp + fn), lit(0.0)),
        }
    )


def classification_metrics(
    predictions: DataFrame, by: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute the confusion counts and the ``with_rates`` metrics per group."""
    return with_rates(confusion_counts(predictions, by, label_col))


def _exclusive_running_sum(value: Column, by: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value


def _class_counts() -> tuple[Column, Column]:
    return (col("fn") + col("tp")).cast("double"), col("tn") + col("fp")


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _count_aggregated_scores(
    predictions: DataFrame, by: Sequence[str], label_col: str, ranges: Bucketizer | None
) -> DataFrame:
    """Compute confusion counts, concordant ``pairs`` and ``n_thresholds`` per group and ``range_no``."""
    n_pos, n_neg = _class_counts()
    counts = confusion_counts(predictions, [*by, "p1"], label_col)
    if ranges is None:
        bucketed = counts.repartitionByRange(*by, "p1").withColumn(
            "range_no", spark_partition_id()
        )
    else:
        bucketed = ranges.transform(counts).withColumn(
            "range_no", col("range_no").cast("int")
        )
    return (
        bucketed.withColumn(
            "pairs",
            n_pos
            * (_exclusive_running_sum(n_neg, [*by, "range_no"], "p1") + n_neg / 2),
        )
        .groupBy(*by, "range_no")
        .agg(*_sum_columns(*CONFUSION_CELLS, "pairs"), count("*").alias("n_thresholds"))
    )


def _split_large_groups(
    predictions: DataFrame, ranges: Bucketizer | None, is_large: Column
) -> DataFrame:
    """Add each score's ``range_no`` and the salt column ``part``; small groups are not split.

    A score frequent enough to skew a range is one of the quantiles used as range boundaries. Each boundary
    value therefore gets its own range, which needs no sorting and is salted across many tasks.
    """
    # Adding zero normalizes -0.0 to 0.0, so that no range boundary separates the two.
    scores = predictions.withColumn("p1", col("p1") + 0.0)
    if ranges is None:
        ranges = build_quantile_bucketizer(scores.where(is_large), "p1")
    is_boundary = col("p1").isin(ranges.getSplits())
    return ranges.transform(scores).withColumns(
        {
            "range_no": when(
                is_large, 2 * col("range_no").cast("int") - is_boundary.cast("int")
            ).otherwise(0),
            "part": when(is_large & is_boundary, spark_partition_id()).otherwise(0),
        }
    )


def _count_raw_scores(
    scores: DataFrame, by: Sequence[str], label_col: str, salt_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``_count_aggregated_scores`` counts per group in one shuffle, without pre-aggregation.

    A group's ``lead`` is its concordant minus its discordant pairs. Ties do not contribute to it, so a group
    of equal scores can be split by ``salt_cols``.
    """
    window = Window.partitionBy(*by, *salt_cols).orderBy("p1")
    actual = when(col("prediction").isin(0, 1), col(label_col))
    running_pos, running_neg = (
        count_if(actual == value).over(window) for value in (1, 0)
    )
    ranked = (
        scores.select(*by, *salt_cols, label_col, "prediction", "p1")
        .repartition(*by, *salt_cols)
        .withColumns(
            {
                "lead": when(actual == 1, running_neg)
                .when(actual == 0, -running_pos)
                .otherwise(0),
                "threshold_no": dense_rank().over(window).cast("bigint"),
            }
        )
    )
    counts = confusion_counts(
        ranked,
        by,
        label_col,
        [*_sum_columns("lead"), F.max("threshold_no").alias("n_thresholds")],
    )
    n_pos, n_neg = _class_counts()
    return counts.withColumn("pairs", (n_pos * n_neg + col("lead")) / 2).drop("lead")


def _combine_ranges(range_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    n_pos, n_neg = _class_counts()
    return (
        range_counts.withColumn(
            "pairs",
            col("pairs") + n_pos * _exclusive_running_sum(n_neg, by, "range_no"),
        )
        .groupBy(*by)
        .agg(*_sum_columns(*CONFUSION_CELLS, "pairs", "n_thresholds"))
    )


def evaluate(
    predictions: DataFrame,
    by: Sequence[str],
    label_col: str = LABEL,
    ranges: Bucketizer | None = None,
    is_large: Column | Literal[False] | None = None,
) -> DataFrame:
    """Compute ``classification_metrics``, the exact ``roc_auc`` and ``n_thresholds`` per group in one pass.

    AUC is the fraction of (elected, defeated) pairs that are concordant, with ties counted as half; it is
    null if only one class is present. To avoid sorting a large group in one task, rows are aggregated by score
    and split into balanced ranges, and pairs are counted within and then across ranges. Passing precomputed
    ``ranges`` of ``p1`` avoids the shuffle Spark needs to determine its own.

    Pre-aggregation helps little with many small groups, which have few tied scores. In that case pass
    ``is_large``, a predicate on the ``by`` columns, or False if no group is large. Only large groups are then
    split, and the scores are shuffled once. The result is the same.
    """
    if is_large is None:
        counts = _combine_ranges(
            _count_aggregated_scores(predictions, by, label_col, ranges), by
        )
    elif is_large is False:
        counts = _count_raw_scores(predictions, by, label_col)
    else:
        bucketed = _split_large_groups(predictions, ranges, is_large)
        counts = _combine_ranges(
            _count_raw_scores(bucketed, [*by, "range_no"], label_col, ["part"]), by
        )
    n_pos, n_neg = _class_counts()
    return (
        with_rates(counts)
        .withColumn("roc_auc", ratio(col("pairs"), n_pos * n_neg))
        .drop("pairs")
    )


def bounded_auc(
    predictions: DataFrame,
    by: Sequence[str],
    max_width: float = 0.01,
    n_bins: int = 16_384,
    label_col: str = LABEL,
) -> DataFrame:
    """Compute ``approx_auc`` per group, with guaranteed bounds ``auc_low`` and ``auc_high``.

    A histogram of the probabilities orders all pairs except those within the same bin, and a bin of equal
    scores contains only ties. The bounds are at most ``max_width`` apart: groups whose scores are
    concentrated in too few bins fall back to exact evaluation.
    """
    histogram = predictions.groupBy(*by, floor(col("p1") * n_bins).alias("bin")).agg(
        count_if(col(label_col) == 1).alias("won"),
        count_if(col(label_col) == 0).alias("lost"),
        (F.min("p1") < F.max("p1")).alias("is_mixed"),
    )
    n_pos = col("won").cast("double")
    n_neg = col("lost")
    total_pairs = F.sum(n_pos) * F.sum(n_neg)
    estimates = checkpoint(
        histogram.withColumn(
            "pairs", n_pos * (_exclusive_running_sum(n_neg, by, "bin") + n_neg / 2)
        )
        .groupBy(*by)
        .agg(
            F.sum("won").alias("n_won"),
            F.sum("lost").alias("n_lost"),
            ratio(F.sum("pairs"), total_pairs).alias("approx_auc"),
            ratio(
                F.sum(when(col("is_mixed"), n_pos * n_neg).otherwise(0.0)), total_pairs
            ).alias("width"),
        )
    )

    exceeds_max_width = coalesce(col("width") > max_width, lit(False))
    fallback_groups = broadcast_or_checkpoint(
        estimates.where(exceeds_max_width).select(*by)
    )
    if not fallback_groups.isEmpty():
        exact = evaluate(
            predictions.join(fallback_groups, list(by), "left_semi"), by, label_col
        )
        exact = exact.withColumns({"approx_auc": col("roc_auc"), "width": lit(0.0)})
        estimates = estimates.where(~exceeds_max_width).unionByName(
            exact.select(*estimates.columns)
        )
    estimate = col("approx_auc")
    margin = col("width") / 2
    return estimates.withColumns(
        {"auc_low": estimate - margin, "auc_high": estimate + margin}
    ).drop("width")


def fold_scores(
    predictions: DataFrame,
    by: Sequence[str],
    fold_col: str = "fold",
    metric: str = "f1",
) -> DataFrame:
    """Compute ``classification_metrics`` per group and fold, plus each group's ``cv_mean`` and ``cv_std``.

    These are the unweighted mean and the population standard deviation of ``metric`` across folds.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(fold_col)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return classification_metrics(predictions, [*by, fold_col]).withColumns(
        {"cv_mean": avg(metric).over(window), "cv_std": stddev_pop(metric).over(window)}
    )


def validation_scores(validation_df: DataFrame, fold_col: str = "fold") -> DataFrame:
    """Return the ``cv_mean`` and ``cv_std`` of F1 across the validation folds for each ``model_name``."""
    return (
        fold_scores(validation_df, ["model_name"], fold_col)
        .select("model_name", "cv_mean", "cv_std")
        .distinct()
    )


def evaluate_models(
    test_df: DataFrame,
    validation_df: DataFrame,
    fold_col: str = "fold",
    ranges: Bucketizer | None = None,
) -> DataFrame:
    """Return test metrics per ``model_name``, joined with its cross-validation F1 where available."""
    return evaluate(test_df, ["model_name"], ranges=ranges).join(
        validation_scores(validation_df, fold_col), "model_name", "left"
    )
