"""Validation and deduplication of logged model scores, and joins to candidate labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_set,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from ballotlens.domain import KEY, LABEL, PERIOD
from ballotlens.functions.numeric import sum_columns, finite_or_null, predicted_class
from ballotlens.operators.features import is_labelled


def _has_valid_probability() -> Column:
    """Check that ``p1`` is in [0, 1]; scoring failures leave it null, NaN or out of range."""
    return col("p1").between(0, 1)


def labelled_scores(scores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate valid scores, join them to labelled candidates and add ``prediction``.

    The join and the deduplication share one shuffle on the candidate key. Deduplication starts map-side
    and leaves one row per candidate and model. All columns of ``scores`` are shuffled, so that multiple
    references in one query can reuse the exchange. Supports streaming DataFrames.
    """
    valid_scores = scores.where(_has_valid_probability())
    if scores.isStreaming:
        deduplicated = valid_scores.distinct()
    else:
        distinct_scores = collect_set(struct(*valid_scores.drop(KEY).columns)).alias(
            "scores"
        )
        deduplicated = (
            valid_scores.groupBy(KEY).agg(distinct_scores).select(KEY, inline("scores"))
        )
    return deduplicated.join(candidates.where(is_labelled()), KEY).withColumn(
        "prediction", predicted_class(col("p1"))
    )


def logged_margins(scores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate finite margins by candidate and model, and inner join the candidate's election and label."""
    deduplicated = scores.where(finite_or_null("margin").isNotNull()).dropDuplicates(
        [KEY, "model_name"]
    )
    return deduplicated.select("model_name", KEY, "margin").join(
        candidates.select(KEY, PERIOD, LABEL), KEY
    )


def member_probabilities(scores: DataFrame, members: Sequence[str]) -> DataFrame:
    """Pivot scores into one ``member_p1`` array per candidate, in ``members`` order.

    Candidates without a valid score from every ensemble member are dropped.
    """
    member_aggs = [
        F.max(when(col("model_name") == member, col("p1"))) for member in members
    ]
    return (
        scores.where(_has_valid_probability() & col("model_name").isin(list(members)))
        .groupBy(KEY)
        .agg(array(*member_aggs).cast("array<double>").alias("member_p1"))
        .where(size(array_compact("member_p1")) == len(members))
    )


def weighted_mean(
    probabilities: Sequence[Column], weights: Sequence[float] | None = None
) -> Column:
    """Return the weighted mean of the probabilities (soft voting), using equal weights by default."""
    weights = weights or [1.0] * len(probabilities)
    return sum_columns(
        p * float(weight) for p, weight in zip(probabilities, weights, strict=True)
    ) / float(sum(weights))


def soft_vote(scores: DataFrame, members: Sequence[str]) -> DataFrame:
    """Return the min, max and mean probability and predicted class per candidate scored by every member."""
    probabilities = col("member_p1")
    p_min = array_min(probabilities)
    p_max = array_max(probabilities)
    p_mean = aggregate(probabilities, lit(0.0), lambda acc, p: acc + p) / size(
        probabilities
    )
    return (
        member_probabilities(scores, members)
        # Clamp the mean: floating-point error can push it outside [min, max] when the probabilities are equal.
        .select(
            KEY,
            p_min.alias("p_min"),
            p_max.alias("p_max"),
            greatest(p_min, least(p_max, p_mean)).alias("p1"),
        ).withColumn("prediction", predicted_class(col("p1")))
    )
