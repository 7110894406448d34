"""Feature ranking and rank aggregation across feature selection methods.

Every DataFrame here has one row per feature and group, so window partitions stay small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rank, row_number, when

from ballotlens.functions.numeric import sum_columns
from ballotlens.operators.joins import collect_small, union_all

N_SELECTED = 10
# Scores equal to this many decimal places are tied; further digits depend on summation order.
SCORE_DECIMALS = 9


def ordinal_rank(
    score_col: str, by: Sequence[str] = (), decimals: int = SCORE_DECIMALS
) -> Column:
    """Return the 1-based rank by descending score, with nulls last and ties broken by feature index."""
    window = Window.partitionBy(*by).orderBy(
        F.round(score_col, decimals).desc_nulls_last(), "feature_idx"
    )
    return row_number().over(window)


def average_rank(score_col: str, ascending: bool = False) -> Column:
    """Return the 1-based rank, averaged over ties; null scores get a null rank."""
    score = F.round(score_col, SCORE_DECIMALS)
    window = Window.orderBy(
        score.asc_nulls_last() if ascending else score.desc_nulls_last()
    )
    # The running count includes all rows tied with the current one, so it is the last position of the tie.
    return when(score.isNotNull(), (rank().over(window) + count("*").over(window)) / 2)


def join_method_scores(
    anova: DataFrame,
    forest: DataFrame | None = None,
    shap: DataFrame | None = None,
    rfe: DataFrame | None = None,
) -> DataFrame:
    """Left join each method's scores onto the ANOVA features. Omitted methods add no column."""
    joined = anova.select("feature_idx", "feature", "f_score")
    for scores, input_col, output_col in (
        (forest, "importance", "forest_importance"),
        (shap, "importance", "shap_importance"),
        (rfe, "ranking", "rfe_ranking"),
    ):
        if scores is not None:
            joined = joined.join(
                scores.select("feature", col(input_col).alias(output_col)),
                "feature",
                "left",
            )
    return joined


def with_consensus_rank(
    scores: DataFrame, n_selected: int = N_SELECTED, count_rfe_twice: bool = True
) -> DataFrame:
    """Add per-method ranks, ``mean_rank``, ``final_rank`` and ``selected`` to ``join_method_scores`` output.

    By default recursive feature elimination (RFE) counts twice: the mean includes both its rank and its raw ranking.
    """
    ranks = {"anova_rank": ordinal_rank("f_score")}
    for method in ("forest", "shap"):
        if f"{method}_importance" in scores.columns:
            ranks[f"{method}_rank"] = average_rank(f"{method}_importance")
    rank_cols = list(ranks)
    if "rfe_ranking" in scores.columns:
        ranks["rfe_rank"] = average_rank("rfe_ranking", ascending=True)
        rank_cols += ["rfe_rank", "rfe_ranking"] if count_rfe_twice else ["rfe_rank"]

    rank_sum = sum_columns(coalesce(rank_col, lit(0)) for rank_col in rank_cols)
    n_ranks = sum_columns(
        col(rank_col).isNotNull().cast("int") for rank_col in rank_cols
    )
    return (
        scores.withColumns(ranks)
        .withColumn("mean_rank", rank_sum / n_ranks)
        .withColumn(
            "final_rank", row_number().over(Window.orderBy("mean_rank", "anova_rank"))
        )
        .withColumn("selected", col("final_rank") <= n_selected)
    )


def consensus_columns(ranks: DataFrame) -> list[str]:
    """List the report columns of ``with_consensus_rank`` output: available scores and ranks, then the result."""
    method_cols = (
        "forest_importance",
        "forest_rank",
        "shap_importance",
        "shap_rank",
        "rfe_ranking",
        "rfe_rank",
    )
    available_cols = [name for name in method_cols if name in ranks.columns]
    return [
        "feature",
        "f_score",
        "anova_rank",
        *available_cols,
        "mean_rank",
        "selected",
    ]


def select_top_features(
    ranked: DataFrame, rank_col: str, n: int = N_SELECTED
) -> list[str]:
    """Return the names of the top ``n`` features by ``rank_col``, best first."""
    return [
        row.feature
        for row in collect_small(ranked.orderBy(rank_col).limit(n), "features")
    ]


def top_k_scores(
    scores_by_method: Mapping[str, tuple[DataFrame, str]], k: int = N_SELECTED
) -> DataFrame:
    """Return the top ``k`` scores per method, given each method's DataFrame and score column name."""
    scores = union_all(
        df.select(
            lit(method).alias("method"),
            "feature_idx",
            "feature",
            col(score_col).alias("score"),
        )
        for method, (df, score_col) in scores_by_method.items()
    )
    ranked = scores.select(
        "method",
        ordinal_rank("score", by=["method"]).alias("score_rank"),
        "feature",
        "score",
    )
    return ranked.where(col("score_rank") <= k)
