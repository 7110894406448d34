"""Tests for ANOVA, correlation and rank aggregation on datasets small enough to verify by hand."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from ballotlens.operators import ranking
from ballotlens.operators.statistics import (
    anova_f,
    corr_matrix,
    high_corr_pairs,
    ranked_anova,
)
from ballotlens.sources.tables import inline_table

FEATURE_NAMES = ["constant", "rising", "separating", "shifted", "falling"]


@pytest.fixture
def rows(spark):
    records = [
        (int(x > 3), 0.1, float(x), 0.3 * (x > 3), 1e9 + x, -2.0 * x)
        for x in range(1, 7)
    ]
    return inline_table(
        spark,
        records,
        "eleito int, " + ", ".join(f"{name} double" for name in FEATURE_NAMES),
    )


def test_anova_matches_worked_example(rows):
    scores = {row.feature: row for row in ranked_anova(rows, FEATURE_NAMES).collect()}
    for name in ("rising", "shifted", "falling"):
        assert (scores[name].f_score, scores[name].p_value) == pytest.approx(
            (13.5, 0.0213116), rel=1e-5
        )
    assert (scores["separating"].f_score, scores["separating"].p_value) == (math.inf, 0)
    assert (scores["constant"].f_score, scores["constant"].p_value) == (None, None)
    assert [scores[name].anova_rank for name in FEATURE_NAMES] == [5, 2, 1, 3, 4]


@pytest.mark.parametrize("statistic", [ranked_anova, corr_matrix])
def test_overflow_on_squaring_raises_with_feature_name(rows, statistic):
    overflow_df = rows.withColumn(
        "rising", when(col("rising") == 2, 1e200).otherwise(col("rising"))
    )
    with pytest.raises(PySparkException, match="too large to analyse in: rising"):
        statistic(overflow_df, FEATURE_NAMES).collect()


@pytest.mark.parametrize("condition", ["eleito = 1", "rising IN (1, 6)"])
def test_anova_requires_two_classes_and_three_rows(rows, condition):
    assert {
        row.f_score for row in anova_f(rows.where(condition), FEATURE_NAMES).collect()
    } == {None}


def test_correlation_is_bounded_signed_and_null_for_constant_feature(rows):
    matrix = corr_matrix(rows, FEATURE_NAMES)
    correlations = {
        (row.feature1, row.feature2): row.correlation for row in matrix.collect()
    }
    assert {correlations["constant", name] for name in FEATURE_NAMES} == {None}
    assert correlations["shifted", "shifted"] == 1
    assert -1 <= correlations["rising", "falling"] == pytest.approx(-1)
    assert all(
        correlations[first, second] == correlations[second, first]
        for first, second in correlations
    )
    top_pairs = (
        high_corr_pairs(matrix)
        .orderBy("strength_rank")
        .select("feature1", "feature2")
        .take(3)
    )
    assert top_pairs == [
        ("rising", "shifted"),
        ("rising", "falling"),
        ("shifted", "falling"),
    ]
    assert high_corr_pairs(matrix, threshold=1.0).isEmpty()


@pytest.fixture
def scores(spark):
    def make_scores_df(column_ddl, values):
        return inline_table(
            spark,
            zip(range(4), "abcd", values),
            f"feature_idx int, feature string, {column_ddl}",
        )

    return {
        "anova": make_scores_df("f_score double", [9.0, 8.0, 7.0, None]),
        "forest": make_scores_df("importance double", [0.1, 0.4, 0.3, 0.2]),
        "shap": make_scores_df("importance double", [0.1, 0.3, 0.3, 0.2]),
        "rfe": make_scores_df("ranking int", [1, 3, 2, 1]),
    }


def mean_ranks(scores, **options):
    return [
        row.mean_rank
        for row in ranking.with_consensus_rank(
            ranking.join_method_scores(**scores), **options
        )
        .orderBy("feature")
        .collect()
    ]


def test_consensus_with_ties(scores):
    assert mean_ranks(scores) == [2.3, 2.3, 2.3, 2.5]
    assert mean_ranks(scores, count_rfe_twice=False) == [2.625, 2.125, 2.375, 2.875]
    consensus_df = ranking.with_consensus_rank(
        ranking.join_method_scores(**scores), n_selected=2
    )
    assert ranking.select_top_features(
        consensus_df.where("selected"), "final_rank"
    ) == ["a", "b"]


def test_consensus_ignores_missing_methods_and_scores(scores):
    partial_scores = {
        "anova": scores["anova"],
        "forest": scores["forest"].where("feature <> 'b'"),
    }
    assert mean_ranks(partial_scores) == [2, 2, 2, 3]
    assert not {"shap_rank", "rfe_rank"} & set(
        ranking.with_consensus_rank(
            ranking.join_method_scores(**partial_scores)
        ).columns
    )
