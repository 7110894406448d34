"""Test Shapley values against a brute-force reference, and fitted forests stored as node tables."""

import random
from functools import partial

import numpy as np
import pandas as pd
import pytest

from ballotlens.domain import FEATURES
from ballotlens.ml import training_rows
from ballotlens.operators import forest, shapley
from ballotlens.plans import saved_forest, saved_forest_sql, statistics_sql
from ballotlens.sources.tables import TABLE_COLUMNS, inline_table
from tests import brute_force
from tests.comparing import run_sql
from tests.tables import (
    make_edge_case_tables,
    make_labelled_rows,
    random_forest_nodes,
    read_report,
    write_tables,
)


@pytest.mark.parametrize(
    "explain",
    [
        shapley.shap_values,
        partial(shapley.shap_values, leaves_per_chunk=60),
        shapley.shap_values_of_few,
    ],
)
def test_shap_values_match_brute_force(spark, explain):
    nodes = random_forest_nodes(
        random.Random(2), n_trees=3, depth=9, features=[0, 1, 2, 4, 5, 6]
    )
    values = np.random.default_rng(2).integers(0, 6, (6, 7)).astype(float)
    nodes_df = inline_table(
        spark, [node.values() for node in nodes], TABLE_COLUMNS["forest_nodes"]
    )

    explanations = sorted(
        explain(make_labelled_rows(spark, values, [0] * 6), nodes_df).collect()
    )

    for row, features in zip(explanations, values, strict=True):
        assert row.shap_values == pytest.approx(
            brute_force.shapley_values(nodes, features), abs=1e-12
        )
        assert row.shap_values[3] == 0
        assert row.base_value == pytest.approx(
            brute_force.forest_expected_value(nodes, features, frozenset())
        )
        assert row.p1 == pytest.approx(
            brute_force.forest_expected_value(nodes, features, frozenset(range(7)))
        )


def test_forest_scores_are_independent_of_chunk_size(spark):
    nodes = random_forest_nodes(random.Random(3), n_trees=6, depth=3, features=[0, 1])
    values = np.random.default_rng(3).integers(0, 6, (30, 2)).astype(float)
    nodes_df = inline_table(
        spark, [node.values() for node in nodes], TABLE_COLUMNS["forest_nodes"]
    )
    input_df = make_labelled_rows(spark, values, [0] * 30)
    unchunked, chunked = (
        sorted(forest.score_with_forest(input_df, nodes_df, size).collect())
        for size in (1000, 10)
    )
    assert [row.p1 for row in chunked] == pytest.approx(
        brute_force.forest_probabilities(nodes, values)
    )
    assert [row.n_votes for row in chunked] == [row.n_votes for row in unchunked]


def test_surrogates_match_regression_on_sampled_neighbours(spark, tmp_path):
    # Feature 10 is constant in the training set, and many tree paths have contradictory split conditions.
    nodes = random_forest_nodes(
        random.Random(5), n_trees=4, depth=5, features=[0, 3, 10, 17], scale=1000
    )
    data_dir = write_tables(
        tmp_path, candidates=make_edge_case_tables()["candidates"], forest_nodes=nodes
    )
    candidates = brute_force.read_candidates(data_dir)
    train = brute_force.filter_training_rows(candidates)
    test_features = brute_force.filled(
        candidates[candidates.election_year == 2024], train
    )
    stddevs = brute_force.filled(train, train).std(ddof=0).to_numpy()
    offsets = np.random.default_rng(5).normal(size=(100_000, 18))
    pseudoinverse = np.linalg.pinv(np.column_stack([offsets, np.ones(len(offsets))]))

    explanations = saved_forest.local_surrogate_explanations(spark, data_dir).toPandas()
    weights = explanations.pivot(
        index="candidate_id", columns="feature", values="weight"
    )[list(FEATURES)]
    per_candidate = explanations.groupby("candidate_id").first()
    assert per_candidate.p1.to_numpy() == pytest.approx(
        brute_force.forest_probabilities(nodes, test_features.to_numpy()), abs=1e-12
    )
    assert (weights.drop(columns=[FEATURES[index] for index in (0, 3, 17)]) == 0).all(
        axis=None
    )
    for key, row in test_features.head(12).iterrows():
        expected = pseudoinverse @ brute_force.forest_probabilities(
            nodes, row.to_numpy() + offsets * stddevs
        )
        assert [*weights.loc[key], per_candidate.intercept[key]] == pytest.approx(
            expected, abs=0.002
        )


@pytest.fixture(scope="module")
def exact(awkward_dir):
    """Return the edge-case candidates and their brute-force Shapley values."""
    candidates = brute_force.read_candidates(awkward_dir)
    nodes = pd.read_parquet(f"{awkward_dir}/forest_nodes.parquet").to_dict("records")
    imputed_features = brute_force.filled(
        candidates, brute_force.filter_training_rows(candidates)
    )
    return candidates, imputed_features.apply(
        lambda row: brute_force.shapley_values(nodes, row), axis=1, raw=True
    )


def test_every_test_year_prediction_has_exact_shap_values(spark, awkward_dir, exact):
    candidates, shap_values = exact
    expected = shap_values[candidates.election_year == 2024].stack().to_dict()
    explanations = saved_forest.saved_forest_shap_values(spark, awkward_dir).collect()
    assert {row[:2]: row.shap_value for row in explanations} == pytest.approx(
        expected, abs=1e-12
    )


def test_base_value_plus_shap_values_equals_forest_score(spark, sample_dir):
    per_candidate = (
        saved_forest.saved_forest_shap_values(spark, sample_dir)
        .toPandas()
        .groupby("candidate_id")
    )
    scores = {
        row["candidate_id"]: row["p1"]
        for row in run_sql(saved_forest_sql.SAVED_FOREST_SCORES, sample_dir)
        if row["election_year"] == 2024
    }
    assert (
        per_candidate.base_value.first() + per_candidate.shap_value.sum()
    ).to_dict() == pytest.approx(scores, abs=1e-12)
    assert per_candidate.p1.first().to_dict() == pytest.approx(scores, abs=1e-12)


def test_shap_importance_over_all_and_first_100_training_rows(
    spark, awkward_dir, exact
):
    candidates, shap_values = exact
    abs_shap = shap_values.loc[brute_force.filter_training_rows(candidates).index].abs()
    result = (
        saved_forest.saved_forest_shap_importance(spark, awkward_dir)
        .toPandas()
        .set_index("feature")
    )
    assert result.importance.to_dict() == pytest.approx(abs_shap.mean().to_dict())
    assert result.importance_first_100.to_dict() == pytest.approx(
        abs_shap.head(100).mean().to_dict()
    )
    assert (
        result.importance_rank.to_dict()
        == abs_shap.mean().rank(ascending=False, method="first").to_dict()
    )


def test_sampled_shap_importance_approximates_full_result(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(saved_forest, "N_SAMPLED", 1_000)
    expected = {
        row.feature: row.importance
        for row in saved_forest.saved_forest_shap_importance(
            spark, sample_dir
        ).collect()
    }
    sampled = saved_forest.approx_shap_importance(spark, sample_dir).collect()
    assert {row.n_sampled for row in sampled} == {1_000}
    assert {row.feature: row.approx_importance for row in sampled} == pytest.approx(
        expected, rel=0.15, abs=0.001
    )


@pytest.fixture(scope="module")
def method_scores(awkward_dir, exact):
    candidates, shap_values = exact
    scores = {
        "anova": {
            row["feature"]: row["f_score"]
            for row in run_sql(statistics_sql.ANOVA_SCORES, awkward_dir)
        },
        "forest": {
            row["feature"]: row["importance"]
            for row in run_sql(saved_forest_sql.SAVED_FOREST_IMPORTANCE, awkward_dir)
        },
        "shap": shap_values.loc[brute_force.filter_training_rows(candidates).index]
        .head(100)
        .abs()
        .mean(),
    }
    return pd.DataFrame(scores, index=FEATURES).round(9)


def test_consensus_rank_orders_features_by_mean_rank(
    spark, awkward_dir, method_scores, settings, output
):
    ranks = method_scores.rank(ascending=False)
    ranks["anova"] = method_scores.anova.rank(
        ascending=False, method="first", na_option="bottom"
    )
    expected = ranks.assign(mean=ranks.mean(axis=1)).sort_values(["mean", "anova"])

    consensus = (
        saved_forest.consensus_rank(spark, awkward_dir, settings)
        .orderBy("final_rank")
        .collect()
    )

    assert [row[:5] for row in consensus] == list(expected.itertuples(name=None))
    assert [row.selected for row in consensus] == [True] * 10 + [False] * 8
    assert [
        row["feature"] for row in read_report(output / "consensus_rank")
    ] == expected.index.tolist()


def test_consensus_with_stored_elimination_rankings(
    spark, awkward_dir, exact, method_scores, settings, output
):
    candidates, shap_values = exact
    scores = method_scores.assign(
        shap=shap_values.loc[brute_force.filter_training_rows(candidates).index]
        .abs()
        .mean()
        .round(9)
    )
    ranks = scores.rank(ascending=False)
    ranks["anova"] = scores.anova.rank(
        ascending=False, method="first", na_option="bottom"
    )
    ranks["ranking"] = [None, *[1] * 11, 2, 2, 3, 3, 4, 4]
    ranks["rfe"] = [None, *[6] * 11, 12.5, 12.5, 14.5, 14.5, 16.5, 16.5]
    expected = ranks.assign(mean=ranks.mean(axis=1)).sort_values(["mean", "anova"])

    consensus = (
        saved_forest.consensus_rank_with_elimination(spark, awkward_dir, settings)
        .orderBy("final_rank")
        .toPandas()
    )

    assert consensus.feature.tolist() == expected.index.tolist()
    np.testing.assert_allclose(consensus.iloc[:, 1:7], expected)
    assert consensus.selected.tolist() == [True] * 10 + [False] * 8
    report = read_report(output / "consensus_rank_with_elimination")
    assert [float(row["shap_importance"]) for row in report] == pytest.approx(
        scores.shap[expected.index].tolist()
    )


def test_top_features_per_method(spark, awkward_dir, method_scores):
    top = (
        saved_forest.top_features_per_method(spark, awkward_dir)
        .toPandas()
        .sort_values("score_rank")
    )
    for method, scores in method_scores.items():
        expected = scores.sort_values(ascending=False, kind="stable").head(10)
        assert top[top.method == method].feature.tolist() == expected.index.tolist()
        assert top[top.method == method].score.tolist() == pytest.approx(
            expected.tolist(), abs=1e-8
        )


@pytest.fixture(scope="module")
def planted(spark):
    """Build training rows whose label depends on features 1 and 4, with two constant features."""
    values = np.random.default_rng(4).normal(size=(400, 5)) * [0, 1, 1, 0, 1]
    return training_rows(
        make_labelled_rows(spark, values, values[:, 4] + values[:, 1] / 2 > 0)
    )
