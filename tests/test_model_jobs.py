"""Tests for model training jobs with default settings, evaluated on held-out candidates."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from ballotlens.errors import TrainingDataError
from ballotlens.plans import (
    files,
    importance,
    ledger_sql,
    prediction,
    preparation_sql,
    validation,
)
from ballotlens.settings import Settings
from tests import brute_force
from tests.comparing import run_sql
from tests.tables import make_edge_case_tables, write_tables

pytestmark = pytest.mark.full_size


@pytest.fixture(scope="module")
def candidates(sample_dir):
    return brute_force.read_candidates(sample_dir)


def collect_by_candidate(df):
    return df.toPandas().set_index("candidate_id").sort_index()


def assert_beats_revenue_baseline(scores, candidates):
    """Assert one score per 2024 candidate and a higher ROC AUC than campaign revenue alone."""
    test = candidates[candidates.election_year == 2024]
    revenue = brute_force.filled(
        test, brute_force.filter_training_rows(candidates)
    ).total_receita
    assert scores.index.equals(test.index)
    assert brute_force.pairwise_auc(test.eleito, scores) > brute_force.pairwise_auc(
        test.eleito, revenue
    )


def assert_good_predictions(scored, candidates):
    assert_beats_revenue_baseline(scored.p1, candidates)
    assert scored.p1.between(0, 1).all()
    assert (scored.prediction == (scored.p1 > 0.5)).all()


@pytest.mark.parametrize(
    "job",
    [prediction.gradient_boosting_classifier, prediction.random_forest_classifier],
)
def test_tree_models(spark, sample_dir, candidates, job):
    assert_good_predictions(collect_by_candidate(job(spark, sample_dir)), candidates)


def test_logistic_model_matches_reference_solution(spark, data_dir):
    candidates = brute_force.read_candidates(data_dir)
    train = brute_force.filter_training_rows(candidates)
    test = candidates[candidates.election_year == 2024]
    reference = brute_force.fit_logistic(
        brute_force.standardized(train, train).to_numpy(), train.eleito.to_numpy()
    )
    p1 = collect_by_candidate(
        prediction.logistic_classifier(spark, data_dir)
    ).p1.to_numpy()
    assert p1 == pytest.approx(
        reference(brute_force.standardized(test, train).to_numpy()), abs=1e-4
    )


def test_svm_meets_minimum_recall_for_both_classes(spark, sample_dir, candidates):
    scored = collect_by_candidate(prediction.svm_classifier(spark, sample_dir))
    assert_beats_revenue_baseline(scored.margin, candidates)
    assert (
        (scored.prediction == scored.eleito).groupby(scored.eleito).mean() > 0.55
    ).all()


def test_svm_probabilities_are_calibrated(spark, sample_dir, candidates):
    scored = collect_by_candidate(prediction.svm_probabilities(spark, sample_dir))
    assert_beats_revenue_baseline(scored.p1, candidates)
    assert np.allclose(
        scored.p1, brute_force.sigmoid(scored.slope * scored.margin + scored.intercept)
    )
    assert scored.p1.mean() == pytest.approx(scored.eleito.mean(), abs=0.12)


def test_voting(spark, sample_dir, candidates):
    scored = collect_by_candidate(prediction.voting_ensemble(spark, sample_dir))
    assert_good_predictions(scored, candidates)
    assert np.allclose(scored.p1, (scored.p_svm + scored.p_boost) / 2)


def test_bagging(spark, sample_dir, candidates):
    scored = collect_by_candidate(prediction.bagging_ensemble(spark, sample_dir))
    member_probs = np.stack(scored.member_p1)
    assert_good_predictions(scored, candidates)
    assert np.allclose(scored.p1, member_probs.mean(axis=1))
    assert np.unique(member_probs, axis=1).shape[1] == 10


def test_stacking(spark, sample_dir, candidates):
    scored = collect_by_candidate(prediction.stacking_ensemble(spark, sample_dir))
    assert_good_predictions(scored, candidates)
    assert np.allclose(
        scored.p1,
        brute_force.sigmoid(
            scored.eval("w_svm * p_svm + w_boost * p_boost + intercept")
        ),
    )


def test_reloaded_ensembles(spark, sample_dir, candidates, settings, output):
    scored = collect_by_candidate(
        prediction.model_save_reload(spark, sample_dir, settings)
    )
    assert (scored.p1 == scored.p1_fitted).all()
    assert (
        set(scored.saved_as)
        == {path.name for path in (output / "models").iterdir()}
        == {
            "voting",
            "bagging",
            "stacking",
        }
    )
    for _, model_scores in scored.groupby("model_name"):
        assert_beats_revenue_baseline(model_scores.p1, candidates)


def test_model_on_ledger_spend(spark, sample_dir, candidates):
    scored = collect_by_candidate(prediction.ledger_outcome_model(spark, sample_dir))
    assert_good_predictions(scored, candidates)
    spend_by_candidate = {
        row["candidate_id"]: row["total_spend"]
        for row in run_sql(ledger_sql.CANDIDATE_SPEND_FEATURES, sample_dir)
    }
    assert scored.ledger_spend.to_dict().items() <= spend_by_candidate.items()


def test_state_models(spark, data_dir):
    municipalities = pd.read_parquet(f"{data_dir}/municipalities.parquet").set_index(
        "municipality_id"
    )
    joined = brute_force.read_candidates(data_dir).join(
        municipalities, on="municipality_id", how="inner"
    )
    labels = brute_force.filter_training_rows(joined).groupby("state_code").eleito
    scored = collect_by_candidate(prediction.state_models(spark, data_dir))
    assert (
        scored.state_code.to_dict()
        == joined[joined.election_year == 2024].state_code.to_dict()
    )
    assert (scored.n_train == scored.state_code.map(labels.size()).fillna(0)).all()
    assert (scored.p1.notna() == (scored.state_code.map(labels.nunique()) == 2)).all()
    assert brute_force.pairwise_auc(scored.dropna().eleito, scored.dropna().p1) > 0.7


def test_state_models_meet_minimum_auc_in_each_state_with_enough_rows(
    spark, large_sample_dir
):
    municipalities = pd.read_parquet(
        f"{large_sample_dir}/municipalities.parquet"
    ).set_index("municipality_id")
    train = brute_force.filter_training_rows(
        brute_force.read_candidates(large_sample_dir)
    ).join(municipalities, on="municipality_id")
    minority_counts = pd.crosstab(train.state_code, train.eleito).min(axis=1)
    scored = collect_by_candidate(
        prediction.state_models(spark, large_sample_dir)
    ).groupby("state_code")
    aucs = [
        brute_force.pairwise_auc(group.eleito, group.p1)
        for state, group in scored
        if minority_counts.get(state, 0) >= 100
    ]
    assert len(aucs) > 3
    assert min(aucs) > 0.7


def test_state_models_for_400_states(spark, tmp_path):
    candidates = [
        {
            "candidate_id": key,
            "municipality_id": key % 400,
            "election_year": 2020 + key // 1600 * 4,
        }
        | {"eleito": key // 400 % 2, "total_receita": (-1.0) ** (key + key // 400)}
        for key in range(2400)
    ]
    municipalities = [
        {"municipality_id": i, "state_code": f"state {i}"} for i in range(400)
    ]
    scored = prediction.state_models(
        spark,
        write_tables(tmp_path, candidates=candidates, municipalities=municipalities),
    )
    assert [row.prediction == row.eleito for row in scored.collect()] == [True] * 800


def test_out_of_fold_predictions(spark, sample_dir):
    folds = {
        row["candidate_id"]: row["fold"]
        for row in run_sql(preparation_sql.ORDERED_STRATIFIED_FOLDS, sample_dir)
    }
    scored = collect_by_candidate(validation.out_of_fold_predictions(spark, sample_dir))
    for model_name in ("SVM", "GradientBoosting"):
        model_scores = scored[scored.model_name == model_name]
        assert model_scores.fold.to_dict() == folds
        assert (
            0.74 < brute_force.pairwise_auc(model_scores.eleito, model_scores.p1) < 0.93
        )


def test_cross_validation_uses_same_folds_for_all_models(spark, sample_dir, candidates):
    folds = validation.cross_validate_models(spark, sample_dir).toPandas()
    positive_counts = folds.assign(n_won=folds.tp + folds.fn).pivot(
        index="fold", columns="model_name", values="n_won"
    )
    assert positive_counts.shape == (5, 3)
    assert (positive_counts.nunique(axis=1) == 1).all()
    assert (
        positive_counts.SVM.sum()
        == brute_force.filter_training_rows(candidates).eleito.sum()
    )
    assert np.allclose(
        folds.cv_std, folds.groupby("model_name").f1.transform("std", ddof=0)
    )
    assert (folds.cv_mean > 0.35).all()


def test_leak_free_validation_refits_preprocessing_and_model_per_fold(
    spark, awkward_dir
):
    rows = brute_force.filter_training_rows(brute_force.read_candidates(awkward_dir))
    scored = collect_by_candidate(
        validation.cross_validate_leak_free(spark, awkward_dir)
    )
    assert (
        scored.fold
        == 5
        * rows.groupby("eleito").cumcount()
        // rows.groupby("eleito").eleito.transform("size")
    ).all()
    for _, held_out in scored.groupby("fold"):
        train = rows.drop(held_out.index)
        reference = brute_force.fit_logistic(
            brute_force.standardized(train, train).to_numpy(), train.eleito.to_numpy()
        )
        scaled = brute_force.standardized(rows.loc[held_out.index], train)
        predicted = held_out.p1 > 0.5
        assert np.allclose(held_out.scaled_receita, scaled.total_receita)
        assert np.allclose(held_out.p1, reference(scaled.to_numpy()), atol=1e-4)
        assert np.allclose(
            held_out.fold_f1,
            2
            * held_out.eleito[predicted].sum()
            / (held_out.eleito.sum() + predicted.sum()),
        )


def test_backtest_trains_on_previous_election(spark, sample_dir, awkward_dir):
    first, second = (
        validation.temporal_backtest(spark, sample_dir).orderBy("test_year").collect()
    )
    assert (first[:2], second[:2], first.n_test) == (
        (2020, 2016),
        (2024, 2020),
        second.n_train,
    )
    assert (second.tn + second.fp + second.fn + second.tp, second.fn + second.tp) == (
        second.n_test,
        second.n_elected,
    )
    assert second.roc_auc > 0.77

    single_class_result = (
        validation.temporal_backtest(spark, awkward_dir)
        .where("train_year = 2012")
        .first()
    )
    assert single_class_result.n_test > 0
    assert set(single_class_result[5:]) == {None}


def test_forest_importance(spark, sample_dir):
    ranked = (
        importance.forest_importance(spark, sample_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.importance.is_monotonic_decreasing
    assert {"total_receita", "gestao_administrativa"} <= set(ranked.feature[:4])
    assert "nr_partido" not in set(ranked.feature[:4])


def test_shap_importance_ranks_revenue_in_top_four(spark, sample_dir):
    assert (
        importance.shap_importance(spark, sample_dir)
        .where("feature = 'total_receita'")
        .first()
        .importance_rank
        <= 4
    )


def test_rfe_selects_informative_features(spark, sample_dir):
    selected = set(
        importance.recursive_feature_elimination(spark, sample_dir)
        .where("selected")
        .toPandas()
        .feature
    )
    assert {
        "total_receita",
        "gestao_administrativa",
        "comunicacao_correspondencia",
    } <= selected


def test_forest_respects_depth_setting(spark, awkward_dir):
    scored = prediction.random_forest_classifier(
        spark, awkward_dir, Settings(forest_depth=0)
    )
    assert scored.select("p1").distinct().count() == 1


def test_shap_values_are_additive(spark, awkward_dir):
    ranked = (
        importance.shap_importance(spark, awkward_dir).toPandas().set_index("feature")
    )
    ((base_value, mean_p1),) = set(zip(ranked.base_value, ranked.mean_p1))
    assert base_value + ranked.mean_shap.sum() == pytest.approx(mean_p1, abs=1e-9)
    assert (ranked.importance["idhm"], ranked.importance_rank["total_receita"]) == (
        0,
        1,
    )


def test_rfe_rankings(spark, awkward_dir):
    rankings = (
        importance.recursive_feature_elimination(spark, awkward_dir)
        .toPandas()
        .set_index("feature")
        .ranking
    )
    assert sorted(rankings) == [1] * 10 + list(range(2, 10))
    assert (rankings["total_receita"], rankings["idhm"]) == (1, 9)


def test_refit_on_selected_features(spark, sample_dir):
    full, reduced = (
        importance.selected_features_refit(spark, sample_dir)
        .orderBy("feature_set")
        .collect()
    )
    assert (full.n_features, reduced.n_features) == (18, 10)
    assert full.features.startswith(reduced.features)
    assert min(full.f1, reduced.f1) > 0.4
    assert min(full.accuracy, reduced.accuracy) > 0.7


def test_models_trained_on_feature_files_beat_chance(
    spark, large_sample_dir, settings, output
):
    results = files.feature_files_study(spark, large_sample_dir, settings).toPandas()
    successful = results[results.status == "ok"]
    tn, fp, fn, tp = successful.loc[:, "tn":"tp"].sum()
    assert (successful.loc[:, "tn":"tp"].sum(axis=1) == successful.n_test).all()
    assert len(pd.read_parquet(output / "delivery_scores")) == successful.n_test.sum()
    assert (tn / (tn + fp) + tp / (fn + tp)) / 2 > 0.54


def write_election_files(base_dir, candidates):
    for year, year_df in candidates.groupby("election_year"):
        (base_dir / f"election_year={year}").mkdir(parents=True)
        year_df.drop(columns="election_year").to_csv(
            base_dir / f"election_year={year}" / "candidates.csv"
        )
    return str(base_dir)


@pytest.mark.parametrize(
    ("damage", "message"),
    [({"eleito": 1}, "no row with eleito = 0"), ({"vagas": None}, "for: vagas")],
)
def test_invalid_training_data_raises(spark, tmp_path, damage, message):
    data_dir = write_tables(
        tmp_path,
        candidates=[row | damage for row in make_edge_case_tables()["candidates"]],
    )
    with pytest.raises(TrainingDataError, match=message):
        prediction.voting_ensemble(spark, data_dir)
