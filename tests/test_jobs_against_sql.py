"""Test every job expressible in SQL against its reference query, on both sample and edge-case tables."""

import pytest

from ballotlens.plans import (
    files,
    files_sql,
    ledger,
    ledger_sql,
    preparation,
    preparation_sql,
    saved_forest,
    saved_forest_sql,
    score_log,
    score_log_sql,
    spend,
    spend_sql,
    statistics,
    statistics_sql,
)
from tests.comparing import assert_matches_sql, run_sql

SQL_BY_JOB = {
    spend.spend_report: spend_sql.SPEND_REPORT,
    spend.spend_report_formatted: spend_sql.SPEND_REPORT_FORMATTED,
    spend.spend_summary: spend_sql.SPEND_SUMMARY,
    spend.spend_chart_series: spend_sql.SPEND_CHART_SERIES,
    spend.spend_report_by_state: spend_sql.SPEND_REPORT_BY_STATE,
    spend.spend_report_declared_total: spend_sql.SPEND_REPORT_DECLARED_TOTAL,
    spend.spend_growth_all_elections: spend_sql.SPEND_GROWTH_ALL_ELECTIONS,
    spend.extreme_categories_by_municipality: spend_sql.EXTREME_CATEGORIES_BY_MUNICIPALITY,
    spend.spend_by_outcome: spend_sql.SPEND_BY_OUTCOME,
    spend.ledger_spend_anova: spend_sql.LEDGER_SPEND_ANOVA,
    ledger.ledger_load: ledger_sql.LEDGER_LOAD,
    ledger.ledger_amendment_merge: ledger_sql.LEDGER_AMENDMENT_MERGE,
    ledger.spend_totals_refresh: ledger_sql.SPEND_TOTALS_REFRESH,
    ledger.candidate_spend_features: ledger_sql.CANDIDATE_SPEND_FEATURES,
    files.feature_files_load: files_sql.FEATURE_FILES_LOAD,
    files.feature_files_schema_check: files_sql.FEATURE_FILES_SCHEMA_CHECK,
    files.candidates_csv_export: files_sql.CANDIDATES_CSV_EXPORT,
    preparation.candidate_table_shape: preparation_sql.CANDIDATE_TABLE_SHAPE,
    preparation.feature_profile: preparation_sql.FEATURE_PROFILE,
    preparation.median_impute: preparation_sql.MEDIAN_IMPUTE,
    preparation.prepare_features: preparation_sql.PREPARE_FEATURES,
    preparation.preparation_statistics: preparation_sql.PREPARATION_STATISTICS,
    preparation.balanced_class_weights: preparation_sql.BALANCED_CLASS_WEIGHTS,
    preparation.ordered_stratified_folds: preparation_sql.ORDERED_STRATIFIED_FOLDS,
    statistics.correlation_matrix: statistics_sql.CORRELATION_MATRIX,
    statistics.high_correlation_pairs: statistics_sql.HIGH_CORRELATION_PAIRS,
    statistics.top_correlation_pairs_by_state: statistics_sql.TOP_CORRELATION_PAIRS_BY_STATE,
    statistics.anova_scores: statistics_sql.ANOVA_SCORES,
    statistics.anova_top_features_by_state: statistics_sql.ANOVA_TOP_FEATURES_BY_STATE,
    statistics.selected_feature_table: statistics_sql.SELECTED_FEATURE_TABLE,
    score_log.model_evaluation: score_log_sql.MODEL_EVALUATION,
    score_log.cross_validation_summary: score_log_sql.CROSS_VALIDATION_SUMMARY,
    score_log.roc_auc_by_election: score_log_sql.ROC_AUC_BY_ELECTION,
    score_log.model_metrics_by_municipality: score_log_sql.MODEL_METRICS_BY_MUNICIPALITY,
    score_log.model_comparison: score_log_sql.MODEL_COMPARISON,
    score_log.model_report: score_log_sql.MODEL_REPORT,
    score_log.ensemble_uplift: score_log_sql.ENSEMBLE_UPLIFT,
    score_log.model_metric_series: score_log_sql.MODEL_METRIC_SERIES,
    score_log.model_results_export: score_log_sql.MODEL_RESULTS_EXPORT,
    score_log.soft_vote_scores: score_log_sql.SOFT_VOTE_SCORES,
    saved_forest.saved_forest_scores: saved_forest_sql.SAVED_FOREST_SCORES,
    saved_forest.saved_forest_importance: saved_forest_sql.SAVED_FOREST_IMPORTANCE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, settings, job):
    assert_matches_sql(job(spark, data_dir, settings), SQL_BY_JOB[job], data_dir)


def test_small_p_values_match_reference_sql(spark, sample_dir):
    expected = {
        row["feature"]: row["p_value"]
        for row in run_sql(statistics_sql.ANOVA_SCORES, sample_dir)
    }
    actual = {
        row.feature: row.p_value
        for row in statistics.anova_scores(spark, sample_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-8, abs=0)
