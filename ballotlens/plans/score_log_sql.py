"""DuckDB SQL equivalents of the jobs in ``plans.score_log``."""

from ballotlens.plans.inputs_sql import (
    LABELLED_SCORES,
    build_metrics_sql,
    round_half_even,
)

_RESULTS = f"""{LABELLED_SCORES},
tested AS ({build_metrics_sql("election_year = 2024", "model_name")}),
folds AS ({build_metrics_sql("election_year = 2020 AND cv_fold IS NOT NULL", "model_name, cv_fold")}),
validated AS (
    SELECT model_name, avg(f1) AS cv_mean, stddev_pop(f1) AS cv_std, printf('%.4f ± %.4f', cv_mean, cv_std) AS cv_text
    FROM folds GROUP BY model_name
)"""

MODEL_EVALUATION = f"""WITH {_RESULTS}
SELECT model_name, n_rows, tn, fp, fn, tp, accuracy, "precision", recall, f1, roc_auc, cv_mean, cv_std
FROM tested LEFT JOIN validated USING (model_name)"""

CROSS_VALIDATION_SUMMARY = f"""WITH {_RESULTS}
SELECT model_name, cv_fold, n_rows, f1, cv_mean, cv_std, cv_text FROM folds JOIN validated USING (model_name)"""

ROC_AUC_BY_ELECTION = f"""WITH {LABELLED_SCORES}
SELECT model_name, election_year, n_won, n_lost, n_thresholds, roc_auc
FROM ({build_metrics_sql("true", "model_name, election_year")})"""

MODEL_METRICS_BY_MUNICIPALITY = f"""WITH {LABELLED_SCORES}
SELECT model_name, municipality_id, n_rows, tn, fp, fn, tp, accuracy, "precision", recall, f1, roc_auc
FROM ({build_metrics_sql("election_year = 2024 AND municipality_id IS NOT NULL", "model_name, municipality_id")})"""

MODEL_COMPARISON = f"""WITH {_RESULTS}
SELECT model_name, model_kind, model_ord,
       {round_half_even("accuracy", 4)} AS accuracy, {round_half_even("f1", 4)} AS f1, {round_half_even("roc_auc", 4)} AS roc_auc
FROM model_registry LEFT JOIN tested USING (model_name)"""

MODEL_REPORT = f"""WITH {_RESULTS}
SELECT model_name, model_kind, model_ord,
       printf('%.4f', accuracy) AS accuracy, printf('%.4f', f1) AS f1, printf('%.4f', roc_auc) AS roc_auc, cv_text
FROM model_registry LEFT JOIN tested USING (model_name) LEFT JOIN validated USING (model_name)"""

ENSEMBLE_UPLIFT = f"""WITH {_RESULTS},
kinds AS (
    SELECT model_kind, count(*) AS n_models, min(model_ord) AS first_ord, avg(f1) AS mean_f1, max(f1) AS best_f1,
           first(model_name ORDER BY f1 DESC, model_ord) AS best_model
    FROM model_registry JOIN tested USING (model_name) GROUP BY model_kind
)
SELECT own.*, own.best_f1 - other.best_f1 AS uplift
FROM kinds own LEFT JOIN kinds other ON own.model_kind = 'Ensemble' AND own.best_f1 > other.best_f1"""

MODEL_METRIC_SERIES = f"""WITH {_RESULTS}
SELECT model_name, unnest(['accuracy', 'f1', 'roc_auc']) AS metric, model_ord,
       unnest([accuracy, f1, roc_auc]) AS metric_value
FROM model_registry JOIN tested USING (model_name) WHERE model_kind = 'Ensemble'"""

MODEL_RESULTS_EXPORT = f"""WITH {_RESULTS}
SELECT model_name, model_kind, [[tn, fp], [fn, tp]] AS confusion_matrix, accuracy, f1, roc_auc
FROM model_registry JOIN tested USING (model_name)"""

SOFT_VOTE_SCORES = """
WITH members AS (SELECT model_name FROM model_registry WHERE model_kind = 'Individual'),
votes AS (
    SELECT DISTINCT candidate_id, model_name, p1 AS vote FROM model_scores JOIN members USING (model_name)
    WHERE isfinite(p1) AND p1 BETWEEN 0 AND 1
)
SELECT candidate_id, min(vote) AS p_min, max(vote) AS p_max, avg(vote) AS p1, (avg(vote) > 0.5)::INT AS prediction
FROM votes GROUP BY candidate_id HAVING count(*) = (SELECT count(*) FROM members)"""
