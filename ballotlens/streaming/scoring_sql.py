"""DuckDB reference queries for the output tables of ``streaming.scoring``."""

from ballotlens.plans.inputs_sql import LABELLED_SCORES, build_metrics_sql
from ballotlens.plans.saved_forest_sql import FOREST_SCORES

CANDIDATE_SCORES = f"""WITH RECURSIVE {FOREST_SCORES}
SELECT candidate_id, (count(*) - count(given))::INT AS n_filled, p1, prediction
FROM forest_scores JOIN cells USING (candidate_id) WHERE election_year = 2024 GROUP BY ALL"""

MODEL_METRICS = f"""WITH {LABELLED_SCORES}
SELECT model_name, election_year, tn, fp, fn, tp, accuracy, "precision", recall, f1
FROM ({build_metrics_sql("true", "model_name, election_year")})"""
