"""DuckDB SQL equivalents of the jobs in ``plans.saved_forest``."""

from ballotlens.plans.inputs_sql import FEATURE_NAMES, IMPUTED_FEATURES_LONG

FOREST_SCORES = f"""{IMPUTED_FEATURES_LONG},
walk AS (
    SELECT candidate_id, unnest((SELECT list(tree_id) FROM forest_nodes WHERE node_no = 1)) AS tree_id,
           1::BIGINT AS node_no
    FROM candidates
    UNION ALL
    SELECT candidate_id, tree_id, 2 * node_no + (x > threshold)::INT
    FROM walk JOIN forest_nodes USING (tree_id, node_no) JOIN filled USING (candidate_id, feature_idx)
),
forest_scores AS (
    SELECT candidate_id, avg(n_won / (n_lost + n_won)) AS p1, (count(*) FILTER (n_won > n_lost))::INT AS n_votes,
           (p1 > 0.5)::INT AS prediction
    FROM walk JOIN forest_nodes USING (tree_id, node_no) WHERE feature_idx = -1 GROUP BY candidate_id
)"""

SAVED_FOREST_SCORES = f"""WITH RECURSIVE {FOREST_SCORES}
SELECT candidate_id, election_year, p1, n_votes, prediction FROM forest_scores JOIN candidates USING (candidate_id)"""

SAVED_FOREST_IMPORTANCE = f"""WITH {FEATURE_NAMES},
nodes AS (SELECT *, 2 * n_lost::DOUBLE * n_won / (n_lost + n_won) AS impurity FROM forest_nodes),
splits AS (
    SELECT parent.tree_id, parent.node_no, parent.feature_idx, max(parent.impurity) - sum(child.impurity) AS gain
    FROM nodes parent JOIN nodes child ON child.tree_id = parent.tree_id AND child.node_no // 2 = parent.node_no
    GROUP BY ALL
),
trees AS (SELECT tree_id, sum(gain) AS tree_gain FROM splits GROUP BY tree_id HAVING tree_gain > 1e-12)
SELECT feature, count(gain) AS n_splits,
       coalesce(sum(gain / tree_gain) / (SELECT count(*) FROM trees), 0) AS importance,
       (row_number() OVER (ORDER BY coalesce(sum(gain / tree_gain), 0) DESC, feature_idx))::INT AS importance_rank
FROM feature_names LEFT JOIN splits USING (feature_idx) LEFT JOIN trees USING (tree_id)
GROUP BY feature_idx, feature"""
