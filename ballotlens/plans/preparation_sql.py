"""DuckDB SQL equivalents of the jobs in ``plans.preparation``."""

from ballotlens.plans.inputs_sql import (
    FEATURES_LONG,
    FEATURE_NAMES,
    IMPUTED_FEATURES_LONG,
    per_feature,
)

CANDIDATE_TABLE_SHAPE = f"""WITH {FEATURE_NAMES}
SELECT election_year, count(*) AS n_rows, count(*) FILTER (eleito IN (0, 1)) AS n_labelled,
       (SELECT count(*)::INT FROM (DESCRIBE candidates)) AS n_columns,
       (SELECT count(*)::INT FROM (DESCRIBE candidates) JOIN feature_names ON feature = column_name) AS n_features
FROM candidates GROUP BY election_year"""

FEATURE_PROFILE = f"""WITH {FEATURES_LONG}
SELECT election_year, feature, feature_idx, count(*) AS n_rows, count(*) FILTER (eleito IN (0, 1)) AS n_labelled,
       count(*) - count(given) AS n_gaps, count(*) FILTER (given = 0) AS n_zero,
       min(given) AS min_value, max(given) AS max_value
FROM cells GROUP BY ALL"""

MEDIAN_IMPUTE = f"""WITH {IMPUTED_FEATURES_LONG}
SELECT candidate_id, election_year, {per_feature("max(x) FILTER (feature = '{name}') AS {name}")},
       (count(*) - count(given))::INT AS n_filled
FROM filled GROUP BY candidate_id, election_year"""

_SCALED_FEATURES_LONG = f"""{IMPUTED_FEATURES_LONG},
moments AS (
    SELECT feature, avg(x) AS train_mean, if(min(x) = max(x), 0, stddev_pop(x)) AS train_std
    FROM filled WHERE is_train GROUP BY feature
),
scaled AS (SELECT filled.*, (x - train_mean) / if(train_std = 0, 1, train_std) AS z
           FROM filled JOIN moments USING (feature))"""

PREPARE_FEATURES = f"""WITH {_SCALED_FEATURES_LONG}
SELECT candidate_id, if(is_train, 'train', 'test') AS split, eleito,
       {per_feature("max(z) FILTER (feature = '{name}') AS {name}")}
FROM scaled WHERE is_train OR is_test GROUP BY ALL"""

PREPARATION_STATISTICS = f"""WITH {_SCALED_FEATURES_LONG}
SELECT feature, n_values, middle AS train_median, train_mean, train_std,
       avg(z) FILTER (is_test) AS test_scaled_mean, stddev_pop(z) FILTER (is_test) AS test_scaled_std
FROM scaled JOIN medians USING (feature) JOIN moments USING (feature) GROUP BY ALL"""

BALANCED_CLASS_WEIGHTS = """
SELECT candidate_id, eleito,
       count(*) OVER () / (count(DISTINCT eleito) OVER () * count(*) OVER (PARTITION BY eleito)) AS weight
FROM candidates WHERE election_year = 2020 AND eleito IN (0, 1)"""

ORDERED_STRATIFIED_FOLDS = """
SELECT candidate_id, eleito, row_number() OVER (PARTITION BY eleito ORDER BY candidate_id) - 1 AS class_position,
       (5 * class_position // count(*) OVER (PARTITION BY eleito))::INT AS fold
FROM candidates WHERE election_year = 2020 AND eleito IN (0, 1)"""
