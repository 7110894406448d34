"""DuckDB SQL equivalents of the jobs in ``plans.statistics``."""

from ballotlens.plans.inputs_sql import (
    FEATURES_LONG,
    IMPUTED_FEATURES_LONG,
    TRAINING_ANOVA,
    anova,
)

_TRAINING_NATIONAL = f"{IMPUTED_FEATURES_LONG}, train AS (SELECT *, 'all' AS state_code FROM filled WHERE is_train)"

_TRAINING_BY_STATE = f"""{FEATURES_LONG},
train AS (
    SELECT *, coalesce(given, median(given) OVER (PARTITION BY state_code, feature)) AS x
    FROM cells JOIN municipalities USING (municipality_id) WHERE is_train
)"""

_CORRELATIONS = """
correlations AS (
    SELECT a.state_code, a.feature_idx AS idx1, b.feature_idx AS idx2, a.feature AS feature1, b.feature AS feature2,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM train a JOIN train b USING (candidate_id) GROUP BY ALL
),
high_pairs AS (
    SELECT *, (row_number() OVER (PARTITION BY state_code ORDER BY round(abs(correlation), 9) DESC, idx1, idx2))::INT
              AS strength_rank
    FROM correlations WHERE idx1 < idx2 AND abs(correlation) > 0.8
)"""

CORRELATION_MATRIX = f"""WITH {_TRAINING_NATIONAL}, {_CORRELATIONS}
SELECT feature1, feature2, correlation FROM correlations"""

HIGH_CORRELATION_PAIRS = f"""WITH {_TRAINING_NATIONAL}, {_CORRELATIONS}
SELECT feature1, feature2, correlation, strength_rank, strength_rank <= 5 AS in_top5 FROM high_pairs"""

TOP_CORRELATION_PAIRS_BY_STATE = f"""WITH {_TRAINING_BY_STATE}, {_CORRELATIONS}
SELECT state_code, strength_rank, feature1, feature2, correlation FROM high_pairs WHERE strength_rank <= 5"""

# DuckDB has no F-distribution. With (1, df) degrees of freedom, the upper-tail probability is proportional
# to the integral of cos ** (df - 1) from atan(sqrt(F / df)) to pi / 2, approximated here with Simpson's rule.
ANOVA_SCORES = f"""WITH {IMPUTED_FEATURES_LONG}, {TRAINING_ANOVA},
points AS (
    SELECT feature, n_rows - 2 AS df, atan(sqrt(f_score / df)) AS angle, (pi() / 2 - angle) / 200000 AS width,
           unnest(range(200001)) AS step
    FROM anova WHERE isfinite(f_score)
),
tails AS (
    SELECT feature,
           2 / sqrt(pi()) * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) * width / 3
           * sum(if(step IN (0, 200000), 1, 2 + 2 * (step & 1)) * abs(cos(angle + step * width)) ** (df - 1)) AS tail
    FROM points GROUP BY feature, df, width
)
SELECT feature, f_score, if(isinf(f_score) OR tail < 1e-300, 0, tail) AS p_value, anova_rank
FROM anova LEFT JOIN tails USING (feature)"""

ANOVA_TOP_FEATURES_BY_STATE = f"""WITH {_TRAINING_BY_STATE}
SELECT state_code,
       (row_number() OVER (PARTITION BY state_code ORDER BY round(f_score, 6) DESC, feature_idx))::INT AS anova_rank,
       feature, f_score, n_rows
FROM ({anova("train", "state_code, feature_idx, feature")})
WHERE f_score IS NOT NULL QUALIFY anova_rank <= 10"""

SELECTED_FEATURE_TABLE = f"""WITH {IMPUTED_FEATURES_LONG}, {TRAINING_ANOVA}
SELECT candidate_id, if(is_train, 'train', 'test') AS split, eleito,
       string_agg(feature, ',' ORDER BY feature_idx) AS feature_names, list(x ORDER BY feature_idx) AS feature_values
FROM filled JOIN anova USING (feature_idx, feature)
WHERE anova_rank <= 10 AND (is_train OR is_test) GROUP BY ALL"""
