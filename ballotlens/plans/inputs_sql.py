"""DuckDB SQL fragments shared by the ``*_sql`` modules, which provide reference queries for the tests.

The queries read the input tables as views of the same names and use the default elections. They
are written for clarity, not speed, and are implemented independently of the Spark jobs.
"""

from ballotlens.domain import FEATURES


def round_half_even(value: str, digits: int) -> str:
    """Build SQL that scales a double, rounds it half-even and scales it back."""
    return f"round_even(({value}) * {10**digits}, 0) / {10**digits}"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build SQL for a double-precision division that returns null if the denominator is zero."""
    return f"(({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0))"


def per_feature(template: str) -> str:
    """Substitute each feature name for ``{name}`` in the template and join the results with commas."""
    return ", ".join(template.format(name=name) for name in FEATURES)


LEDGER = """
ledger AS (
    SELECT DISTINCT expense_id, candidate_id, election_year, amount, spent_on, filed_at,
           coalesce(c.category, 'diversos') AS category
    FROM expenses e LEFT JOIN spend_categories c ON c.category = lower(trim(e.category, ' '))
    WHERE amount IS NOT NULL
)"""

FEATURE_NAMES = f"""
feature_names AS (SELECT unnest(range({len(FEATURES)}))::INT AS feature_idx, unnest({list(FEATURES)}) AS feature)"""

FEATURES_LONG = f"""{FEATURE_NAMES},
cells AS (
    SELECT candidate_id, election_year, municipality_id, eleito, feature_idx, feature,
           election_year = 2020 AND coalesce(eleito IN (0, 1), false) AS is_train,
           election_year = 2024 AND coalesce(eleito IN (0, 1), false) AS is_test,
           CASE WHEN isfinite(raw) THEN raw END AS given
    FROM (
        SELECT *, unnest({list(FEATURES)}) AS feature, unnest([{per_feature("{name}::DOUBLE")}]) AS raw FROM candidates
    ) JOIN feature_names USING (feature)
)"""

IMPUTED_FEATURES_LONG = f"""{FEATURES_LONG},
medians AS (SELECT feature, count(given) AS n_values, median(given) AS middle
            FROM cells WHERE is_train GROUP BY feature),
filled AS (SELECT cells.*, coalesce(given, middle) AS x FROM cells JOIN medians USING (feature))"""


def anova(source: str, keys: str) -> str:
    """Build SQL for the ANOVA F score of column ``x`` in ``source`` against ``eleito``, grouped by ``keys``."""
    return f"""
    SELECT {keys}, count(*) AS n_rows,
           avg(x) FILTER (eleito = 0) AS mean_lost, avg(x) FILTER (eleito = 1) AS mean_won,
           CASE WHEN count(*) < 3 OR count(DISTINCT eleito) < 2 OR count(DISTINCT x) < 2 THEN NULL
                WHEN count(DISTINCT (eleito, x)) = 2 THEN 'Infinity'::DOUBLE
                ELSE sum((class_mean - grand_mean) ** 2) * (count(*) - 2) / sum((x - class_mean) ** 2)
           END AS f_score
    FROM (
        SELECT *, avg(x) OVER (PARTITION BY {keys}, eleito) AS class_mean,
               avg(x) OVER (PARTITION BY {keys}) AS grand_mean
        FROM {source}
    ) GROUP BY {keys}"""


TRAINING_ANOVA = f"""
anova AS (
    SELECT *, (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature_idx))::INT AS anova_rank
    FROM ({anova("(FROM filled WHERE is_train)", "feature_idx, feature")})
)"""

# isfinite is required: Parquet statistics ignore NaN, and DuckDB skips a range filter that min/max already satisfy.
LABELLED_SCORES = """
scores AS (
    SELECT DISTINCT candidate_id, model_name, cv_fold, p1, election_year, municipality_id, eleito
    FROM model_scores JOIN candidates USING (candidate_id)
    WHERE isfinite(p1) AND p1 BETWEEN 0 AND 1 AND eleito IN (0, 1)
)"""


def build_metrics_sql(condition: str, keys: str) -> str:
    """Build SQL for counts, rates and rank-sum ROC-AUC of ``scores`` matching ``condition``, grouped by ``keys``."""
    return f"""
    SELECT *, (tp + tn) / n_rows AS accuracy,
           coalesce({safe_divide("tp", "tp + fp")}, 0) AS "precision",
           coalesce({safe_divide("tp", "tp + fn")}, 0) AS recall,
           coalesce({safe_divide("2 * tp", "2 * tp + fp + fn")}, 0) AS f1,
           {safe_divide("rank_sum - n_won * (n_won + 1) / 2", "n_won * n_lost")} AS roc_auc
    FROM (
        SELECT {keys}, count(*) AS n_rows, count(DISTINCT p1) AS n_thresholds,
               count(*) FILTER (eleito = 1) AS n_won, count(*) FILTER (eleito = 0) AS n_lost,
               count(*) FILTER (eleito = 0 AND p1 <= 0.5) AS tn, count(*) FILTER (eleito = 0 AND p1 > 0.5) AS fp,
               count(*) FILTER (eleito = 1 AND p1 <= 0.5) AS fn, count(*) FILTER (eleito = 1 AND p1 > 0.5) AS tp,
               sum(mid_rank) FILTER (eleito = 1) AS rank_sum
        FROM (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY p1)
                      + (count(*) OVER (PARTITION BY {keys}, p1) - 1) / 2 AS mid_rank
            FROM scores WHERE {condition}
        ) GROUP BY {keys}
    )"""
