"""DuckDB SQL equivalents of the jobs in ``plans.spend``."""

from ballotlens.plans.inputs_sql import LEDGER, anova, safe_divide, round_half_even

_REPORT_LINES = """
report_lines AS (
    SELECT category, category_ord, display_name, false AS is_total FROM spend_categories
    UNION ALL SELECT 'total', NULL, 'TOTAL GERAL', true
)"""


def _build_comparison_sql(
    area_expr: str, joins: str = "", areas: str = "SELECT DISTINCT area FROM located"
) -> str:
    """Build the CTEs for ``report``, which compares 2020 and 2024 spend for each value of ``area_expr``."""
    return f"""{LEDGER}, {_REPORT_LINES},
located AS (SELECT ledger.*, {area_expr} AS area FROM ledger {joins} WHERE ledger.election_year IN (2020, 2024)),
sums AS (
    SELECT area, coalesce(category, 'total') AS category,
           sum(amount) FILTER (election_year = 2020) AS earlier, sum(amount) FILTER (election_year = 2024) AS later,
           count(DISTINCT candidate_id) FILTER (election_year = 2020) AS n_earlier,
           count(DISTINCT candidate_id) FILTER (election_year = 2024) AS n_later
    FROM located GROUP BY area, ROLLUP (category)
),
grid AS (SELECT area, unnest((SELECT list(report_lines) FROM report_lines), recursive := true) FROM ({areas})),
report AS (
    SELECT grid.*,
           coalesce(own.earlier, 0)::DECIMAL(28, 2) AS amount_2020,
           coalesce(own.later, 0)::DECIMAL(28, 2) AS amount_2024,
           coalesce(whole.n_earlier, 0) AS candidates_2020, coalesce(whole.n_later, 0) AS candidates_2024,
           {safe_divide("amount_2020", "candidates_2020")} AS mean_2020,
           {safe_divide("amount_2024", "candidates_2024")} AS mean_2024,
           {round_half_even(safe_divide("amount_2020", "whole.earlier") + " * 100", 2)} AS share_2020,
           {round_half_even(safe_divide("amount_2024", "whole.later") + " * 100", 2)} AS share_2024,
           (amount_2024 - amount_2020)::DECIMAL(28, 2) AS growth_abs,
           {round_half_even(safe_divide("growth_abs", "amount_2020") + " * 100", 2)} AS growth_pct
    FROM grid
    LEFT JOIN sums own ON own.area = grid.area AND own.category = grid.category
    LEFT JOIN sums whole ON whole.area = grid.area AND whole.category = 'total'
)"""


def _top_category(name_col: str, metric_col: str, direction: str = "DESC") -> str:
    return f"first({name_col} ORDER BY {metric_col} {direction}, category_ord) FILTER ({metric_col} IS NOT NULL AND NOT is_total)"


def _format_reais(amount: str) -> str:
    return f"'R$ ' || format('{{:,}}', round_even({amount}, 0)::BIGINT)"


def _format_percentage(value: str) -> str:
    return f"printf('%.2f%%', {value} + 0)"


_NATIONAL_COMPARISON = _build_comparison_sql("'all'", areas="SELECT 'all' AS area")

SPEND_REPORT = (
    f"WITH {_NATIONAL_COMPARISON} SELECT * EXCLUDE (area, category_ord) FROM report"
)

SPEND_REPORT_FORMATTED = f"""WITH {_NATIONAL_COMPARISON}
SELECT category, display_name, {_format_reais("amount_2020")} AS amount_2020, {_format_reais("amount_2024")} AS amount_2024,
       candidates_2020::VARCHAR AS candidates_2020, candidates_2024::VARCHAR AS candidates_2024,
       {_format_reais("mean_2020")} AS mean_2020, {_format_reais("mean_2024")} AS mean_2024,
       {_format_percentage("share_2020")} AS share_2020, {_format_percentage("share_2024")} AS share_2024,
       {_format_reais("growth_abs")} AS growth_abs, {_format_percentage("growth_pct")} AS growth_pct
FROM report"""

SPEND_SUMMARY = f"""WITH {_NATIONAL_COMPARISON},
overall AS (FROM report WHERE is_total)
SELECT 1 AS ordinal, 'Gasto total em 2020' AS metric, {_format_reais("amount_2020")} AS metric_value FROM overall
UNION ALL SELECT 2, 'Gasto total em 2024', {_format_reais("amount_2024")} FROM overall
UNION ALL SELECT 3, 'Variação do gasto total', {_format_reais("growth_abs")} FROM overall
UNION ALL SELECT 4, 'Variação percentual do gasto total', {_format_percentage("growth_pct")} FROM overall
UNION ALL SELECT 5, 'Candidatos em 2020', candidates_2020::VARCHAR FROM overall
UNION ALL SELECT 6, 'Candidatos em 2024', candidates_2024::VARCHAR FROM overall
UNION ALL SELECT 7, 'Gasto médio por candidato em 2020', {_format_reais("mean_2020")} FROM overall
UNION ALL SELECT 8, 'Gasto médio por candidato em 2024', {_format_reais("mean_2024")} FROM overall
UNION ALL SELECT 9, 'Variação do gasto médio', {_format_reais("mean_2024 - mean_2020")} FROM overall
UNION ALL SELECT 10, 'Categoria que mais cresceu', {_top_category("display_name", "growth_pct")} FROM report
UNION ALL SELECT 11, 'Categoria que menos cresceu', {_top_category("display_name", "growth_pct", "ASC")} FROM report
UNION ALL SELECT 12, 'Maior categoria em 2020', {_top_category("display_name", "share_2020")} FROM report
UNION ALL SELECT 13, 'Maior categoria em 2024', {_top_category("display_name", "share_2024")} FROM report"""

SPEND_CHART_SERIES = f"""WITH {_NATIONAL_COMPARISON}
SELECT category, unnest([2020, 2024]) AS election_year, display_name, category_ord,
       unnest([amount_2020, amount_2024])::DOUBLE / 1e6 AS amount_millions,
       growth_pct, coalesce(growth_pct > 0, false) AS is_up
FROM report WHERE NOT is_total"""

_STATE_JOINS = "LEFT JOIN candidates USING (candidate_id) LEFT JOIN municipalities USING (municipality_id)"

SPEND_REPORT_BY_STATE = f"""WITH {_build_comparison_sql("coalesce(state_code, 'unknown')", _STATE_JOINS)}
SELECT area AS state_code, * EXCLUDE (area, category_ord, display_name, is_total) FROM report"""

EXTREME_CATEGORIES_BY_MUNICIPALITY = f"""WITH {_build_comparison_sql("municipality_id", "JOIN candidates USING (candidate_id)")}
SELECT area AS municipality_id,
       {_top_category("category", "growth_pct")} AS highest_growth,
       {_top_category("category", "growth_pct", "ASC")} AS lowest_growth,
       {_top_category("category", "share_2020")} AS top_share_2020, {_top_category("category", "share_2024")} AS top_share_2024
FROM report WHERE area IS NOT NULL GROUP BY area"""

SPEND_REPORT_DECLARED_TOTAL = f"""WITH {_NATIONAL_COMPARISON},
itemized AS (
    SELECT category, is_total, unnest([2020, 2024]) AS election_year, unnest([amount_2020, amount_2024]) AS booked
    FROM report
),
declarations AS (SELECT election_year, sum(declared_spend) AS declared, count(*) AS n FROM candidates GROUP BY ALL)
SELECT election_year, category, if(is_total, coalesce(declared, 0), booked)::DECIMAL(28, 2) AS amount,
       coalesce(n, 0) AS n_candidates, {safe_divide("amount", "n")} AS mean_amount,
       {round_half_even(safe_divide("amount", "declared") + " * 100", 2)} AS share,
       if(is_total, coalesce(declared, 0) - booked, NULL)::DECIMAL(28, 2) AS gap
FROM itemized LEFT JOIN declarations USING (election_year)"""

SPEND_GROWTH_ALL_ELECTIONS = f"""WITH {LEDGER}, {_REPORT_LINES},
grid AS (
    SELECT election_year, count(DISTINCT candidate_id) AS n,
           unnest((SELECT list(category) FROM report_lines)) AS category
    FROM ledger GROUP BY election_year
),
sums AS (
    SELECT election_year, coalesce(category, 'total') AS category, sum(amount) AS booked
    FROM ledger GROUP BY election_year, ROLLUP (category)
)
SELECT election_year, category, coalesce(booked, 0)::DECIMAL(28, 2) AS amount, {safe_divide("amount", "n")} AS mean_amount,
       lag(election_year) OVER w AS previous_year, (amount - lag(amount) OVER w)::DECIMAL(28, 2) AS growth_abs,
       {safe_divide("growth_abs", "lag(amount) OVER w")} * 100 AS growth_pct,
       mean_amount - lag(mean_amount) OVER w AS mean_growth
FROM grid LEFT JOIN sums USING (election_year, category)
WINDOW w AS (PARTITION BY category ORDER BY election_year)"""

_CANDIDATE_SPEND = f"""{LEDGER},
candidate_spend AS (
    SELECT election_year, eleito, category, category_ord, spent, coalesce(spent, 0)::DOUBLE AS x
    FROM (
        SELECT candidate_id, election_year, eleito, unnest((SELECT list(category) FROM spend_categories)) AS category
        FROM candidates WHERE eleito IN (0, 1)
    )
    JOIN spend_categories USING (category)
    LEFT JOIN (SELECT candidate_id, category, sum(amount) AS spent FROM ledger GROUP BY ALL)
    USING (candidate_id, category)
)"""

SPEND_BY_OUTCOME = f"""WITH {_CANDIDATE_SPEND}
SELECT *, {safe_divide("amount", "n_candidates")} AS mean_amount,
       {safe_divide("amount", "sum(amount) OVER (PARTITION BY election_year, eleito)")} * 100 AS share
FROM (
    SELECT election_year, eleito, category, count(*) AS n_candidates, count(spent) AS n_spenders,
           coalesce(sum(spent), 0)::DECIMAL(28, 2) AS amount
    FROM candidate_spend GROUP BY ALL
)"""

LEDGER_SPEND_ANOVA = f"""WITH {_CANDIDATE_SPEND}
SELECT election_year, category, n_rows AS n_candidates, mean_lost, mean_won, f_score,
       (row_number() OVER (PARTITION BY election_year ORDER BY f_score DESC NULLS LAST, category_ord))::INT
       AS anova_rank
FROM ({anova("candidate_spend", "election_year, category, category_ord")})"""
