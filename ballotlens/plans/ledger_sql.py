"""DuckDB reference queries for ``plans.ledger``."""

from ballotlens.domain import SPEND_FEATURES
from ballotlens.plans.inputs_sql import LEDGER

CATEGORY_SUMS = ", ".join(
    f"(sum(amount) FILTER (category = '{code}'))::DECIMAL(28, 2) AS {code}"
    for code in SPEND_FEATURES
)

LEDGER_LOAD = """
SELECT expense_id, e.candidate_id, e.election_year, coalesce(s.category, 'diversos') AS category,
       s.category IS NULL AS recoded, amount, spent_on, count(*) AS n_copies,
       CASE WHEN amount IS NULL THEN 'no_amount'
            WHEN c.candidate_id IS NULL THEN 'unknown_candidate' ELSE 'ok' END AS status
FROM expenses e
LEFT JOIN spend_categories s ON s.category = lower(trim(e.category, ' '))
LEFT JOIN candidates c ON c.candidate_id = e.candidate_id
GROUP BY ALL"""

_AMENDED_LEDGER = """
last_amendments AS (
    FROM expense_amendments
    QUALIFY row_number() OVER (PARTITION BY expense_id ORDER BY filed_at DESC, amendment_id DESC) = 1
),
amended AS (
    SELECT DISTINCT expense_id, candidate_id, election_year, category, amount, 'original' AS origin
    FROM expenses ANTI JOIN last_amendments USING (expense_id)
    UNION ALL
    SELECT expense_id, candidate_id, election_year, category, amount,
           if(expense_id IN (SELECT expense_id FROM expenses), 'updated', 'inserted')
    FROM last_amendments WHERE NOT withdrawn
)"""

LEDGER_AMENDMENT_MERGE = f"WITH {_AMENDED_LEDGER} SELECT * FROM amended"

SPEND_TOTALS_REFRESH = f"""WITH {LEDGER}, {_AMENDED_LEDGER},
earlier AS (SELECT election_year, category, count(*) AS n, sum(amount) AS amount FROM ledger GROUP BY ALL),
later AS (
    SELECT election_year, coalesce(c.category, 'diversos') AS category, count(*) AS n, sum(amount) AS amount
    FROM amended a LEFT JOIN spend_categories c ON c.category = lower(trim(a.category, ' '))
    WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT election_year, category, coalesce(earlier.n, 0) AS n_before, coalesce(later.n, 0) AS n_after,
       coalesce(earlier.amount, 0)::DECIMAL(28, 2) AS amount_before,
       coalesce(later.amount, 0)::DECIMAL(28, 2) AS amount_after,
       (amount_after - amount_before)::DECIMAL(28, 2) AS amount_change
FROM earlier FULL JOIN later USING (election_year, category)"""

CANDIDATE_SPEND_FEATURES = f"""WITH {LEDGER}
SELECT candidate_id, c.election_year, eleito, {CATEGORY_SUMS},
       count(amount) AS n_expenses, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spend
FROM candidates c LEFT JOIN ledger USING (candidate_id)
GROUP BY ALL"""
