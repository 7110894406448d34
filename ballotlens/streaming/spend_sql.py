"""DuckDB reference queries for the output tables of ``streaming.spend``."""

from ballotlens.plans.inputs_sql import LEDGER, safe_divide
from ballotlens.plans.ledger_sql import CATEGORY_SUMS

SPEND_TOTALS = f"""WITH {LEDGER}
SELECT election_year, category, n_expenses, amount, n_candidates,
       {safe_divide("amount", "n_candidates")} AS mean_amount, {safe_divide("amount", "whole")} * 100 AS share
FROM (SELECT election_year, category, count(*) AS n_expenses, sum(amount)::DECIMAL(28, 2) AS amount
      FROM ledger GROUP BY ALL)
JOIN (SELECT election_year, count(DISTINCT candidate_id) AS n_candidates, sum(amount) AS whole FROM ledger GROUP BY ALL)
USING (election_year)"""

WEEKLY_SPEND = f"""WITH {LEDGER}
SELECT election_year, date_trunc('week', spent_on)::DATE AS week_start, category,
       count(*) AS n_expenses, sum(amount)::DECIMAL(28, 2) AS amount, max(filed_at) AS last_filed_at
FROM ledger WHERE spent_on IS NOT NULL GROUP BY ALL"""

CANDIDATE_SPEND = f"""WITH {LEDGER}
SELECT candidate_id, {CATEGORY_SUMS}, count(*) AS n_expenses, max(filed_at) AS last_filed_at
FROM ledger WHERE candidate_id IS NOT NULL GROUP BY candidate_id"""
