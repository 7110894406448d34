"""Jobs that load the ledger, merge amendments into it and refresh its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballotlens.domain import KEY, LABEL, PERIOD, SPEND_FEATURES
from ballotlens.functions.numeric import MONEY
from ballotlens.operators import amendments
from ballotlens.operators.ledger import validate_ledger, with_ledger_spend
from ballotlens.plans.inputs import LEDGER_FOLDER, read_categories, read_ledger
from ballotlens.settings import DEFAULTS, Settings
from ballotlens.sources.parquet_tables import write_table, write_with_quarantine
from ballotlens.sources.stored_ledger import StoredLedger
from ballotlens.sources.tables import read_table


def ledger_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate and deduplicate the raw ledger, and write it partitioned by election.

    Expenses with a null amount are quarantined. Memos are omitted because no report reads them.
    Pass the output directory to other jobs as ``ledger_dir`` to have them read the stored ledger.
    """
    expenses = read_table(spark, data_dir, "expenses")
    candidates = read_table(spark, data_dir, "candidates", [KEY])
    validated = validate_ledger(expenses, candidates, read_categories(spark, data_dir))
    path = f"{settings.output(spark, 'ledger_load')}/{LEDGER_FOLDER}"
    stored = write_with_quarantine(validated, col("amount").isNull(), path, [PERIOD])
    return stored.select(
        "expense_id",
        KEY,
        PERIOD,
        "category",
        "recoded",
        "amount",
        "spent_on",
        "n_copies",
        "status",
    )


def ledger_amendment_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge amendments (updates, inserts and deletes) into the stored ledger and return the current expenses."""
    expenses = read_table(spark, data_dir, "expenses")
    amendment_rows = read_table(spark, data_dir, "expense_amendments")
    ledger = StoredLedger(spark, settings.output(spark, "ledger_amendment_merge"))
    ledger.take_in(expenses)
    ledger.amend(amendment_rows)
    return ledger.expenses()


def spend_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    n_batches: int = 2,
) -> DataFrame:
    """Refresh the stored category totals after each amendment batch and return them with their net change."""
    expenses = read_table(spark, data_dir, "expenses")
    amendment_rows = read_table(spark, data_dir, "expense_amendments")
    categories = read_categories(spark, data_dir)
    ledger = StoredLedger(spark, settings.output(spark, "spend_totals_refresh"))
    ledger.take_in(expenses)
    ledger.refresh_totals(categories)
    for batch in amendments.filing_batches(amendment_rows, n_batches):
        ledger.amend(batch)
        ledger.refresh_totals(categories)
    amount_change = (
        (col("amount_after") - col("amount_before")).cast(MONEY).alias("amount_change")
    )
    return ledger.totals.read().select(
        PERIOD,
        "category",
        "n_before",
        "n_after",
        "amount_before",
        "amount_after",
        amount_change,
    )


def candidate_spend_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the ledger to one row per candidate with spend per category, and write it partitioned by election."""
    candidates = read_table(spark, data_dir, "candidates", [KEY, PERIOD, LABEL])
    ledger, _ = read_ledger(spark, data_dir, settings, all_elections=True)
    path = (
        f"{settings.output(spark, 'candidate_spend_features')}/candidate_spend_features"
    )
    return write_table(
        with_ledger_spend(candidates, ledger, SPEND_FEATURES), path, [PERIOD]
    )
