"""Jobs that build spend reports from the expense ledger.

All reports deduplicate expenses, drop those with a null amount, include refunds, and map unknown
categories to the fallback category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ballotlens.domain import KEY, LABEL, PERIOD
from ballotlens.operators import spend
from ballotlens.operators.features import is_labelled
from ballotlens.operators.ledger import with_candidate_columns, with_ledger_spend
from ballotlens.operators.ranking import ordinal_rank
from ballotlens.operators.statistics import anova_f
from ballotlens.plans.inputs import read_ledger, with_state_code
from ballotlens.runtime import checkpoint
from ballotlens.settings import DEFAULTS, Settings
from ballotlens.sources.csv_files import write_report
from ballotlens.sources.tables import read_table


def _build_comparison(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    ledger, categories = read_ledger(spark, data_dir, settings)
    totals = spend.category_totals(ledger, categories, settings.elections)
    declared_totals = {
        year: total
        for year, total in settings.declared_totals
        if year in settings.elections
    }
    return spend.compare_elections(
        spend.with_declared_totals(totals, declared_totals), *settings.elections
    )


def _write_summary(summary: DataFrame, folder: str) -> None:
    write_report(
        summary,
        f"{folder}/spend_summary",
        ["ordinal"],
        ["metric", "metric_value"],
        bom=True,
    )


def spend_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare two elections' spend by category, with per-candidate means, shares, growth and a total row.

    Writes the report, its chart series and its summary as CSV in a single pass over the ledger.
    """
    report = checkpoint(_build_comparison(spark, data_dir, settings))
    columns = [
        "category",
        "display_name",
        "is_total",
        *spend.comparison_columns(*settings.elections),
    ]
    output_dir = settings.output(spark, "spend_report")
    write_report(report, f"{output_dir}/spend_report", spend.REPORT_ORDER, columns)
    write_report(
        spend.chart_series(report, *settings.elections),
        f"{output_dir}/spend_chart_series",
        ["category_ord", PERIOD],
    )
    _write_summary(spend.summarize(report, *settings.elections), output_dir)
    return report.select(*columns)


def spend_report_formatted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format the spend comparison for display and write it as CSV, with a BOM for spreadsheet compatibility."""
    report = checkpoint(
        spend.format_report(
            _build_comparison(spark, data_dir, settings), *settings.elections
        )
    )
    display_columns = ["display_name", *spend.comparison_columns(*settings.elections)]
    path = f"{settings.output(spark, 'spend_report_formatted')}/spend_report_formatted"
    write_report(report, path, spend.REPORT_ORDER, display_columns, bom=True)
    return report.select("category", *display_columns)


def spend_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the spend comparison as thirteen formatted metrics and write them as CSV."""
    summary = checkpoint(
        spend.summarize(
            _build_comparison(spark, data_dir, settings), *settings.elections
        )
    )
    _write_summary(summary, settings.output(spark, "spend_summary"))
    return summary


def spend_chart_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return spend in millions per category and election, with growth rate and direction, for plotting."""
    ledger, categories = read_ledger(spark, data_dir, settings)
    totals = spend.category_totals(
        ledger, categories, settings.elections, count_candidates=False
    )
    return spend.chart_series(
        spend.with_growth(totals, *settings.elections), *settings.elections
    )


def spend_report_by_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the two elections' spend by state and write one CSV per state.

    Spend with no matching state is reported under ``unknown``, so state totals sum to the national total.
    """
    candidate_states = with_state_code(
        read_table(spark, data_dir, "candidates", [KEY, "municipality_id"]), data_dir
    )
    ledger, categories = read_ledger(spark, data_dir, settings)
    enriched_ledger = with_candidate_columns(ledger, candidate_states).fillna(
        {"state_code": "unknown"}
    )
    totals = spend.category_totals(
        enriched_ledger, categories, settings.elections, by=["state_code"]
    )
    report = checkpoint(spend.compare_elections(totals, *settings.elections))
    columns = ["state_code", "category", *spend.comparison_columns(*settings.elections)]
    path = f"{settings.output(spark, 'spend_report_by_state')}/spend_report_by_state"
    write_report(report, path, spend.REPORT_ORDER, columns, split_by="state_code")
    return report.select(*columns)


def spend_report_declared_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile category spend against the campaigns' declared total and report the unitemized amount."""
    candidates = read_table(spark, data_dir, "candidates", [PERIOD, "declared_spend"])
    ledger, categories = read_ledger(spark, data_dir, settings)
    totals = spend.category_totals(
        ledger, categories, settings.elections, count_candidates=False
    )
    return spend.reconcile_declared_spend(totals, candidates, settings.elections)


def spend_growth_all_elections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute election-over-election growth in category spend and spend per candidate across all elections."""
    ledger, categories = read_ledger(spark, data_dir, settings, all_elections=True)
    return spend.with_election_growth(
        spend.category_totals(ledger, categories, by=[PERIOD])
    )


def extreme_categories_by_municipality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each municipality's highest- and lowest-growth categories and its top category by share per election."""
    candidates = read_table(spark, data_dir, "candidates", [KEY, "municipality_id"])
    ledger, categories = read_ledger(spark, data_dir, settings)
    enriched_ledger = with_candidate_columns(ledger, candidates).where(
        col("municipality_id").isNotNull()
    )
    totals = spend.category_totals(
        enriched_ledger,
        categories,
        settings.elections,
        ["municipality_id"],
        count_candidates=False,
    )
    report = spend.with_growth(
        spend.with_shares(totals, settings.elections), *settings.elections
    )
    return spend.extreme_categories(report, *settings.elections, by=["municipality_id"])


def _read_labelled_candidate_spend(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, list[str]]:
    candidates = read_table(spark, data_dir, "candidates", [KEY, PERIOD, LABEL]).where(
        is_labelled()
    )
    ledger, categories = read_ledger(spark, data_dir, settings, all_elections=True)
    codes = [category.code for category in categories]
    return with_ledger_spend(candidates, ledger, codes), codes


def spend_by_outcome(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the spend of elected and defeated candidates by election and category."""
    candidate_spend, codes = _read_labelled_candidate_spend(spark, data_dir, settings)
    return spend.spend_by_group(candidate_spend, codes, [PERIOD, LABEL])


def ledger_spend_anova(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the ledger categories per election by ANOVA F-score between elected and defeated candidates."""
    candidate_spend, codes = _read_labelled_candidate_spend(spark, data_dir, settings)
    imputed_spend = candidate_spend.withColumns(
        {code: coalesce(col(code).cast("double"), lit(0.0)) for code in codes}
    )
    return anova_f(imputed_spend, codes, by=[PERIOD]).select(
        PERIOD,
        col("feature").alias("category"),
        col("n_rows").alias("n_candidates"),
        "mean_lost",
        "mean_won",
        "f_score",
        ordinal_rank("f_score", by=[PERIOD]).alias("anova_rank"),
    )


def approx_spend_per_candidate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the distinct count of candidates with expenses and their mean spend, per election and category."""
    ledger, _ = read_ledger(spark, data_dir, settings, all_elections=True)
    return spend.approx_category_totals(ledger)
