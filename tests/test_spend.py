"""Tests for spend reports: a worked example, output files and edge cases."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ballotlens.domain import SPEND_FEATURES
from ballotlens.errors import SchemaError
from ballotlens.operators import spend
from ballotlens.plans import spend as jobs
from ballotlens.plans import spend_sql
from ballotlens.plans.inputs import read_ledger
from ballotlens.plans.inputs_sql import LEDGER
from ballotlens.plans.ledger import ledger_load
from ballotlens.settings import Settings
from tests.comparing import assert_matches_sql, collect_rows, run_sql
from tests.tables import (
    CATEGORIES,
    make_expense,
    get_single_data_file,
    read_report,
    write_tables,
)

# One state's spend in reais by category, in 2020 and 2024, for 104 and 98 candidates.
STATE_SPEND = {
    "Mídia e Propaganda": (12_500_000, 18_500_000),
    "Materiais Gráficos e Sonoros": (8_900_000, 12_400_000),
    "Mobilização Humana": (15_600_000, 19_800_000),
    "Gestão Administrativa": (21_000_000, 28_500_000),
    "Infraestrutura Básica": (7_800_000, 11_200_000),
    "Apoio Político": (3_200_000, 4_800_000),
    "Pesquisas Eleitorais": (1_800_000, 3_200_000),
    "Aquisições de Bens": (4_500_000, 6_800_000),
    "Comunicação e Correspondência": (2_100_000, 3_400_000),
    "Diversos": (1_200_000, 2_100_000),
}


@pytest.fixture(scope="module")
def state_dir(spark, tmp_path_factory):
    entries = [
        (amount, code, year, 0)
        for code, amounts in zip(SPEND_FEATURES, STATE_SPEND.values())
        for year, amount in zip((2020, 2024), amounts)
    ]
    entries += [
        (0, None, year, candidate_id)
        for year, count in ((2020, 104), (2024, 98))
        for candidate_id in range(count)
    ]
    return write_tables(
        tmp_path_factory.mktemp("state"),
        expenses=[
            make_expense(expense_id, *values, candidate_id=candidate_id)
            for expense_id, (*values, candidate_id) in enumerate(entries)
        ],
        spend_categories=[
            {"category": code, "category_ord": order, "display_name": name}
            for order, (code, name) in enumerate(zip(SPEND_FEATURES, STATE_SPEND))
        ],
    )


def test_report_writes_expected_files_for_worked_example(
    spark, state_dir, settings, output
):
    stale_file = output / "spend_report" / "part-left-by-a-failed-run.csv"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("category\nstale\n")
    (output / "notes.txt").write_text("not the job's")

    jobs.spend_report(spark, state_dir, settings)

    report = read_report(output / "spend_report")
    assert [row["display_name"] for row in report] == [*STATE_SPEND, "TOTAL GERAL"]
    assert [float(row["share_2020"]) for row in report] == [
        15.9,
        11.32,
        19.85,
        26.72,
        9.92,
        4.07,
        2.29,
        5.73,
        2.67,
        1.53,
        100,
    ]
    assert [float(row["growth_pct"]) for row in report] == [
        48,
        39.33,
        26.92,
        35.71,
        43.59,
        50,
        77.78,
        51.11,
        61.9,
        75,
        40.84,
    ]
    assert [
        row["amount_millions"] for row in read_report(output / "spend_chart_series")
    ][:3] == ["12.5", "18.5", "8.9"]
    summary = get_single_data_file(output / "spend_summary").read_text(encoding="utf-8")
    assert summary.startswith(
        '\N{BYTE ORDER MARK}metric,metric_value\nGasto total em 2020,"R$ 78,600,000"\n'
    )
    assert summary.count("\N{BYTE ORDER MARK}") == 1
    assert summary.endswith("Gestão Administrativa\n")
    assert (output / "notes.txt").exists()


def test_report_and_summary_use_declared_total(spark, state_dir, output):
    settings = Settings(
        output_dir=str(output),
        declared_totals=[(2020, Decimal(78_700_000)), (2016, Decimal(1))],
    )
    jobs.spend_report(spark, state_dir, settings)

    shares = [float(row["share_2020"]) for row in read_report(output / "spend_report")]
    assert shares == [
        15.88,
        11.31,
        19.82,
        26.68,
        9.91,
        4.07,
        2.29,
        5.72,
        2.67,
        1.52,
        100,
    ]
    assert [
        row.metric_value
        for row in sorted(jobs.spend_summary(spark, state_dir, settings).collect())
    ] == [
        "R$ 78,700,000",
        "R$ 110,700,000",
        "R$ 32,000,000",
        "40.66%",
        "104",
        "98",
        "R$ 756,731",
        "R$ 1,129,592",
        "R$ 372,861",
        "Pesquisas Eleitorais",
        "Mobilização Humana",
        "Gestão Administrativa",
        "Gestão Administrativa",
    ]


def test_empty_ledger_returns_all_report_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, expenses=[], spend_categories=CATEGORIES)
    report = jobs.spend_report(spark, data_dir).collect()
    assert len(report) == 11
    assert {
        (row.amount_2020, row.candidates_2024, row.share_2020, row.growth_pct)
        for row in report
    } == {(0, 0, None, None)}
    summary = [
        row.metric_value
        for row in jobs.spend_summary(spark, data_dir).orderBy("ordinal").collect()
    ]
    assert summary == ["R$ 0", "R$ 0", "R$ 0", None, "0", "0", *[None] * 7]


def test_comparison_years_are_configurable(spark, awkward_dir):
    total = (
        jobs.spend_report(spark, awkward_dir, Settings(earlier=2008, later=2012))
        .where("is_total")
        .first()
    )
    assert (total.amount_2008, total.candidates_2008, total.mean_2008) == (5, 0, None)
    assert total.growth_abs == total.amount_2012 - 5


def test_writes_one_sorted_file_per_state_partition(
    spark, awkward_dir, settings, output
):
    states = {
        row.state_code
        for row in jobs.spend_report_by_state(spark, awkward_dir, settings).collect()
    }
    assert "unknown" in states
    for state in states:
        report = read_report(output / "spend_report_by_state" / f"state_code={state}")
        assert [row["category"] for row in report] == [
            *reversed(SPEND_FEATURES),
            "total",
        ]


def test_schema_mismatch_raises_before_writing_output(
    spark, state_dir, tmp_path, settings, output
):
    expenses = spark.read.parquet(f"{state_dir}/expenses.parquet")
    expenses.drop("category").withColumn(
        "amount", col("amount").cast("double")
    ).write.parquet(f"{tmp_path}/expenses.parquet")
    with pytest.raises(
        SchemaError, match=r"category is absent; amount is double, not decimal\(18,2\)"
    ):
        jobs.spend_report(spark, str(tmp_path), settings)
    assert not output.exists()


def test_ledger_is_scanned_once_with_pushdown_and_no_sort_or_join(
    spark, sample_dir, capsys
):
    ledger, categories = read_ledger(spark, sample_dir, Settings())
    spend.category_totals(ledger, categories, (2020, 2024)).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1
    assert "In(election_year, [2020,2024])" in plan
    assert not any(token in plan for token in ("memo", "Sort", "Join"))


def test_stored_ledger_reports_match_sql_and_skip_deduplication(
    spark, awkward_dir, settings, output, capsys
):
    ledger_load(spark, awkward_dir, settings)
    ledger_settings = Settings(ledger_dir=str(output))
    assert_matches_sql(
        jobs.spend_report(spark, awkward_dir, ledger_settings),
        spend_sql.SPEND_REPORT,
        awkward_dir,
    )
    jobs.spend_chart_series(spark, awkward_dir, ledger_settings).explain("formatted")
    assert "expense_id" not in capsys.readouterr().out


def test_approximate_candidate_counts_are_within_tolerance_and_amounts_are_exact(
    spark, data_dir
):
    exact_rows = run_sql(
        f"""WITH {LEDGER}
        SELECT election_year, coalesce(category, 'total') AS line, sum(amount) AS amount,
               count(DISTINCT candidate_id) AS n
        FROM ledger GROUP BY election_year, ROLLUP (category)""",
        data_dir,
    )
    estimates = {
        (row["election_year"], row["category"]): row
        for row in collect_rows(jobs.approx_spend_per_candidate(spark, data_dir))
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["election_year"], row["line"]]
        assert estimate["amount"] == row["amount"]
        assert estimate["approx_candidates"] == pytest.approx(row["n"], rel=0.05, abs=2)
        assert estimate["mean_amount"] == (
            float(row["amount"]) / estimate["approx_candidates"] if row["n"] else None
        )
