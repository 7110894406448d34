"""Tests for writing, upserting and resuming persisted tables."""

import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from ballotlens.operators.amendments import changed_entries
from ballotlens.plans import files, ledger, ledger_sql, spend
from ballotlens.plans.inputs import read_categories
from ballotlens.settings import Settings
from ballotlens.sources.tables import inline_table, read_table
from ballotlens.sources.versioned_tables import SnapshotTable, UpsertTable
from tests.comparing import assert_matches_sql, physical_plan
from tests.tables import CATEGORIES, make_edge_case_tables, make_expense, write_tables


def test_failed_publish_keeps_previous_version_and_retry_is_idempotent(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(3), 0)
    with pytest.raises(PySparkException):
        table.publish(spark.range(9).where(assert_true(col("id") < 8).isNull()), 1)
    assert (table.latest(), table.read().count()) == (0, 3)

    table.publish(spark.range(5), 1)
    table.publish(spark.range(7), 1)
    assert table.read().count() == 5


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    rng = random.Random(1)
    schema = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), "key", compact_every=3)
    expected = {0: None, 50: 1}
    table.create(inline_table(spark, expected.items(), schema))
    for version in range(1, 6):
        changes = {
            rng.randrange(8): rng.choice([None, version]) for _ in range(version - 1)
        }
        table.upsert(inline_table(spark, changes.items(), schema), version)
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert table.snapshots.latest() == 3


def test_ledger_handles_out_of_order_and_duplicate_amendments_across_restart(
    spark, awkward_dir, tmp_path
):
    amendments = read_table(spark, awkward_dir, "expense_amendments")
    categories = read_categories(spark, awkward_dir)
    high_id_batch = amendments.where("amendment_id >= 400")
    low_id_batch = amendments.where("amendment_id < 600")
    stored_ledger = ledger.StoredLedger(spark, str(tmp_path))
    stored_ledger.take_in(read_table(spark, awkward_dir, "expenses"))
    stored_ledger.refresh_totals(categories)
    stored_ledger.amend(high_id_batch)

    resumed_ledger = ledger.StoredLedger(spark, str(tmp_path))
    for batch in (high_id_batch, low_id_batch, amendments):
        resumed_ledger.amend(batch)
        resumed_ledger.refresh_totals(categories)

    assert resumed_ledger.entries.changes.read().isEmpty()
    assert_matches_sql(
        resumed_ledger.expenses(), ledger_sql.LEDGER_AMENDMENT_MERGE, awkward_dir
    )
    totals_sql = (
        f"SELECT * EXCLUDE (amount_change) FROM ({ledger_sql.SPEND_TOTALS_REFRESH})"
    )
    assert_matches_sql(resumed_ledger.totals.read(), totals_sql, awkward_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ledger.ledger_amendment_merge, ledger_sql.LEDGER_AMENDMENT_MERGE),
        (ledger.spend_totals_refresh, ledger_sql.SPEND_TOTALS_REFRESH),
    ],
    ids=["merge", "refresh"],
)
def test_rerun_ingests_expenses_arriving_after_their_amendments(
    spark, tmp_path, settings, job, sql
):
    tables = make_edge_case_tables()
    initial_expenses = [row for row in tables["expenses"] if row["expense_id"] % 2]
    initial_tables = {
        "expenses": initial_expenses,
        "expense_amendments": tables["expense_amendments"][:70],
    }
    job(spark, write_tables(tmp_path / "input", **tables | initial_tables), settings)
    data_dir = write_tables(tmp_path / "input", **tables)
    for _ in range(2):
        assert_matches_sql(job(spark, data_dir, settings), sql, data_dir)


def test_spend_report_uses_amended_ledger(spark, tmp_path, settings, output):
    data_dir = write_tables(
        tmp_path / "input",
        expenses=[
            make_expense(1, 100, year=2020),
            make_expense(2, 30),
            make_expense(3, 5),
            make_expense(4, 9),
        ],
        expense_amendments=[
            make_expense(2, 70, " Apoio_Politico", amendment_id=1, withdrawn=False),
            make_expense(3, 5, amendment_id=2, withdrawn=True),
            make_expense(4, None, amendment_id=3, withdrawn=False, candidate_id=3),
            make_expense(
                5, 80, "unlisted", amendment_id=4, withdrawn=False, candidate_id=2
            ),
        ],
        spend_categories=CATEGORIES,
    )
    ledger.ledger_amendment_merge(spark, data_dir, settings)
    report = spend.spend_report(
        spark, data_dir, Settings(ledger_dir=str(output))
    ).where("amount_2024 > 0")
    assert set(
        report.select(
            "category", "amount_2020", "amount_2024", "mean_2024", "growth_pct"
        ).collect()
    ) == {
        ("apoio_politico", 0, 70, 35, None),
        ("diversos", 100, 80, 40, -20),
        ("total", 100, 150, 75, 50),
    }


def operators_above_snapshot_scan(df) -> str:
    """Return the physical plan operators on the path from the bucketed scan to the root."""
    lines = physical_plan(df).partition("Bucketed: true")[0].splitlines()
    operators, min_indent = [], math.inf
    for line in reversed(lines):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < min_indent:
            operators.append(line)
            min_indent = indent
    return "\n".join(operators)


def test_reads_and_amendment_batches_do_not_shuffle_snapshot(
    shuffling, awkward_dir, tmp_path
):
    amendments = read_table(shuffling, awkward_dir, "expense_amendments")
    stored_ledger = ledger.StoredLedger(shuffling, str(tmp_path / "a folder"))
    stored_ledger.take_in(read_table(shuffling, awkward_dir, "expenses"))
    shuffling.conf.set("spark.sql.shuffle.partitions", "11")
    stored_ledger.amend(amendments.where("amendment_id < 300"))
    stored_ledger.amend(amendments.where("amendment_id < 600"))

    assert "Exchange" not in operators_above_snapshot_scan(stored_ledger.expenses())
    before_semi_join, _ = operators_above_snapshot_scan(
        changed_entries(stored_ledger.entries.read(), amendments)
    ).split("LeftSemi")
    assert "Exchange" not in before_semi_join


def test_ledger_load_partitions_by_election_year_and_quarantines_invalid_rows(
    spark, sample_dir, awkward_dir, settings, output
):
    ledger.ledger_load(spark, sample_dir, settings)
    loaded_df = ledger.ledger_load(spark, awkward_dir, settings)

    accepted_dir = output / "ledger" / "section=accepted"
    quarantine_dir = output / "ledger" / "section=quarantine"
    assert {path.name for path in accepted_dir.iterdir()} == {
        f"election_year={year}" for year in (2008, 2012, 2020, 2024)
    }
    assert pq.read_table(accepted_dir)["amount"].null_count == 0
    assert set(pq.read_table(quarantine_dir)["status"].to_pylist()) == {"no_amount"}
    assert (
        loaded_df.agg(F.sum("n_copies")).first()[0]
        == read_table(spark, awkward_dir, "expenses").count()
    )


def test_invalid_lines_are_quarantined_with_raw_text(
    spark, awkward_dir, settings, output
):
    files.feature_files_load(spark, awkward_dir, settings)
    quarantined_rows = pq.read_table(
        output / "delivered_features" / "section=quarantine"
    ).to_pylist()
    status_by_line = {row["line_text"]: row["status"] for row in quarantined_rows}
    assert status_by_line["3,cut short,0.5"] == "malformed"
    assert status_by_line[",no id,text,1,True,,1,1"] == "bad_id"
    accepted_rows = pq.read_table(
        output / "delivered_features" / "section=accepted" / "election_year=2020"
    ).to_pylist()
    (padded_row,) = [
        row for row in accepted_rows if (row["delivery_id"], row["line_no"]) == (1, 2)
    ]
    assert (
        padded_row.items()
        >= {
            "candidate_id": 2,
            "idhm": 0.5,
            "nr_partido": 5,
            "habitantes": -0.02,
            "eleito": 0,
        }.items()
    )
