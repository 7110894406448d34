"""Test shuffle and storage behaviour of the candidate spend stream. All filings are synthetic."""

from decimal import Decimal

from ballotlens.sources.tables import inline_table
from ballotlens.sources.versioned_tables import UpsertTable
from ballotlens.streaming import spend, spend_sql
from tests.comparing import assert_matches_sql, physical_plan
from tests.tables import (
    CATEGORIES,
    make_edge_case_tables,
    make_expense,
    write_rows,
    write_tables,
)

MAX_AMOUNT = Decimal("9999999999999999.99")


def test_state_store_holds_running_sums_as_integers(
    spark, awkward_dir, settings, output
):
    spend.stream_candidate_spend(spark, awkward_dir, settings)
    state_df = spark.read.format("statestore").load(
        str(output / "candidate_spend" / "progress")
    )
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {
        "bigint",
        "timestamp",
    }


def test_sums_are_exact_for_extreme_amounts_and_edge_case_filings(
    spark, tmp_path, settings
):
    amounts_by_candidate = {
        1: [MAX_AMOUNT] * 1_000,
        2: [-MAX_AMOUNT] * 20 + ["0.01"],
        3: ["10000000.00", "-0.01", "9999999.99", "-20000000.01"],
        4: ["0.29", "-0.29"],
        5: [None],
        None: [7],
    }
    filings = [
        (key, amount)
        for key, amounts in amounts_by_candidate.items()
        for amount in amounts
    ]
    rows = [
        make_expense(index, amount, None, candidate_id=key)
        for index, (key, amount) in enumerate(filings)
    ]
    data_dir = write_tables(
        tmp_path / "input", expenses=rows * 2, spend_categories=CATEGORIES
    )

    spend_df = spend.stream_candidate_spend(spark, data_dir, settings)

    assert_matches_sql(spend_df, spend_sql.CANDIDATE_SPEND, data_dir)
    assert sorted(
        spend_df.select("candidate_id", "diversos", "apoio_politico").collect()
    ) == [
        (1, 1_000 * MAX_AMOUNT, None),
        (2, Decimal("0.01") - 20 * MAX_AMOUNT, None),
        (3, Decimal("-0.03"), None),
        (4, 0, None),
    ]


def test_upserts_preserve_state_partitioning_and_are_read_without_shuffle(
    shuffling, tmp_path, settings, output
):
    rows = make_edge_case_tables()["expenses"]
    data_dir = write_tables(tmp_path / "input", spend_categories=CATEGORIES)
    for n_partitions, batch_rows in ((3, rows[:400]), (5, rows[400:])):
        shuffling.conf.set("spark.sql.shuffle.partitions", n_partitions)
        write_rows(
            tmp_path / "input" / "expenses.parquet" / f"{n_partitions}.parquet",
            "expenses",
            batch_rows,
        )
        spend_df = spend.stream_candidate_spend(shuffling, data_dir, settings)

    version_dirs = output.glob("candidate_spend/table/changes/version=*")
    assert [
        len(list(version_dir.glob("*.parquet"))) for version_dir in version_dirs
    ] == [3, 3]
    assert "Exchange" not in physical_plan(spend_df)
    assert_matches_sql(spend_df, spend_sql.CANDIDATE_SPEND, data_dir)


def test_bucketed_upserts_handle_compaction_and_layout_changes(shuffling, tmp_path):
    table_dir = str(tmp_path / "a folder")
    schema = "key int, value int"
    expected = dict.fromkeys(range(40))
    UpsertTable(shuffling, table_dir, "key").create(
        inline_table(shuffling, expected.items(), schema)
    )
    # Each update is (keys, n_partitions, is_bucketed).
    updates = [
        (range(0, 50, 2), 4, True),
        (range(0, 50, 3), 4, True),
        (range(0, 60, 5), 3, True),
        (range(0, 60, 7), 3, False),
        ([], 3, True),
        (range(0, 70, 4), 3, True),
    ]
    for version, (keys, n_partitions, is_bucketed) in enumerate(updates, 1):
        table = UpsertTable(
            shuffling, table_dir, "key", compact_every=5, bucket_changes=is_bucketed
        )
        changes = dict.fromkeys(keys, version)
        table.upsert(
            inline_table(shuffling, changes.items(), schema).repartition(
                n_partitions, "key"
            ),
            version,
        )
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert table.snapshots.latest() == 5
