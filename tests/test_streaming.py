"""Tests comparing streaming jobs with reference SQL, in a single run and across restarts."""

import pytest

from ballotlens.domain import FEATURES
from ballotlens.streaming import scoring, scoring_sql, spend, spend_sql
from tests.comparing import assert_matches_sql
from tests.tables import make_edge_case_tables, write_rows, write_tables

STREAMS = {
    spend.stream_spend_totals: ("expenses", spend_sql.SPEND_TOTALS),
    spend.stream_weekly_spend: ("expenses", spend_sql.WEEKLY_SPEND),
    spend.stream_candidate_spend: ("expenses", spend_sql.CANDIDATE_SPEND),
    scoring.stream_candidate_scoring: ("candidates", scoring_sql.CANDIDATE_SCORES),
    scoring.stream_model_metrics: ("model_scores", scoring_sql.MODEL_METRICS),
}
parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


def committed_batches(output_dir):
    return sorted(
        output_dir.glob("*/progress/commits/[0-9]*"), key=lambda path: int(path.name)
    )


@parametrize_streams
def test_single_file_is_streamed_in_multiple_micro_batches(
    spark, sample_dir, settings, output, job
):
    assert_matches_sql(job(spark, sample_dir, settings), STREAMS[job][1], sample_dir)
    assert len(committed_batches(output)) >= 3


@parametrize_streams
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, settings, output, job
):
    (source_table, sql), tables = STREAMS[job], make_edge_case_tables()
    rows = sorted(
        tables.pop(source_table),
        key=lambda row: source_table == "candidates" and row["election_year"] == 2024,
    )
    data_dir = write_tables(tmp_path / "input", **tables)
    source_dir = tmp_path / "input" / f"{source_table}.parquet"
    write_rows(source_dir / "first.parquet", source_table, rows[:100])
    write_rows(source_dir / "second.parquet", source_table, rows[100:-40])
    job(spark, data_dir, settings)

    # Delete the last checkpoint commit to simulate a crash between writing a batch and committing it.
    last_commit = committed_batches(output)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    write_rows(source_dir / "third.parquet", source_table, rows[-40:])

    assert_matches_sql(job(spark, data_dir, settings), sql, data_dir)
    assert len(committed_batches(output)) == 3


@parametrize_streams
def test_rerun_ingests_rows_added_to_single_file(spark, tmp_path, settings, job):
    (source_table, sql), tables = STREAMS[job], make_edge_case_tables()
    # The scoring stream computes its medians only once, so the first run must include all training rows.
    is_training_row = [
        source_table == "candidates" and row["election_year"] == 2020
        for row in tables[source_table]
    ]
    initial_rows = [
        row
        for index, row in enumerate(tables[source_table])
        if index % 2 or is_training_row[index]
    ]
    job(
        spark,
        write_tables(tmp_path / "input", **tables | {source_table: initial_rows}),
        settings,
    )
    data_dir = write_tables(tmp_path / "input", **tables)
    for _ in range(2):
        assert_matches_sql(job(spark, data_dir, settings), sql, data_dir)


def test_restart_reuses_imputation_medians_from_first_run(spark, tmp_path, settings):
    def make_candidate(candidate_id, year, feature_value):
        return {
            "candidate_id": candidate_id,
            "election_year": year,
            "eleito": 1,
        } | dict.fromkeys(FEATURES, feature_value)

    data_dir = write_tables(
        tmp_path / "input", forest_nodes=make_edge_case_tables()["forest_nodes"]
    )
    source_dir = tmp_path / "input" / "candidates.parquet"
    write_rows(
        source_dir / "first.parquet",
        "candidates",
        [make_candidate(1, 2020, 0), make_candidate(2, 2024, None)],
    )
    scoring.stream_candidate_scoring(spark, data_dir, settings)
    late_rows = [
        make_candidate(3, 2020, 20_000),
        make_candidate(4, 2024, None),
        make_candidate(5, 2024, 10_000),
    ]
    write_rows(source_dir / "second.parquet", "candidates", late_rows)

    p1 = {
        row.candidate_id: row.p1
        for row in scoring.stream_candidate_scoring(spark, data_dir, settings).collect()
    }
    assert p1[2] == p1[4] != p1[5]
