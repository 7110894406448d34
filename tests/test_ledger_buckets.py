"""The stored ledger's bucket count scales with its row count, keeping bucket size bounded."""

from dataclasses import replace

import pyarrow.parquet as pq

from ballotlens import runtime
from ballotlens.sources.stored_ledger import StoredLedger


def test_bucket_size_is_bounded_after_load_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200, raising=False)
    column_exprs = (
        "id AS candidate_id",
        "2024 AS election_year",
        "'diversos' AS category",
        "1.5 AS amount",
    )
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.take_in(spark.range(4_000).selectExpr("id AS expense_id", *column_exprs))
    replace(ledger.entries, compact_every=1).upsert(
        ledger.entries.read().where("expense_id = 0"), 1
    )
    for version in (0, 1):
        files = (tmp_path / "amended_ledger" / "snapshots" / f"version={version}").glob(
            "*.parquet"
        )
        row_counts = [pq.read_metadata(file).num_rows for file in files]
        assert sum(row_counts) == 4_000 and max(row_counts) < 300
