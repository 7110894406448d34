"""Test that candidate spend aggregation scales by adding tasks while keeping task size bounded."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from ballotlens import runtime
from ballotlens.operators.ledger import with_ledger_spend


def test_spend_aggregation_bounds_task_size_with_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    column_exprs = (
        "if(id < 2000, id, 0) AS candidate_id",
        "if(id % 2 = 0, 'a', 'b') AS category",
        "1.5 AS amount",
    )
    ledger_df = spark.range(6_000).selectExpr("id AS expense_id", *column_exprs)
    spend_df = with_ledger_spend(
        spark.range(0, 2_001, 1, 1).toDF("candidate_id"), ledger_df, ["a", "b", "c"]
    )
    rows = spend_df.withColumn("task", spark_partition_id()).collect()
    expected = {
        key: (None, 1.5, None, 1, 1.5) if key % 2 else (1.5, None, None, 1, 1.5)
        for key in range(1, 2_000)
    }
    expected |= {
        0: (3_001.5, 3_000, None, 4_001, 6_001.5),
        2_000: (None, None, None, 0, 0),
    }
    assert sorted((row[0], row[1:-1]) for row in rows) == sorted(expected.items())
    assert max(Counter(row.task for row in rows).values()) <= 200
