"""Ledger cleaning scales its partition count with the input, keeping rows per task bounded."""

from pyspark.sql.functions import spark_partition_id

from ballotlens import runtime
from ballotlens.operators.ledger import Category, clean_ledger


def test_partition_size_does_not_exceed_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200, raising=False)
    duplicated_df = spark.range(6_000).selectExpr(
        "id % 3000 AS expense_id", "' Diversos' AS category", "1.5 AS amount"
    )
    cleaned_df = clean_ledger(duplicated_df, [Category("diversos", 1, "Diversos")])
    assert sorted(cleaned_df.collect()) == [
        (expense_id, "diversos", 1.5) for expense_id in range(3_000)
    ]
    assert (
        max(
            row["count"]
            for row in cleaned_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 200
    )
