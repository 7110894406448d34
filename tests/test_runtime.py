"""Tests for size limits, salted joins, the shared checkpoint directory and the CLI."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from ballotlens import cli
from ballotlens.errors import SizeLimitError
from ballotlens.operators.joins import (
    collect_small,
    find_hot_keys,
    broadcast_or_checkpoint,
    salted_left_join,
)
from ballotlens.runtime import run_concurrently, get_shared_folder
from ballotlens.settings import Settings
from tests.tables import read_report


def make_stub_session(master, **conf):
    """Create a minimal SparkSession stub for `get_shared_folder`."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: conf.get("context")
    )
    context.setCheckpointDir = lambda path: conf.update(context=path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn"))
    local_session = make_stub_session("local[2]")
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


def test_concurrent_actions_preserve_order_and_propagate_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), range(12)) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_table_over_row_limit_is_not_collected_or_broadcast(spark, capsys):
    assert len(collect_small(spark.range(5), "numbers", limit=5)) == 5
    with pytest.raises(SizeLimitError, match="at most 4 numbers"):
        collect_small(spark.range(5), "numbers", limit=4)
    for limit, is_broadcast in ((5, True), (4, False)):
        df = broadcast_or_checkpoint(spark.range(5), limit)
        df.explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == is_broadcast
        assert df.count() == 5


def test_salted_join_reduces_skew_without_changing_results(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    join_key = (
        when(col("id") < 12_000, 7)
        .when(col("id") < 20_000, None)
        .otherwise(col("id") - 20_000)
    )
    facts = session.range(24_000).withColumn("key", join_key)
    dimension = session.range(2_000).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )

    joined = salted_left_join(
        facts, dimension, "key", find_hot_keys(facts, "key"), spread_by="id"
    )

    assert (
        joined.orderBy("id").collect()
        == facts.join(dimension, "key", "left").orderBy("id").collect()
    )
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 9_000
    )


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="must precede"):
        Settings(earlier=2024, later=2024)
    with pytest.raises(ValueError, match="methods"):
        Settings(methods=["anova", "guessing"])


def test_cli_runs_job_with_options(spark, awkward_dir, output):
    cli.main(
        [
            "spend_report",
            "--input",
            awkward_dir,
            "--output",
            str(output),
            "--earlier",
            "2012",
            "--later",
            "2020",
        ]
    )
    assert "amount_2012" in read_report(output / "spend_report")[0]
    assert pq.read_table(output / "results" / "spend_report").num_rows == 11


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.jobs()) <= set(capsys.readouterr().out.split())
