"""Tests for grouped metrics on skewed data: many small groups and a few large ones. All scores are synthetic."""

import random
import re

import pytest
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ballotlens.operators import metrics
from ballotlens.plans import score_log, score_log_sql
from ballotlens.sources.tables import inline_table
from tests.comparing import assert_matches_sql, physical_plan
from tests.tables import make_edge_case_tables, write_tables

SCHEMA = "town int, eleito int, p1 double, prediction int"


def test_joined_scores_are_shuffled_once(shuffling, data_dir):
    metrics_df = score_log.model_metrics_by_municipality(shuffling, data_dir)
    shuffle_keys = re.findall(r"Exchange \w+\((.*), \d+\)", physical_plan(metrics_df))
    assert not any("p1#" in key for key in shuffle_keys)
    assert sum("candidate_id#" in key for key in shuffle_keys) == 2
    assert_matches_sql(
        metrics_df, score_log_sql.MODEL_METRICS_BY_MUNICIPALITY, data_dir
    )


def test_metrics_do_not_depend_on_which_groups_are_split(spark):
    rng = random.Random(3)
    records = []
    for _ in range(2_000):
        p1 = rng.choice([0.0, -0.0, 0.5, 1.0, round(rng.random(), 2), rng.random()])
        prediction = rng.choice([None, *[int(p1 > 0.5)] * 9])
        records.append(
            (
                rng.choice([1, 1, 2, None]),
                rng.choice([0, 0, 1, 1, 2, None]),
                p1,
                prediction,
            )
        )
    df = inline_table(
        spark, [*records, (3, 1, 0.5, 0), (4, None, 0.1, 0)], SCHEMA
    ).repartition(5)
    tie_bucketizer = Bucketizer(
        splits=[-1.0, 0.0, 0.5, 1.0, 2.0], inputCol="p1", outputCol="range_no"
    )

    expected = metrics.evaluate(df, ["town"]).orderBy("town").collect()
    for is_large, ranges in (
        (False, None),
        (col("town") == 1, None),
        (lit(True), tie_bucketizer),
    ):
        assert (
            metrics.evaluate(df, ["town"], ranges=ranges, is_large=is_large)
            .orderBy("town")
            .collect()
            == expected
        )


def test_large_group_is_split_even_with_tied_scores(spark):
    p1 = when(col("id") % 2 == 0, 0.5).otherwise(col("id") / 8_000)
    split_df = metrics._split_large_groups(
        spark.range(8_000, numPartitions=8).select(p1.alias("p1")), None, lit(True)
    )
    assert (
        split_df.groupBy("range_no", "part").count().agg(F.max("count")).first()[0]
        <= 500
    )


@pytest.mark.parametrize("empty", ["candidates", "model_scores"])
def test_empty_table_returns_no_metrics(spark, tmp_path, empty):
    data_dir = write_tables(tmp_path, **make_edge_case_tables() | {empty: []})
    assert score_log.model_metrics_by_municipality(spark, data_dir).isEmpty()
