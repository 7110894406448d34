"""Test column expressions against NumPy and closed-form results."""

import csv
import io
import math

import numpy as np
import pytest
from hypothesis import settings
from pyspark.sql.functions import col, lit

from ballotlens.functions import hashing, numeric
from ballotlens.sources.tables import inline_table


def apply(spark, column_fn, values, data_type="double"):
    df = inline_table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_round_half_even_matches_numpy(spark):
    values = [
        1.015,
        0.125,
        2.675,
        -0.125,
        1e15,
        *np.random.default_rng(0).integers(-(10**5), 10**5, 300) / 1000,
    ]
    assert (
        apply(spark, lambda value: numeric.round_half_even(value, 2), values)
        == np.round(values, 2).tolist()
    )


@pytest.mark.parametrize(
    ("df_within", "exact"),
    [
        (1, lambda f: 1 - 2 * math.atan(math.sqrt(f)) / math.pi),
        (2, lambda f: 1 - math.sqrt(f / (f + 2))),
        (10**9, lambda f: math.erfc(math.sqrt(f / 2))),
    ],
)
def test_f_upper_tail_matches_closed_forms(spark, df_within, exact):
    f_scores = [0.0, 0.3, 1.0, 13.5, 80.0]
    p_values = apply(
        spark,
        lambda value: numeric.f_upper_tail(value, lit(1), lit(df_within)),
        f_scores,
    )
    assert p_values == pytest.approx(
        [exact(score) for score in f_scores], rel=1e-5, abs=0
    )


def test_f_upper_tail_handles_null_and_extreme_values(spark):
    p_values = apply(
        spark,
        lambda value: numeric.f_upper_tail(value, lit(1), lit(10**6)),
        [None, math.inf, 1400.0],
    )
    assert p_values == [None, 0.0, 0.0]


def test_poisson_samples_match_expected_distribution(spark):
    sample_col = hashing.poisson(
        hashing.uniform(hashing.seeded_hash("test", 1, col("id"))), 0.8
    )
    counts = dict(spark.range(200_000).groupBy(sample_col).count().collect())
    for value in range(5):
        assert counts[value] / 200_000 == pytest.approx(
            math.exp(-0.8) * 0.8**value / math.factorial(value), abs=0.004
        )
