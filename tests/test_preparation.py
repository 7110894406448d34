"""Tests for feature selection, exact medians, imputation and scaling."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from ballotlens.domain import FEATURES
from ballotlens.errors import SchemaError, TrainingDataError
from ballotlens.ml import MedianImputer, Preparation
from ballotlens.operators.features import select_features, split_label
from ballotlens.operators.medians import exact_medians
from ballotlens.plans import preparation as jobs
from ballotlens.sources.tables import inline_table
from tests import brute_force


def make_single_column_df(spark, values):
    return inline_table(spark, [(value,) for value in values], "x double")


def test_features_are_selected_from_training_schema(spark, caplog):
    train = inline_table(
        spark, [], "c decimal(9,2), flag boolean, A bigint, name string, eleito int"
    )
    assert select_features(train, train, ["a", "name", "gone", "flag", "c"]) == (
        ["a", "c"],
        ["gone"],
        ["name", "flag"],
    )
    assert "Absent features: gone" in caplog.text
    with pytest.raises(SchemaError, match="in the test table: c"):
        select_features(train, train.drop("c"), ["a", "c"])
    with pytest.raises(SchemaError, match="label column eleito"):
        select_features(train.drop("eleito"), train, ["a"])
    with pytest.raises(SchemaError, match="none of the wanted"):
        select_features(train, train, ["name"])


def test_split_label_maps_custom_columns_to_model_schema(spark):
    df = inline_table(
        spark,
        [(1, 1.0, 5.0), (2, None, 6.0), (3, 0.5, 7.0)],
        "person bigint, won double, x double",
    )
    assert [
        row.asDict() for row in split_label(df, ["x"], "won", "person").collect()
    ] == [{"candidate_id": 1, "eleito": 1, "x": 5.0}]


@pytest.mark.parametrize("max_bracket", [200_000, 0])
def test_medians_are_exact_regardless_of_max_bracket(spark, max_bracket):
    rng = np.random.default_rng(3)
    groups = {
        "long tail": rng.lognormal(0, 5, 60_000),
        "ascending": np.arange(30_001.0),
        "mostly zero": np.where(rng.random(20_000) < 0.7, 0.0, rng.random(20_000)),
        "two heaps": np.repeat([-1e308, 1.5e308], 5_000),
        "tie beside the middle": np.r_[np.zeros(5_000), rng.random(5_001)],
        "last digits": 1 + np.arange(9_000) * 2.0**-52,
        **{
            f"{size} values": rng.normal(size=size)
            for size in (1, 2, 3, 4, 999, 1_000, 1_001)
        },
    }
    pdf = pd.concat(
        pd.DataFrame({"name": name, "x": np.r_[values, np.inf, -np.inf, np.nan]})
        for name, values in groups.items()
    )
    df = (
        inline_table(spark, pdf.itertuples(index=False), "name string, x double")
        .repartition(7)
        .checkpoint()
    )

    medians = exact_medians(df, ["x"], ["name"], max_bracket).collect()

    assert {row.name: (row.n_values, row.median) for row in medians} == {
        name: (len(values), np.median(values)) for name, values in groups.items()
    }


def test_transform_uses_training_statistics(spark):
    model = Preparation(["x"]).fit(
        make_single_column_df(spark, [1.0, 2.0, 3.0, 10.0, None])
    )
    assert (model.imputer.medians, model.standardizer.means) == (
        [2.5],
        [pytest.approx(3.7)],
    )
    prepared = model.transform(
        make_single_column_df(spark, [math.nan, 100.0])
    ).collect()
    assert [row.features[0] for row in prepared] == pytest.approx(
        [-0.372822, 29.918954], abs=1e-6
    )
    assert [row.n_filled for row in prepared] == [1, 0]


def test_constant_feature_uses_unit_scale(spark):
    model = Preparation(["x"]).fit(
        make_single_column_df(spark, [0.1] * 21 + [None]).repartition(5)
    )
    assert [
        row.x
        for row in model.transform(make_single_column_df(spark, [0.1, 2.1])).collect()
    ] == [0.0, 2.0]


@pytest.mark.parametrize("exact", [True, False])
def test_imputer_error_names_feature_without_finite_values(spark, exact):
    df = make_single_column_df(spark, [None, math.nan, math.inf]).withColumn(
        "y", lit(1)
    )
    with pytest.raises(TrainingDataError, match="for: x$"):
        MedianImputer(["y", "x"], exact).fit(df)


def test_approximate_medians_are_within_rank_tolerance(spark, data_dir):
    candidates = brute_force.read_candidates(data_dir).query("eleito in (0, 1)")
    estimates = jobs.approx_feature_medians(spark, data_dir).collect()
    assert len(estimates) == candidates.election_year.nunique() * len(FEATURES)
    for row in estimates:
        values = candidates.loc[
            candidates.election_year == row.election_year, row.feature
        ].dropna()
        assert row.n_values == len(values)
        assert (
            max((values < row.approx_median).sum(), (values > row.approx_median).sum())
            <= 0.501 * len(values) + 1
        )
