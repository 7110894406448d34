"""Tests that run jobs on small tables and check hand-calculated results. All rows are synthetic."""

import math
from decimal import Decimal

import pandas as pd
import pytest

from ballotlens.plans import files, preparation, score_log, spend, statistics
from tests.tables import CATEGORIES, make_expense, write_tables

MEDIA, OTHER = "midia_propaganda", "diversos"
CANDIDATE_COLUMNS = "candidate_id election_year municipality_id eleito declared_spend idhm vagas".split()
CANDIDATES = [
    (1, 2020, 1, 1, Decimal(150), 3.0, 6),
    (2, 2020, 1, 0, Decimal(100), 1.0, 2),
    (3, 2020, 1, 0, None, math.nan, 4),
    (4, 2020, 2, 1, None, 0.0, 9),
    (5, 2020, 2, 1, None, 1.0, 7),
    (6, 2024, 1, 1, Decimal(500), None, 0),
    (7, 2024, 2, 0, None, math.inf, 0),
    (8, 2024, None, None, None, None, 5),
]


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    expense_specs = [
        (100, MEDIA, 2020, 1),
        (60, OTHER, 2020, 1),
        (40, " MIDIA_propaganda", 2020, 2),
    ]
    expense_specs += [
        (None, OTHER, 2020, 3),
        (70, MEDIA, 2024, 6),
        (1230, "unlisted", 2024, 6),
        (-50, OTHER, 2024, 7),
    ]
    expenses = [
        make_expense(expense_id, *values, candidate_id=candidate_id)
        for expense_id, (*values, candidate_id) in enumerate(expense_specs)
    ]
    scores = [
        (1, 0, 0.9),
        (2, 0, 0.8),
        (3, 1, 0.1),
        (4, 1, 0.7),
        (6, None, 0.7),
        (7, None, 0.6),
    ]
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        candidates=[dict(zip(CANDIDATE_COLUMNS, row)) for row in CANDIDATES],
        expenses=expenses + expenses[:1],
        spend_categories=CATEGORIES,
        municipalities=[
            {"municipality_id": 1, "state_code": "N"},
            {"municipality_id": 2, "state_code": "S"},
        ],
        model_scores=[
            {"candidate_id": candidate_id, "model_name": "A", "cv_fold": fold, "p1": p1}
            for candidate_id, fold, p1 in scores
        ],
        model_registry=[
            {"model_name": "A", "model_kind": "Individual", "model_ord": 0},
            {"model_name": "unscored", "model_kind": "Ensemble", "model_ord": 1},
        ],
    )


def collect_rounded_rows(df):
    return {
        tuple(round(value, 2) if isinstance(value, float) else value for value in row)
        for row in df.collect()
    }


def test_spend_by_outcome(spark, tiny_dir):
    assert collect_rounded_rows(
        spend.spend_by_outcome(spark, tiny_dir).where("n_spenders > 0")
    ) == {
        (2020, 1, MEDIA, 3, 1, 100, 33.33, 62.5),
        (2020, 1, OTHER, 3, 1, 60, 20, 37.5),
        (2020, 0, MEDIA, 2, 1, 40, 20, 100),
        (2024, 1, MEDIA, 1, 1, 70, 70, 5.38),
        (2024, 1, OTHER, 1, 1, 1230, 1230, 94.62),
        (2024, 0, OTHER, 1, 1, -50, -50, 100),
    }


def test_growth_over_all_elections(spark, tiny_dir):
    assert collect_rounded_rows(
        spend.spend_growth_all_elections(spark, tiny_dir).where("amount != 0")
    ) == {
        (2020, MEDIA, 140, 70, None, None, None, None),
        (2020, OTHER, 60, 30, None, None, None, None),
        (2020, "total", 200, 100, None, None, None, None),
        (2024, MEDIA, 70, 35, 2020, -70, -50, -35),
        (2024, OTHER, 1180, 590, 2020, 1120, 1866.67, 560),
        (2024, "total", 1250, 625, 2020, 1050, 525, 525),
    }


def test_shares_of_declared_total(spark, tiny_dir):
    assert collect_rounded_rows(
        spend.spend_report_declared_total(spark, tiny_dir).where("amount != 0")
    ) == {
        (2020, MEDIA, 140, 5, 28, 56, None),
        (2020, OTHER, 60, 5, 12, 24, None),
        (2020, "total", 250, 5, 50, 100, 50),
        (2024, MEDIA, 70, 3, 23.33, 14, None),
        (2024, OTHER, 1180, 3, 393.33, 236, None),
        (2024, "total", 500, 3, 166.67, 100, -750),
    }


def test_extreme_categories_by_municipality(spark, tiny_dir):
    assert collect_rounded_rows(
        spend.extreme_categories_by_municipality(spark, tiny_dir)
    ) == {
        (1, OTHER, MEDIA, MEDIA, OTHER),
        (2, None, None, None, OTHER),
    }


def test_formatted_spend_report(spark, tiny_dir):
    total_row = (
        spend.spend_report_formatted(spark, tiny_dir)
        .where("category = 'total'")
        .first()
    )
    assert (
        "|".join(total_row[2:])
        == "R$ 200|R$ 1,250|2|2|R$ 100|R$ 625|100.00%|100.00%|R$ 1,050|525.00%"
    )


def test_table_shape_and_feature_profile(spark, tiny_dir):
    assert collect_rounded_rows(preparation.candidate_table_shape(spark, tiny_dir)) == {
        (2020, 5, 5, 25, 18),
        (2024, 3, 2, 25, 18),
    }
    assert collect_rounded_rows(
        preparation.feature_profile(spark, tiny_dir).where(
            "feature IN ('idhm', 'vagas')"
        )
    ) == {
        (2020, "idhm", 10, 5, 5, 1, 1, 0, 3),
        (2020, "vagas", 16, 5, 5, 0, 0, 2, 9),
        (2024, "idhm", 10, 3, 2, 3, 0, None, None),
        (2024, "vagas", 16, 3, 2, 0, 2, 0, 5),
    }


def test_statistics_by_state(spark, tiny_dir):
    # In state N, median imputation gives idhm values 3, 1, 2, so F = 1.5 (between groups) / 0.5 (within groups).
    assert collect_rounded_rows(
        statistics.anova_top_features_by_state(spark, tiny_dir)
    ) == {
        ("N", 1, "idhm", 3, 3),
        ("N", 2, "vagas", 3, 3),
    }
    assert collect_rounded_rows(
        statistics.top_correlation_pairs_by_state(spark, tiny_dir)
    ) == {
        ("N", 1, "idhm", "vagas", 1),
        ("S", 1, "idhm", "vagas", -1),
    }


def test_model_report_includes_unscored_models(spark, tiny_dir):
    assert collect_rounded_rows(score_log.model_report(spark, tiny_dir)) == {
        ("A", "Individual", 0, "0.5000", "0.6667", "1.0000", "0.8333 ± 0.1667"),
        ("unscored", "Ensemble", 1, None, None, None, None),
    }


@pytest.fixture(scope="module")
def deliveries_dir(spark, tmp_path_factory):
    header = "candidate_id,idhm,vagas,eleito"
    train = [header, "1,1,7,0", "2,9,7,1", "2,9,7,1", "3,NA,,0.0"]
    test = [header, "4,0,7,0", "5,9,7,1", "6,1,,1"]
    train_test_pairs = [
        ([*train, "x,bad id,7,1", "7,undecided,7,", "8,1,7,0"], test),
        ([*train, "8,1,many,0"], [*test[:2], "5,9,few,1"]),
        (train[:2], test),
        (train, [header]),
        ([header, "1,a,b,0", "2,1,2,1"], test),
        ([*train, "8,1,many,0"], ["candidate_id,idhm,eleito", "4,1,1"]),
        ([header, "1,1,,0", "2,9,NaN,1"], test),
        (train, [*test, '7,"0,5",7,1']),
    ]
    rows = [
        {
            "delivery_id": delivery_id,
            "election_year": year,
            "line_no": line_no,
            "line_text": line_text,
        }
        for delivery_id, pair in enumerate(train_test_pairs)
        for year, lines in zip((2020, 2024), pair)
        for line_no, line_text in enumerate(lines)
    ]
    other_election_row = {
        "delivery_id": 8,
        "election_year": 2016,
        "line_no": 0,
        "line_text": header,
    }
    return write_tables(
        tmp_path_factory.mktemp("deliveries"), feature_files=[*rows, other_election_row]
    )


def test_delivery_schema_check(spark, deliveries_dir):
    result_df = files.feature_files_schema_check(spark, deliveries_dir)
    assert collect_rounded_rows(
        result_df.where(
            "delivery_id IN (0, 5, 6, 7) AND verdict != 'skip' AND column_name != 'eleito'"
        )
    ) == {
        (0, "idhm", "text", "numeric", "drop"),
        (0, "vagas", "numeric", "numeric", "use"),
        (5, "idhm", "numeric", "numeric", "use"),
        (5, "vagas", "text", "absent", "error"),
        (6, "idhm", "numeric", "numeric", "use"),
        (6, "vagas", "empty", "numeric", "error"),
        (7, "idhm", "numeric", "text", "error"),
        (7, "vagas", "numeric", "numeric", "use"),
    }


def test_invalid_delivery_stops_only_its_own_study(
    spark, deliveries_dir, settings, output
):
    stopped_deliveries = [
        (2, 1, 3, 2),
        (3, 4, 0, 2),
        (4, 2, 3, 0),
        (5, 5, 1, 1),
        (6, 2, 3, 2),
        (7, 4, 4, 2),
        (8, 0, 0, 0),
    ]
    assert collect_rounded_rows(
        files.feature_files_study(spark, deliveries_dir, settings)
    ) == {
        (0, "ok", 5, 3, 2, 1, 0, 1, 1),
        (1, "ok", 5, 2, 1, 1, 0, 0, 1),
        *[
            (delivery_id, "stopped", *counts, None, None, None, None)
            for delivery_id, *counts in stopped_deliveries
        ],
    }
    studies = (
        pd.read_parquet(output / "delivery_studies")
        .set_index("delivery_id")
        .sort_index()
    )
    assert studies.reason[2:].tolist() == [
        "training lacks a class",
        "no test records",
        "no usable feature",
        "absent in test: vagas",
        "no training value: vagas",
        "not numeric in test: idhm",
        "training lacks a class",
    ]
    assert (studies.dropped[1], len(studies.absent[1].split(", "))) == ("vagas", 16)
    assert [0, 2020, 7, 4, 5] in pd.read_parquet(
        output / "delivery_files"
    ).to_numpy().tolist()
    scores = pd.read_parquet(output / "delivery_scores")
    assert sorted(zip(scores.delivery_id, scores.line_no)) == [
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 1),
        (1, 2),
    ]
