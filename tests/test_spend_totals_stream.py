"""Tests for deduplication and aggregation in streaming category totals. All expense records are synthetic."""

from ballotlens.streaming import spend
from tests.tables import CATEGORIES, make_expense, write_tables


def test_deduplication_does_not_shuffle_string_columns(
    spark, awkward_dir, settings, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    shuffled_dtypes = []
    original_drop_duplicates = dataframe_cls.dropDuplicates

    def drop_duplicates_spy(df, subset):
        shuffled_dtypes.extend(dtype for _, dtype in df.dtypes)
        return original_drop_duplicates(df, subset)

    monkeypatch.setattr(dataframe_cls, "dropDuplicates", drop_duplicates_spy)
    spend.stream_spend_totals(spark, awkward_dir, settings)
    assert shuffled_dtypes and "string" not in shuffled_dtypes


def test_totals_handle_edge_case_expenses(spark, tmp_path, settings):
    rows = [
        make_expense(1, 30, " Apoio_Politico ", candidate_id=1),
        make_expense(2, 15, None, candidate_id=None),
        make_expense(3, -5, "unlisted", candidate_id=2),
        make_expense(4, 0, "", candidate_id=2),
        make_expense(5, None, candidate_id=3),
        make_expense(6, 0, "diversos", candidate_id=1),
        make_expense(1, 0, "midia_propaganda", 2020, candidate_id=None),
    ]
    data_dir = write_tables(
        tmp_path / "input", expenses=rows * 3, spend_categories=CATEGORIES
    )
    assert sorted(spend.stream_spend_totals(spark, data_dir, settings).collect()) == [
        (2020, "midia_propaganda", 1, 0, 0, None, None),
        (2024, "apoio_politico", 1, 30, 2, 15, 75),
        (2024, "diversos", 4, 10, 2, 5, 25),
    ]
