"""Test CSV and JSON interoperability with external tools."""

import csv
import json

import pytest
from ballotlens.plans.files import candidates_csv_export
from ballotlens.plans.score_log import model_results_export
from tests.tables import BALLOT_NAMES, get_single_data_file, read_report


def test_candidates_export_as_standard_csv(spark, awkward_dir, settings, output):
    candidates_csv_export(spark, awkward_dir, settings)
    with get_single_data_file(output / "candidates_csv" / "election_year=2020").open(
        encoding="utf-8", newline=""
    ) as file:
        rows = list(csv.DictReader(file, strict=True))
    assert {row["ballot_name"] for row in rows} <= set(BALLOT_NAMES)
    assert "election_year" not in rows[0]
    assert not any("NaN" in row.values() for row in rows)


def test_results_export_as_single_json_document_with_unescaped_unicode(
    spark, awkward_dir, settings, output
):
    model_results_export(spark, awkward_dir, settings)
    text = get_single_data_file(output / "model_results", "json").read_text(
        encoding="utf-8"
    )
    document = json.loads(text)
    expected_order = ["Margem", "Árvore Só", "Empate", "Comitê, A"]
    assert "Árvore Só" in text
    assert (
        list(document["results"])
        == [record["model_name"] for record in document["comparison"]]
        == expected_order
    )
    assert document["results"]["Empate"]["roc_auc"] == 0.5
    assert [
        row["model_name"] for row in read_report(output / "model_comparison")
    ] == expected_order
