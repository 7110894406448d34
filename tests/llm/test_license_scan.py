"""Test licence matching against the reference SQL and on synthetic texts."""

import pytest

from ballotlens.llm import queries, queries_sql
from ballotlens.llm.license_notices import NOTICES, Notice
from ballotlens.llm.license_scan import scan_licenses
from tests.comparing import assert_same_rows, physical_plan, collect_rows, run_sql
from tests.llm.corpus import make_documents, edge_case_rows

SAMPLE_NOTICE = Notice(
    "grant", "{Zebra Licence} lets anyone copy this work {without fee}"
)


def matches(spark, texts, **options):
    scanned = scan_licenses(make_documents(spark, enumerate(texts)), **options)
    return [list(map(tuple, row.matches)) for row in sorted(scanned.collect())]


def test_license_report_matches_sql_without_shuffle(spark, sample_dir):
    report = queries.build_license_report(spark, sample_dir)
    assert "Exchange" not in physical_plan(report)
    assert_same_rows(
        collect_rows(report.drop("labels", "score")),
        run_sql(queries_sql.LICENSE_FAMILY_POSITIONS, sample_dir),
    )
    for row in report.collect():
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert (0 < row.score <= 1) if row.labels else row.score == 0
    assert report.where("labels = 'cc-by,cc-by-nc-4.0'").count() > 0


def test_every_notice_matches_its_reference_text(spark):
    for notice, notice_matches in zip(
        NOTICES, matches(spark, [notice.wording for notice in NOTICES]), strict=True
    ):
        assert (notice.label, 0, 1.0) in [
            (label, start, score) for label, start, _, score in notice_matches
        ]


def test_family_names_require_consecutive_whole_words_in_one_document(spark):
    texts = [
        "CC-BY cc_by, cc cc by",
        "permit license, mit licensed, mit the license, éMIT license mit",
        "license",
    ]
    assert matches(spark, texts) == [
        [("cc-by", start, 2, 1.0) for start in (0, 2, 5)],
        [],
        [],
    ]


def test_key_phrases_are_required_near_expected_offsets(spark):
    verbatim, reworded, too_far, split_phrase, reversed_order = matches(
        spark,
        [
            "The Zebra Licence lets anyone copy this work without fee.",
            "Zebra Licence lets you and me copy it without fee",
            "Zebra Licence lets anyone copy this work in one of many ways without fee",
            "Zebra Licence lets anyone copy this work without any fee",
            "without fee lets anyone copy this work Zebra Licence",
        ],
        notices=[SAMPLE_NOTICE],
    )
    assert verbatim == [("grant", 1, 9, 1.0)]
    assert 0 < reworded[0][3] < 1
    assert too_far == split_phrase == reversed_order == []


def test_scans_edge_case_rows_and_notice_at_end_of_long_text(spark):
    *short_rows, (doc_id, long_text, _) = edge_case_rows()
    scanned = scan_licenses(
        make_documents(spark, [*short_rows, (doc_id, f"{long_text} MIT License")])
    ).collect()
    assert [(row.doc_id, row.n_words) for row in scanned] == list(
        zip([1, 2, 3, 4, 4, 4, None, doc_id], [0, 0, 0, 7, 7, 6, 5, 60_002])
    )
    assert [tuple(match) for row in scanned for match in row.matches] == [
        ("mit", 60_000, 2, 1.0)
    ]


def test_accepts_empty_input_and_rejects_notice_without_key_phrase(spark):
    assert matches(spark, []) == []
    with pytest.raises(ValueError, match="no key phrase"):
        matches(spark, [], notices=[Notice("vague", "some words")])
