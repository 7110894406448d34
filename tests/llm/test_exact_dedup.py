"""Tests for block-based exact deduplication against direct full-text comparison."""

import random

import pytest
from pyspark.sql.functions import lit

from ballotlens.llm import queries, queries_sql
from ballotlens.llm.exact_dedup import drop_duplicates, find_duplicates, assign_text_ids
from ballotlens.llm.frames import document_key, materialize, replicate_documents
from tests.comparing import assert_same_rows, physical_plan, collect_rows, run_sql
from tests.llm.corpus import make_documents, edge_case_rows


def test_exact_duplicates_matches_reference_sql(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    assert_same_rows(
        collect_rows(result), run_sql(queries_sql.EXACT_DUPLICATES, sample_dir)
    )


@pytest.mark.parametrize("block_bytes", [1, 3])
def test_text_ids_are_equal_iff_texts_are_equal(spark, block_bytes):
    rng = random.Random(2)
    # A small alphabet makes many texts prefixes or permutations of each other, and makes most blocks frequent.
    texts = ["".join(rng.choices("aaabé\0", k=rng.randint(0, 7))) for _ in range(1500)]
    id_rows = assign_text_ids(
        make_documents(spark, enumerate(texts)), block_bytes
    ).collect()
    pairs = {(texts[row.key.id], row.identity) for row in id_rows}
    assert len(id_rows) == len(texts)
    assert len(pairs) == len(set(texts)) == len({text_id for _, text_id in pairs})


def test_large_duplicate_group_excludes_near_identical_texts(spark):
    text = "x" * 2048
    rows = [(doc_id, text) for doc_id in range(1000)] + [
        (-1, text[:-1] + "y"),
        (-2, text + " "),
        (-3, text.upper()),
    ]
    result = find_duplicates(make_documents(spark, rows)).collect()
    assert {(row.keep_id, row.group_size) for row in result} == {
        (999, 1000),
        (-1, 1),
        (-2, 1),
        (-3, 1),
    }
    assert sorted(row.key.id for row in result if row.kept) == [-3, -2, -1, 999]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    rows = edge_case_rows()
    docs = make_documents(spark, [*rows, (5, rows[-1][1]), (None, " \t\n")])
    deduplicated = drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated), collect_rows(make_documents(spark, set(rows[1:])))
    )


def test_replicate_documents_shuffles_text_once(shuffling, sample_dir):
    docs = shuffling.read.parquet(f"{sample_dir}/documents.parquet")
    doc_keys = materialize(docs.select(document_key("doc_id", "text")))
    assert (
        physical_plan(
            replicate_documents(docs, doc_keys, lit(1), "doc_id", "text")
        ).count("Exchange")
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicates(make_documents(spark, [])).count() == 0
