"""Test that jobs return the same rows when shuffle output is lost and recomputed."""

import pytest

from ballotlens.llm import queries
from tests.comparing import assert_same_rows
from tests.failures import run_with_and_without_shuffle_loss

SHUFFLING_JOBS = [
    queries.exact_duplicates,
    queries.source_mix,
    queries.document_shards,
    queries.packed_pieces,
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.page_texts,
    queries.chat_transcripts,
    queries.toxicity_scores,
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_with_and_without_shuffle_loss(spark, SHUFFLING_JOBS, sample_dir)


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_after_shuffle_loss(results, job):
    assert_same_rows(*results[job], tolerance=1e-6)
