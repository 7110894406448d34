"""Jobs return the same rows when shuffle output is lost and recomputed."""

import pytest

from ballotlens.plans import ledger, preparation, score_log, spend
from tests.comparing import assert_same_rows
from tests.failures import run_with_and_without_shuffle_loss

SHUFFLING_JOBS = [
    spend.spend_report,
    ledger.ledger_amendment_merge,
    preparation.stratified_folds,
    score_log.roc_auc_by_election,
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_with_and_without_shuffle_loss(spark, SHUFFLING_JOBS, sample_dir)


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(results, job):
    assert_same_rows(*results[job])
