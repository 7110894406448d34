"""Test the classifier chain on held-out documents. The abusive terms here are synthetic nonsense words."""

import random

import numpy as np
import pytest

from ballotlens.llm import queries
from ballotlens.llm.classifier_chain import FeatureMatrix, fit_chain, predict_chain
from ballotlens.llm.toxicity import (
    CATEGORY_CUES,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from ballotlens.sources.tables import inline_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents, edge_case_rows, random_text

LABEL_SCHEMA = "doc_id long, threat int, slur int, toxic int"


def to_sparse_inputs(matrix):
    rows, columns = matrix.nonzero()
    return FeatureMatrix(
        rows,
        columns,
        matrix[rows, columns].astype(float),
        matrix.shape[1],
        np.ones((len(matrix), 1)),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(600):
        threat = rng.random() < 0.1
        slur = rng.random() < 0.1
        toxic_suffix = (
            f" zvexq{random_text(rng, 1)}" * 2 * threat + " “WÜJJ” " * 2 * slur
        )
        rows.append((doc_id, random_text(rng, rng.randint(5, 200)) + toxic_suffix))
        labels.append((doc_id, int(threat), int(slur) or None, int(threat or slur)))
    labels += [*labels[:50], (None, 1, 1, 1), (0, 1, 1, None), (10_000, 1, 1, 1)]
    return fit_toxicity(
        make_documents(spark, rows),
        inline_table(spark, labels, LABEL_SCHEMA),
        ["threat", "slur", "toxic"],
    )


def test_chain_learns_xor_where_single_linear_model_fails():
    values = np.random.default_rng(1).integers(0, 2, (400, 2))
    and_labels = values.all(axis=1)
    xor_labels = values.sum(axis=1) == 1
    folds = np.arange(400) % 4
    scales = np.ones((5, 2))
    chain, _ = fit_chain(
        to_sparse_inputs(values),
        np.column_stack([and_labels, xor_labels]),
        folds,
        scales,
    )
    baseline, _ = fit_chain(
        to_sparse_inputs(values), xor_labels[:, None], folds, scales
    )
    assert (
        (predict_chain(chain, to_sparse_inputs(values))[:, 1] > 0.5) == xor_labels
    ).all()
    assert (
        (predict_chain(baseline, to_sparse_inputs(values))[:, 0] > 0.5) == xor_labels
    ).mean() < 0.8


def test_memorized_labels_do_not_leak_to_downstream_classifiers():
    labels = np.random.default_rng(2).integers(0, 2, (200, 1))
    chain, out_of_fold = fit_chain(
        to_sparse_inputs(np.eye(200)),
        np.tile(labels, 2),
        np.arange(200) % 5,
        np.ones((6, 200)),
    )
    assert (
        (predict_chain(chain[:1], to_sparse_inputs(np.eye(200))) > 0.5) == labels
    ).all()
    assert abs(out_of_fold[:, 0] - 0.5).max() < 0.2


def test_distinguishes_categories_even_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    texts = [
        random_text(rng, 50) + suffix
        for suffix in ("", " zvexqnew Zvexqother", " wüjj, wüjj!")
    ]
    texts.append(random_text(rng, 5000) + " wüjj" * 30)
    scored = sorted(
        score_toxicity(make_documents(spark, enumerate(texts)), model).collect()
    )
    predictions = [(row.p_threat > 0.5, row.p_slur > 0.5, row.toxic) for row in scored]
    assert predictions == [
        (False, False, False),
        (True, False, True),
        (False, True, True),
        (False, True, True),
    ]
    assert model.held_out_f1 > 0.98


def test_drop_toxic_preserves_edge_case_rows_and_input_columns(spark, model):
    non_toxic_df = drop_toxic(
        make_documents(spark, [*edge_case_rows(), (None, "wüjj wüjj")]), model
    )
    assert_same_rows(
        collect_rows(non_toxic_df),
        collect_rows(make_documents(spark, edge_case_rows())),
    )
    assert drop_toxic(make_documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(1, 0, 0, 0), (4, 0, 0, 0)]], ids=["no labels", "no toxic label"]
)
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    documents = make_documents(spark, edge_case_rows())
    model = fit_toxicity(
        documents, inline_table(spark, labels, LABEL_SCHEMA), cues=CATEGORY_CUES
    )
    assert [row.toxic for row in score_toxicity(documents, model).collect()] == [
        False
    ] * len(edge_case_rows())


def test_held_out_accuracy_on_large_sample(spark, large_sample_dir):
    documents, labels = (
        spark.read.parquet(f"{large_sample_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    model = fit_toxicity(documents, labels.where("doc_id % 4 > 0"), cues=CATEGORY_CUES)
    ground_truth = labels.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    predictions = (
        score_toxicity(documents, model).join(ground_truth, "doc_id").toPandas()
    )
    assert predictions.toxic[predictions.truth].mean() > 0.9
    assert predictions.toxic[~predictions.truth].mean() < 0.005


def test_job_scores_every_document(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir)
    assert scored.columns == ["doc_id", "p_insult", "p_degradation", "p_toxic", "toxic"]
    assert (
        scored.count() == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
