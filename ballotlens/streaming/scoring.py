"""Streaming jobs for candidate scoring and model performance monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotlens.domain import FEATURES, KEY, LABEL, PERIOD
from ballotlens.ml.persistence import is_saved
from ballotlens.ml.preparation import PreparationModel
from ballotlens.operators.features import filter_by_election, is_labelled
from ballotlens.operators.forest import score_with_forest
from ballotlens.operators.metrics import (
    CONFUSION_CELLS,
    RATES,
    confusion_counts,
    with_rates,
)
from ballotlens.operators.scores import labelled_scores
from ballotlens.plans.inputs import Candidates
from ballotlens.runtime import get_shuffle_partitions
from ballotlens.settings import DEFAULTS, Settings
from ballotlens.sources.tables import read_table
from ballotlens.streaming.feeds import (
    write_stream_append,
    write_stream_snapshot,
    stream_table,
)


def _load_or_fit_medians(
    spark: SparkSession, data_dir: str, settings: Settings, path: str
) -> PreparationModel:
    """Load the training medians, or fit and save them on the first run, so imputation is stable across restarts."""
    if is_saved(spark, path):
        return PreparationModel.load(path)
    candidates = read_table(
        spark, data_dir, "candidates", [KEY, PERIOD, LABEL, *FEATURES]
    )
    preparation = Candidates(candidates, FEATURES, settings).fit_preparation(
        standardize=False
    )
    preparation.write().overwrite().save(path)
    return preparation


def stream_candidate_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score a stream of the later election's candidates using the saved forest and precomputed medians."""
    work_dir = f"{settings.output(spark, 'stream_candidate_scoring')}/candidate_scores"
    nodes = read_table(spark, data_dir, "forest_nodes")
    preparation = _load_or_fit_medians(
        spark, data_dir, settings, f"{work_dir}/preparation"
    )
    candidate_stream = stream_table(
        spark, data_dir, "candidates", [KEY, PERIOD, *FEATURES], work_dir
    )
    scored = score_with_forest(
        preparation.transform(filter_by_election(candidate_stream, settings.later)),
        nodes,
    )
    return write_stream_append(
        scored.select(KEY, "n_filled", "p1", "prediction"), work_dir
    )


def stream_model_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain confusion counts and rates per model and election, ignoring duplicate scores."""
    work_dir = f"{settings.output(spark, 'stream_model_metrics')}/model_metrics"
    candidates = read_table(spark, data_dir, "candidates", [KEY, PERIOD, LABEL])
    scores = stream_table(
        spark, data_dir, "model_scores", [KEY, "model_name", "p1"], work_dir
    )
    group_cols = ["model_name", PERIOD]
    # Cache the labels partitioned and sorted by the join key, so they are read and shuffled once, not per micro-batch.
    labels = (
        candidates.where(is_labelled())
        .repartition(get_shuffle_partitions(spark), KEY)
        .sortWithinPartitions(KEY)
    )
    try:
        counts = confusion_counts(labelled_scores(scores, labels.persist()), group_cols)
        return write_stream_snapshot(
            counts,
            work_dir,
            lambda batch: with_rates(batch).select(
                *group_cols, *CONFUSION_CELLS, *RATES
            ),
        )
    finally:
        labels.unpersist()
