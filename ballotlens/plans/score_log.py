"""Jobs that evaluate and ensemble models from their logged scores, without refitting them.

Scores are deduplicated and invalid probabilities are dropped. Metrics are computed on labelled
candidates only; a probability above 0.5 predicts the positive class (elected).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ballotlens.domain import ENSEMBLE, INDIVIDUAL, KEY, LABEL, PERIOD
from ballotlens.errors import TrainingDataError
from ballotlens.functions.formatting import format_spread
from ballotlens.ml import Logistic
from ballotlens.operators import comparison, metrics
from ballotlens.operators.calibration import apply_sigmoids, fit_sigmoids
from ballotlens.operators.features import filter_by_election, is_labelled
from ballotlens.operators.joins import collect_small
from ballotlens.operators.sampling import build_quantile_bucketizer
from ballotlens.operators.scores import (
    labelled_scores,
    logged_margins,
    member_probabilities,
    soft_vote,
)
from ballotlens.runtime import checkpoint, get_shuffle_partitions
from ballotlens.settings import DEFAULTS, Settings
from ballotlens.sources.csv_files import write_report
from ballotlens.sources.result_document import (
    COMPARISON_FIELDS,
    read_results,
    write_results,
)
from ballotlens.sources.tables import inline_table, read_table

MODEL = "model_name"
MAX_MEMBERS = 200


def _read_scores(
    spark: SparkSession,
    data_dir: str,
    election: int | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Read labelled scores, optionally for one election. ``also`` lists extra candidate columns to include."""
    candidates = read_table(spark, data_dir, "candidates", [KEY, PERIOD, LABEL, *also])
    raw_scores = read_table(
        spark, data_dir, "model_scores", [KEY, MODEL, "cv_fold", "p1"]
    )
    return labelled_scores(
        raw_scores,
        candidates if election is None else filter_by_election(candidates, election),
    )


def _filter_held_out(scores: DataFrame, settings: Settings) -> DataFrame:
    return filter_by_election(scores, settings.earlier).where(
        col("cv_fold").isNotNull()
    )


def _build_score_bucketizer(spark: SparkSession, data_dir: str) -> Bucketizer:
    """Build a quantile bucketizer for ``p1``, scanning only that column of the score log."""
    return build_quantile_bucketizer(
        read_table(spark, data_dir, "model_scores", ["p1"]), "p1"
    )


def _find_large_municipalities(
    spark: SparkSession, data_dir: str, election: int
) -> list[int]:
    """Return skewed municipality IDs: those with over 1/N of an election's candidates, for N shuffle partitions.

    This threshold guarantees that fewer than N IDs are collected.
    """
    candidates = filter_by_election(
        read_table(spark, data_dir, "candidates", [PERIOD, "municipality_id"]), election
    )
    counts = candidates.dropna().groupBy("municipality_id").count()
    shares = counts.withColumn(
        "share", col("count") / F.sum("count").over(Window.partitionBy())
    )
    skewed_keys = shares.where(col("share") > 1 / get_shuffle_partitions(spark))
    return [
        row.municipality_id
        for row in collect_small(skewed_keys, "large municipalities")
    ]


def _read_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")


def _list_individual_models(spark: SparkSession, data_dir: str) -> list[str]:
    models = comparison.filter_by_kind(
        _read_model_registry(spark, data_dir), INDIVIDUAL
    ).select("model_ord", MODEL)
    return [
        name
        for _, name in sorted(collect_small(models, "individual models", MAX_MEMBERS))
    ]


def model_evaluation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's test metrics on the later election and cross-validation F1 on the earlier one."""
    scores = _read_scores(spark, data_dir)
    test_scores = filter_by_election(scores, settings.later)
    cv_scores = _filter_held_out(scores, settings)
    results = metrics.evaluate_models(
        test_scores, cv_scores, "cv_fold", _build_score_bucketizer(spark, data_dir)
    )
    return results.select(
        MODEL,
        "n_rows",
        *metrics.CONFUSION_CELLS,
        *metrics.RATES,
        "roc_auc",
        "cv_mean",
        "cv_std",
    )


def cross_validation_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model's F1 per logged fold, with the mean and standard deviation as numbers and display text."""
    cv_scores = _filter_held_out(_read_scores(spark, data_dir), settings)
    cv_text = format_spread(col("cv_mean"), col("cv_std")).alias("cv_text")
    fold_metrics = metrics.fold_scores(cv_scores, [MODEL], "cv_fold")
    return fold_metrics.select(
        MODEL, "cv_fold", "n_rows", "f1", "cv_mean", "cv_std", cv_text
    )


def roc_auc_by_election(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's exact ROC-AUC per election."""
    results = metrics.evaluate(
        _read_scores(spark, data_dir),
        [MODEL, PERIOD],
        ranges=_build_score_bucketizer(spark, data_dir),
    )
    return results.select(MODEL, PERIOD, "n_won", "n_lost", "n_thresholds", "roc_auc")


def approx_roc_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each model's ROC-AUC per election with guaranteed bounds, without sorting the scores."""
    return metrics.bounded_auc(_read_scores(spark, data_dir), [MODEL, PERIOD])


def model_metrics_by_municipality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's test metrics per municipality."""
    scores = _read_scores(spark, data_dir, settings.later, also=["municipality_id"])
    bucketizer, is_skewed = None, False
    if skewed_ids := _find_large_municipalities(spark, data_dir, settings.later):
        bucketizer = _build_score_bucketizer(spark, data_dir)
        is_skewed = col("municipality_id").isin(skewed_ids)
    results = metrics.evaluate(
        scores.where(col("municipality_id").isNotNull()),
        [MODEL, "municipality_id"],
        ranges=bucketizer,
        is_large=is_skewed,
    )
    return results.select(
        MODEL,
        "municipality_id",
        "n_rows",
        *metrics.CONFUSION_CELLS,
        *metrics.RATES,
        "roc_auc",
    )


def model_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the test metrics of all registered models, rounded to four decimal places."""
    results = metrics.evaluate(_read_scores(spark, data_dir, settings.later), [MODEL])
    return comparison.comparison_table(
        _read_model_registry(spark, data_dir).join(results, MODEL, "left")
    )


def model_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the registered models' test and cross-validation metrics, formatted for display."""
    scores = _read_scores(spark, data_dir)
    test_metrics = metrics.evaluate(filter_by_election(scores, settings.later), [MODEL])
    cv_metrics = metrics.validation_scores(
        _filter_held_out(scores, settings), "cv_fold"
    )
    results = (
        _read_model_registry(spark, data_dir)
        .join(test_metrics, MODEL, "left")
        .join(cv_metrics, MODEL, "left")
    )
    return comparison.format_results(results)


def ensemble_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean and best F1 per model kind, and the best ensemble's uplift over the best individual model."""
    results = metrics.classification_metrics(
        _read_scores(spark, data_dir, settings.later), [MODEL]
    )
    return comparison.uplift_by_kind(
        _read_model_registry(spark, data_dir).join(results, MODEL)
    )


def model_metric_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the registered ensembles' test metrics in long format, for plotting."""
    results = metrics.evaluate(_read_scores(spark, data_dir, settings.later), [MODEL])
    return comparison.metric_series(
        comparison.filter_by_kind(_read_model_registry(spark, data_dir), ENSEMBLE).join(
            results, MODEL
        )
    )


def model_results_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the registered models' results as JSON and CSV, then read the JSON back as a DataFrame."""
    test_metrics = metrics.evaluate(
        _read_scores(spark, data_dir, settings.later), [MODEL]
    )
    results = (
        _read_model_registry(spark, data_dir)
        .join(test_metrics, MODEL)
        .withColumn("confusion_matrix", metrics.confusion_matrix())
    )
    results = checkpoint(results)
    output_dir = settings.output(spark, "model_results_export")
    schema = write_results(
        results,
        ["confusion_matrix", *comparison.COMPARED_METRICS],
        f"{output_dir}/model_results",
    )
    write_report(
        results, f"{output_dir}/model_comparison", ["model_ord"], COMPARISON_FIELDS
    )
    return read_results(spark, f"{output_dir}/model_results", schema)


def soft_vote_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average the individual models' probabilities for each candidate that all of them scored."""
    return soft_vote(
        read_table(spark, data_dir, "model_scores"),
        _list_individual_models(spark, data_dir),
    )


def margin_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a sigmoid calibrator on each model's held-out margins and apply it to the later election's margins."""
    candidates = read_table(spark, data_dir, "candidates", [KEY, PERIOD, LABEL])
    margins = logged_margins(read_table(spark, data_dir, "model_scores"), candidates)
    train = filter_by_election(margins, settings.earlier).where(is_labelled())
    sigmoids = fit_sigmoids(checkpoint(train.select(MODEL, "margin", LABEL)), MODEL)
    return apply_sigmoids(
        filter_by_election(margins, settings.later), MODEL, sigmoids
    ).select(MODEL, KEY, "margin", "p1")


def stacking_meta_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a stacking meta-model on the individual models' out-of-fold scores and score the later election.

    Only candidates scored by every base model are used. The result is empty if their training rows
    do not include both classes.
    """
    candidates = filter_by_election(
        read_table(spark, data_dir, "candidates", [KEY, PERIOD, LABEL]),
        *settings.elections,
    )
    base_scores = member_probabilities(
        read_table(spark, data_dir, "model_scores"),
        _list_individual_models(spark, data_dir),
    )
    meta_features = checkpoint(
        base_scores.withColumnRenamed("member_p1", "features").join(candidates, KEY)
    )
    train = filter_by_election(meta_features, settings.earlier).where(is_labelled())
    try:
        meta_model = Logistic().fit(train)
    except TrainingDataError:
        return inline_table(
            spark, [], f"{KEY} bigint, n_train bigint, p1 double, prediction int"
        )
    predictions = meta_model.transform(
        filter_by_election(meta_features, settings.later)
    )
    return predictions.select(
        KEY, lit(train.count()).cast("bigint").alias("n_train"), "p1", "prediction"
    )
