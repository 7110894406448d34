"""Jobs that fit a model on the earlier election and predict the later one.

Every candidate in the later election is scored. Their labels are passed through where known, but never used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from ballotlens.domain import (
    CONTEXT_FEATURES,
    FEATURES,
    KEY,
    LABEL,
    PERIOD,
    SPEND_FEATURES,
)
from ballotlens.ml import (
    Bagging,
    Classifier,
    GradientBoosting,
    KernelSvm,
    Logistic,
    ScoringModel,
    Stacking,
    Voting,
    load_model,
    save_models,
)
from ballotlens.ml.grouped import score_by_group
from ballotlens.ml.store import default_base_models, folder_name
from ballotlens.ml.validation import fit_ensembles
from ballotlens.operators.features import filter_by_election
from ballotlens.operators.joins import union_all
from ballotlens.operators.ledger import with_ledger_spend
from ballotlens.plans.inputs import (
    Candidates,
    build_random_forest,
    read_ledger,
    with_state_code,
)
from ballotlens.runtime import checkpoint, run_concurrently
from ballotlens.settings import DEFAULTS, Settings
from ballotlens.sources.tables import read_table

PREDICTION_COLUMNS = (KEY, LABEL, "p1", "prediction")


def _fit_and_score(classifier: Classifier, candidates: Candidates) -> DataFrame:
    return classifier.fit(candidates.train).transform(candidates.later)


def _base_models(settings: Settings) -> list[Classifier]:
    return list(default_base_models(settings.seed).values())


def _base_probabilities() -> list[Column]:
    return [col("member_p1")[0].alias("p_svm"), col("member_p1")[1].alias("p_boost")]


def svm_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify candidates by the margin of an RBF-kernel SVM with balanced class weights."""
    candidates = Candidates.read(spark, data_dir, settings).standardized()
    scored = _fit_and_score(
        KernelSvm(calibration_folds=0, seed=settings.seed), candidates
    )
    return scored.select(KEY, LABEL, "margin", "prediction")


def svm_probabilities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate SVM margins to probabilities with a sigmoid fitted on held-out margins (Platt scaling)."""
    candidates = Candidates.read(spark, data_dir, settings).standardized()
    model = KernelSvm(seed=settings.seed).fit(candidates.train)
    calibration_cols = lit(model.slope).alias("slope"), lit(model.intercept).alias(
        "intercept"
    )
    return model.transform(candidates.later).select(
        KEY, LABEL, "margin", *calibration_cols, "p1"
    )


def gradient_boosting_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict winners with 100 gradient-boosted trees."""
    candidates = Candidates.read(spark, data_dir, settings).filled()
    return _fit_and_score(GradientBoosting(), candidates).select(*PREDICTION_COLUMNS)


def random_forest_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict winners with a random forest of 100 trees."""
    candidates = Candidates.read(spark, data_dir, settings).filled()
    return _fit_and_score(build_random_forest(settings), candidates).select(
        *PREDICTION_COLUMNS
    )


def logistic_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict winners with a regularized logistic regression fitted to convergence."""
    candidates = Candidates.read(spark, data_dir, settings).standardized()
    return _fit_and_score(Logistic(), candidates).select(*PREDICTION_COLUMNS)


def voting_ensemble(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict winners by averaging the probabilities of an SVM and boosted trees (soft voting)."""
    candidates = Candidates.read(spark, data_dir, settings).standardized()
    scored = _fit_and_score(Voting(_base_models(settings)), candidates)
    return scored.select(KEY, LABEL, *_base_probabilities(), "p1", "prediction")


def bagging_ensemble(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict winners by averaging the probabilities of ten SVMs fitted on resampled rows and features."""
    candidates = Candidates.read(spark, data_dir, settings).standardized()
    scored = _fit_and_score(
        Bagging(KernelSvm(seed=settings.seed), seed=settings.seed), candidates
    )
    return scored.select(KEY, LABEL, "member_p1", "p1", "prediction")


def stacking_ensemble(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict winners by stacking an SVM and boosted trees with a logistic regression meta-model."""
    candidates = Candidates.read(spark, data_dir, settings).standardized()
    model = Stacking(_base_models(settings)).fit(candidates.train)
    meta_model = model.combiner.fitted
    fitted_params = zip(
        ("w_svm", "w_boost", "intercept"),
        (*meta_model.coefficients, meta_model.intercept),
    )
    param_cols = [lit(float(value)).alias(name) for name, value in fitted_params]
    return model.transform(candidates.later).select(
        KEY, LABEL, *_base_probabilities(), *param_cols, "p1", "prediction"
    )


def model_save_reload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save the three ensembles, then score with both the in-memory and the reloaded models."""
    candidates = Candidates.read(spark, data_dir, settings)
    preprocessor = candidates.fit_preparation()
    ensembles = fit_ensembles(
        _base_models(settings), preprocessor.transform(candidates.train), settings.seed
    )
    models = {
        name: ScoringModel(preprocessor, model) for name, model in ensembles.items()
    }
    models_dir = f"{settings.output(spark, 'model_save_reload')}/models"
    save_models(spark, models, models_dir)

    def score_fitted_and_reloaded(name: str) -> DataFrame:
        rows = candidates.later.withColumn("raw", struct(*candidates.features))
        fitted_scores = (
            models[name]
            .transform(rows)
            .select(KEY, "raw.*", col("p1").alias("p1_fitted"))
        )
        metadata_cols = {"model_name": lit(name), "saved_as": lit(folder_name(name))}
        reloaded_scores = (
            load_model(models_dir, name)
            .transform(fitted_scores)
            .withColumns(metadata_cols)
        )
        return reloaded_scores.select("model_name", KEY, "saved_as", "p1_fitted", "p1")

    return union_all(run_concurrently(spark, score_fitted_and_reloaded, models))


def ledger_outcome_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict winners with boosted trees, using spend from the ledger instead of self-reported campaign figures."""
    candidates = read_table(
        spark, data_dir, "candidates", [KEY, PERIOD, LABEL, *CONTEXT_FEATURES]
    )
    ledger, _ = read_ledger(spark, data_dir, settings, all_elections=True)
    rows = with_ledger_spend(
        filter_by_election(candidates, *settings.elections), ledger, SPEND_FEATURES
    )
    rows = checkpoint(
        rows.withColumns({name: col(name).cast("double") for name in SPEND_FEATURES})
    )
    scored = _fit_and_score(
        GradientBoosting(), Candidates(rows, FEATURES, settings).filled()
    )
    return scored.select(
        KEY, LABEL, col("total_spend").alias("ledger_spend"), "p1", "prediction"
    )


def state_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict winners with median imputation and boosted trees fitted separately for each state."""
    candidates = Candidates.read(spark, data_dir, settings)
    enriched = with_state_code(candidates.rows, data_dir).select(
        KEY, PERIOD, LABEL, "state_code", *candidates.features
    )
    candidates = candidates.with_rows(enriched)
    scored = score_by_group(
        GradientBoosting(),
        candidates.train,
        candidates.later,
        candidates.features,
        "state_code",
    )
    return scored.select(KEY, "state_code", "n_train", LABEL, "p1", "prediction")
