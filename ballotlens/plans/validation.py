"""Jobs that evaluate models on held-out data: cross-validation folds or later elections."""

from __future__ import annotations

from itertools import pairwise

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, lit, row_number

from ballotlens.domain import KEY, LABEL, PERIOD
from ballotlens.ml import (
    Classifier,
    GradientBoosting,
    KernelSvm,
    Logistic,
    Preparation,
    Sample,
    load_or_default,
    save_models,
    training_rows,
)
from ballotlens.ml.ensembles import VotingModel, fit_members
from ballotlens.ml.grouped import score_by_group
from ballotlens.ml.store import TunedModel, default_base_models
from ballotlens.ml.validation import (
    compare_classifiers,
    fit_folds,
    predict,
    predict_held_out,
    score_held_out,
)
from ballotlens.operators import metrics
from ballotlens.operators.features import is_labelled
from ballotlens.operators.joins import collect_small, broadcast_or_checkpoint
from ballotlens.operators.sampling import assign_ordered_folds, assign_shuffled_folds
from ballotlens.plans.inputs import Candidates
from ballotlens.runtime import checkpoint, run_concurrently
from ballotlens.settings import DEFAULTS, Settings
from ballotlens.sources.tables import inline_table

_HYPERPARAMETER_SCHEMA = "svm_c double, n_trees int, max_depth int"


def _get_hyperparameters(classifier: Classifier) -> list:
    return [getattr(classifier, param, None) for param in ("c", "n_trees", "max_depth")]


def _fit_base_models_by_fold(df: DataFrame, settings: Settings) -> dict[str, list]:
    classifiers = default_base_models(settings.seed)
    fitted = run_concurrently(
        df.sparkSession,
        lambda classifier: fit_folds(classifier, df),
        classifiers.values(),
    )
    return dict(zip(classifiers, fitted))


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the base models' out-of-fold predictions for every training row, using five unshuffled folds."""
    train = Candidates.read(spark, data_dir, settings).standardized().train
    cv_df = training_rows(assign_ordered_folds(train), keep=["fold"])
    return predict_held_out(_fit_base_models_by_fold(cv_df, settings), cv_df).drop(
        "prediction"
    )


def cross_validate_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-validate both base models and their soft-voting ensemble on the same five shuffled stratified folds."""
    train = Candidates.read(spark, data_dir, settings).standardized().train
    cv_df = training_rows(
        assign_shuffled_folds(train, seed=settings.seed), keep=["fold"]
    )
    models = _fit_base_models_by_fold(cv_df, settings)
    models["Voting"] = [VotingModel(members) for members in zip(*models.values())]
    fold_metrics = metrics.fold_scores(predict_held_out(models, cv_df), ["model_name"])
    return fold_metrics.select(
        "model_name", "fold", *metrics.CONFUSION_CELLS, "f1", "cv_mean", "cv_std"
    )


def cross_validate_leak_free(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-validate logistic regression, fitting imputation and scaling per fold to avoid data leakage."""
    candidates = Candidates.read(spark, data_dir, settings)
    cv_df = checkpoint(
        assign_ordered_folds(candidates.train.select(KEY, LABEL, *candidates.features))
    )
    fold_models = fit_folds(
        Pipeline(stages=[Preparation(candidates.features), Logistic()]), cv_df
    )
    revenue = col("total_receita").alias("scaled_receita")
    scored = checkpoint(
        score_held_out(fold_models, cv_df).select(
            KEY, LABEL, "fold", revenue, "p1", "prediction"
        )
    )
    fold_f1 = metrics.classification_metrics(scored, ["fold"]).select(
        "fold", col("f1").alias("fold_f1")
    )
    return scored.join(broadcast_or_checkpoint(fold_f1), "fold").select(
        KEY, LABEL, "fold", "scaled_receita", "p1", "fold_f1"
    )


def temporal_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest gradient-boosted trees on each election, training on the previous election.

    Confusion matrix counts and metrics are null when a class is missing from the training election.
    """
    candidates = Candidates.read(spark, data_dir, settings)
    labelled = candidates.rows.where(is_labelled()).select(
        KEY, PERIOD, LABEL, *candidates.features
    )
    counts = labelled.groupBy(PERIOD).agg(
        count("*").alias("n_rows"), F.sum(LABEL).alias("n_elected")
    )
    elections = sorted(collect_small(counts, "elections"))
    splits = inline_table(
        spark,
        [
            (test[PERIOD], train[PERIOD], train.n_rows, test.n_rows, test.n_elected)
            for train, test in pairwise(elections)
        ],
        "test_year int, train_year int, n_train bigint, n_test bigint, n_elected bigint",
    )
    years = broadcast(splits.select("train_year", "test_year"))
    train, test = (
        labelled.withColumnRenamed(PERIOD, year_col).join(years, year_col)
        for year_col in ("train_year", "test_year")
    )
    scored = score_by_group(
        GradientBoosting(), train, test, candidates.features, "test_year"
    )
    results = metrics.evaluate(scored.where(col("is_fitted")), ["test_year"])
    return splits.join(results, "test_year", "left").select(
        *splits.columns, *metrics.CONFUSION_CELLS, "accuracy", "f1", "roc_auc"
    )


def base_model_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit and evaluate the base models, using either their saved hyperparameters or the defaults for all.

    The result includes the hyperparameters and their source, so a study's initial configuration can be verified.
    """
    candidates = Candidates.read(spark, data_dir, settings).standardized()
    base = load_or_default(
        spark, settings.base_models_dir, default_base_models(settings.seed)
    )
    (models,) = fit_members(
        list(base.classifiers.values()), training_rows(candidates.train), [Sample()]
    )
    results = metrics.evaluate(
        predict(dict(zip(base.classifiers, models)), candidates.test), ["model_name"]
    )
    param_rows = [
        (name, base.origin, *_get_hyperparameters(classifier))
        for name, classifier in base.classifiers.items()
    ]
    params_df = inline_table(
        spark, param_rows, f"model_name string, origin string, {_HYPERPARAMETER_SCHEMA}"
    )
    n_test = coalesce("n_rows", lit(0)).alias("n_test")
    return params_df.join(results, "model_name", "left").select(
        *params_df.columns, n_test, "roc_auc"
    )


def base_model_tuning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune both base models with a cross-validated grid search and report overfitting per configuration.

    The best model of each type is refitted on the full training set and saved under ``base_models`` in the
    output folder. Pass that path to the ensemble study as ``base_models_dir``.
    """
    grid = [
        ("SVM", KernelSvm(float(c), calibration_folds=0, seed=settings.seed))
        for c in settings.svm_costs
    ]
    grid += [
        ("GradientBoosting", GradientBoosting(*params))
        for params in settings.boosting_shapes
    ]
    candidates = Candidates.read(spark, data_dir, settings)
    preprocessor = candidates.fit_preparation()
    train = training_rows(preprocessor.transform(candidates.train))

    cv_df = assign_shuffled_folds(
        candidates.train.select(KEY, LABEL, *candidates.features), seed=settings.seed
    )
    scores = compare_classifiers(
        [classifier for _, classifier in grid], checkpoint(cv_df), candidates.features
    )
    param_rows = [
        (config_id, name, *_get_hyperparameters(classifier))
        for config_id, (name, classifier) in enumerate(grid, 1)
    ]
    rank_window = Window.partitionBy("model_name").orderBy(desc("cv_mean"), "setting")
    params_df = inline_table(
        spark, param_rows, f"setting int, model_name string, {_HYPERPARAMETER_SCHEMA}"
    )
    results = checkpoint(
        params_df.join(scores, "setting").withColumn(
            "chosen", row_number().over(rank_window) == 1
        )
    )

    best_classifiers = dict(
        grid[row.setting - 1] for row in results.where("chosen").collect()
    )
    # Enable calibration: margins are enough to compare SVMs, but the ensembles need probabilities.
    best_classifiers["SVM"] = KernelSvm(best_classifiers["SVM"].c, seed=settings.seed)
    (fitted,) = fit_members(list(best_classifiers.values()), train, [Sample()])
    tuned = {
        name: TunedModel(preprocessor, model, best_classifiers[name])
        for name, model in zip(best_classifiers, fitted)
    }
    save_models(
        spark, tuned, f"{settings.output(spark, 'base_model_tuning')}/base_models"
    )
    return results
