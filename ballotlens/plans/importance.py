"""Feature importance and selection jobs, using random forests fitted on the earlier election."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballotlens.ml import training_rows
from ballotlens.ml.importance import (
    ELIMINATION_TREES,
    eliminate_features,
    evaluate_selections,
    forest_importances,
    forest_shap_importances,
)
from ballotlens.operators.metrics import CONFUSION_CELLS
from ballotlens.operators.ranking import N_SELECTED, ordinal_rank, select_top_features
from ballotlens.operators.statistics import ranked_anova
from ballotlens.plans.inputs import Candidates, build_random_forest
from ballotlens.settings import DEFAULTS, Settings


def forest_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the features by their impurity importance in a forest of 100 trees."""
    candidates = Candidates.read(spark, data_dir, settings).filled()
    forest = build_random_forest(settings).fit(candidates.train)
    importances = forest_importances(spark, forest, candidates.features)
    return importances.select(
        "feature", "importance", ordinal_rank("importance").alias("importance_rank")
    )


def shap_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the features by a fitted forest's mean absolute SHAP value over the first 100 training rows."""
    candidates = Candidates.read(spark, data_dir, settings).filled()
    forest = build_random_forest(settings).fit(candidates.train)
    importances = forest_shap_importances(forest, candidates.train, candidates.features)
    rank = ordinal_rank("importance").alias("importance_rank")
    return importances.select(
        "feature",
        "n_explained",
        "importance",
        "mean_shap",
        "base_value",
        "mean_p1",
        rank,
    )


def recursive_feature_elimination(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select ten features by repeatedly refitting a forest and dropping the least important feature."""
    candidates = Candidates.read(spark, data_dir, settings).filled()
    forest = build_random_forest(settings, ELIMINATION_TREES)
    return eliminate_features(
        training_rows(candidates.train), candidates.features, forest
    ).drop("feature_idx")


def selected_features_refit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare a forest fitted on the top ten features by ANOVA F score with one fitted on all features."""
    candidates = Candidates.read(spark, data_dir, settings).filled()
    train = training_rows(candidates.train)
    features = candidates.features
    ranked_features = select_top_features(
        ranked_anova(candidates.train, features), "anova_rank", len(features)
    )
    feature_sets = {"all": ranked_features, "selected": ranked_features[:N_SELECTED]}
    results = evaluate_selections(
        build_random_forest(settings), train, candidates.test, features, feature_sets
    )
    count_cols = col("n_rows").alias("n_test"), col("n_won").alias("n_elected")
    return results.select(
        "feature_set",
        "n_features",
        "features",
        *count_cols,
        *CONFUSION_CELLS,
        "accuracy",
        "f1",
    )
