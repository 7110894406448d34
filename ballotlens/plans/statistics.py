"""Model-free feature selection jobs: correlation for redundancy and ANOVA for class separation.

Statistics are computed on the training set, with missing values imputed using the training medians.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballotlens.domain import KEY, LABEL
from ballotlens.operators.features import project_selected, temporal_split
from ballotlens.operators.medians import impute_by_group, group_medians
from ballotlens.operators.ranking import N_SELECTED, ordinal_rank, select_top_features
from ballotlens.operators.statistics import (
    N_TOP_PAIRS,
    anova_f,
    corr_matrix,
    high_corr_pairs,
    ranked_anova,
    top_corr_pairs,
)
from ballotlens.plans.inputs import Candidates, with_state_code
from ballotlens.settings import DEFAULTS, Settings

STATE_KEYS = ["state_code"]


def correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of features."""
    candidates = Candidates.read(spark, data_dir, settings).filled()
    return corr_matrix(candidates.train, candidates.features).select(
        "feature1", "feature2", "correlation"
    )


def high_correlation_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return feature pairs with an absolute correlation above 0.8, flagging the top five."""
    candidates = Candidates.read(spark, data_dir, settings).filled()
    pairs = high_corr_pairs(corr_matrix(candidates.train, candidates.features))
    in_top = (col("strength_rank") <= N_TOP_PAIRS).alias("in_top5")
    return pairs.select("feature1", "feature2", "correlation", "strength_rank", in_top)


def anova_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each feature's ANOVA F-score, p-value and rank against the election outcome."""
    candidates = Candidates.read(spark, data_dir, settings).filled()
    return ranked_anova(candidates.train, candidates.features).select(
        "feature", "f_score", "p_value", "anova_rank"
    )


def selected_feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project the training and test sets onto the top ten features by F-score, preserving feature order."""
    candidates = Candidates.read(spark, data_dir, settings).filled()
    selected = select_top_features(
        ranked_anova(candidates.train, candidates.features), "anova_rank"
    )
    projected = project_selected(
        temporal_split(candidates.rows, *settings.elections),
        candidates.features,
        selected,
    )
    return projected.select(KEY, "split", LABEL, "feature_names", "feature_values")


def _impute_training_by_state(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, Sequence[str]]:
    candidates = Candidates.read(spark, data_dir, settings)
    train = with_state_code(candidates.train, data_dir)
    features = candidates.features
    return (
        impute_by_group(
            train, group_medians(train, features, STATE_KEYS), features, STATE_KEYS
        ),
        features,
    )


def top_correlation_pairs_by_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top five highly correlated feature pairs per state, after per-state median imputation."""
    train, features = _impute_training_by_state(spark, data_dir, settings)
    pairs = top_corr_pairs(
        high_corr_pairs(corr_matrix(train, features, STATE_KEYS), by=STATE_KEYS)
    )
    return pairs.select(
        *STATE_KEYS, "strength_rank", "feature1", "feature2", "correlation"
    )


def anova_top_features_by_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten features by F-score per state, after per-state median imputation."""
    train, features = _impute_training_by_state(spark, data_dir, settings)
    return (
        anova_f(train, features, by=STATE_KEYS)
        .where(col("f_score").isNotNull())
        .select(
            *STATE_KEYS,
            ordinal_rank("f_score", STATE_KEYS, decimals=6).alias("anova_rank"),
            "feature",
            "f_score",
            "n_rows",
        )
        .where(col("anova_rank") <= N_SELECTED)
    )
