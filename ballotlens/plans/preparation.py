"""Jobs that profile the candidate table and preprocess it for model training.

The training set is the earlier election's labelled candidates. Imputation, scaling and feature
selection are fitted on the training set only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer

from ballotlens.domain import KEY, LABEL, PERIOD
from ballotlens.ml import Bagging, save_models
from ballotlens.ml.preparation import feature_moments
from ballotlens.operators import sampling
from ballotlens.operators.features import (
    is_labelled,
    profile_features,
    table_shape,
    temporal_split,
)
from ballotlens.operators.medians import approx_medians
from ballotlens.plans.inputs import Candidates
from ballotlens.settings import DEFAULTS, Settings
from ballotlens.sources.tables import inline_table


def candidate_table_shape(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the candidate table's rows, labelled rows, columns and usable features per election."""
    return table_shape(Candidates.read(spark, data_dir, settings).rows)


def feature_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each feature per election: row counts, missing values, zeros and value range."""
    candidates = Candidates.read(spark, data_dir, settings)
    return profile_features(candidates.rows, candidates.features).select(
        PERIOD,
        "feature",
        "feature_idx",
        "n_rows",
        "n_labelled",
        "n_gaps",
        "n_zero",
        "min_value",
        "max_value",
    )


def approx_feature_medians(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate feature medians over each election's labelled candidates in a single scan."""
    candidates = Candidates.read(spark, data_dir, settings)
    medians = approx_medians(
        candidates.rows.where(is_labelled()), candidates.features, by=[PERIOD]
    )
    return medians.select(
        PERIOD, "feature", "n_values", col("median").alias("approx_median")
    )


def median_impute(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing feature values for all candidates with the exact training medians, without scaling."""
    candidates = Candidates.read(spark, data_dir, settings).filled()
    return candidates.rows.select(KEY, PERIOD, *candidates.features, "n_filled")


def prepare_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute and standardize the training and test sets, and save the fitted preprocessor for later scoring."""
    candidates = Candidates.read(spark, data_dir, settings)
    preprocessor = candidates.fit_preparation()
    save_models(
        spark, {"preparation": preprocessor}, settings.output(spark, "prepare_features")
    )
    preprocessed = preprocessor.transform(
        temporal_split(candidates.rows, *settings.elections)
    )
    return preprocessed.select(KEY, "split", LABEL, *candidates.features)


def preparation_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each feature's fitted median, mean and standard deviation, and its drift in the test set."""
    candidates = Candidates.read(spark, data_dir, settings)
    preprocessor = candidates.fit_preparation()
    imputer = preprocessor.imputer
    standardizer = preprocessor.standardizer
    statistics = zip(
        imputer.features,
        imputer.n_values,
        imputer.medians,
        standardizer.means,
        standardizer.deviations,
    )
    train_stats = inline_table(
        spark,
        [(index, *values) for index, values in enumerate(statistics)],
        "feature_idx int, feature string, n_values bigint, train_median double, train_mean double, train_std double",
    )
    test_stats = feature_moments(
        preprocessor.transform(candidates.test), candidates.features
    )
    test_stats = test_stats.withColumnsRenamed(
        {"mean": "test_scaled_mean", "deviation": "test_scaled_std"}
    )
    return train_stats.join(test_stats, "feature_idx", "left").drop("feature_idx")


def _read_training_labels(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return Candidates.read(spark, data_dir, settings).train.select(KEY, LABEL)


def balanced_class_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Weight the training rows so that the elected and defeated classes have equal total weight."""
    return sampling.with_balanced_weights(
        _read_training_labels(spark, data_dir, settings)
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign the training rows to five shuffled folds, stratified by label."""
    return sampling.assign_shuffled_folds(
        _read_training_labels(spark, data_dir, settings), seed=settings.seed
    )


def ordered_stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign the training rows to five stratified folds for stacking, contiguous by ID within each class."""
    return sampling.assign_ordered_folds(
        _read_training_labels(spark, data_dir, settings)
    )


def bootstrap_samples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sampled rows, their draw counts and the feature subset for each bagging ensemble member."""
    candidates = Candidates.read(spark, data_dir, settings)
    subsets = sampling.sample_feature_subsets(
        len(candidates.features),
        Bagging.n_members,
        Bagging.feature_share,
        settings.seed,
    )
    member_features = lit(
        [",".join(candidates.features[index] for index in subset) for subset in subsets]
    )
    return (
        sampling.with_bootstrap_draws(
            candidates.train, Bagging.n_members, Bagging.row_share, settings.seed
        )
        .select(KEY, posexplode_outer("draws").alias("member", "draws"))
        .where(col("draws") > 0)
        .select(
            "member", KEY, "draws", member_features[col("member")].alias("features")
        )
    )
