"""Impute missing values and standardize features using statistics from the training data only.

Spark's ``Imputer`` uses an approximate lower median and its ``StandardScaler`` the sample standard
deviation. These stages use the exact median and the population standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_pop, when

from ballotlens.errors import TrainingDataError
from ballotlens.functions.sql_text import finite_sql, quoted
from ballotlens.ml.persistence import Stage
from ballotlens.operators.features import feature_array, unpivot_features
from ballotlens.operators.joins import collect_small
from ballotlens.operators.medians import approx_medians, exact_medians


@dataclass(eq=False)
class MedianImputerModel(Model, Stage):
    """Replaces null, NaN and infinite values with the median, and counts them per row in ``n_filled``."""

    features: Sequence[str]
    medians: Sequence[float]
    n_values: Sequence[int]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed = {
            name: expr(finite_sql(name, f"{median}D"))
            for name, median in zip(self.features, self.medians)
        }
        n_filled_sql = " + ".join(
            f"int({finite_sql(name)} is null)" for name in self.features
        )
        return dataset.withColumns({**imputed, "n_filled": expr(n_filled_sql)})


@dataclass(eq=False)
class MedianImputer(Estimator, Stage):
    """Computes each feature's median. With ``exact=False``, approximates it from a sketch in a single scan."""

    features: Sequence[str]
    exact: bool = True

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        medians_df = (exact_medians if self.exact else approx_medians)(
            dataset, self.features
        )
        stats = {
            row.feature: row
            for row in collect_small(medians_df, "medians", len(self.features))
            if row.n_values
        }
        empty_features = [name for name in self.features if name not in stats]
        if empty_features:
            raise TrainingDataError(
                f"No finite training value for: {', '.join(empty_features)}"
            )
        ordered = [stats[name] for name in self.features]
        return MedianImputerModel(
            self.features,
            [row.median for row in ordered],
            [row.n_values for row in ordered],
        )


def feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``mean`` and population standard ``deviation`` per ``feature_idx``; both are exact for constants."""
    is_constant = F.min("value") == F.max("value")
    return (
        unpivot_features(df, features)
        .groupBy("feature_idx")
        .agg(
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
            when(is_constant, 0.0).otherwise(stddev_pop("value")).alias("deviation"),
        )
    )


@dataclass(eq=False)
class StandardizerModel(Model, Stage):
    """Centres and scales each feature; a feature that was constant in training is divided by 1."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = {
            name: expr(f"({quoted(name)} - {mean}D) / {stddev or 1.0}D")
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        }
        return dataset.withColumns(scaled)


@dataclass(eq=False)
class Standardizer(Estimator, Stage):
    """Computes each feature's mean and population standard deviation. Features must have no missing values."""

    features: Sequence[str]

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        moments = sorted(
            collect_small(
                feature_moments(dataset, self.features), "features", len(self.features)
            )
        )
        if not moments:
            raise TrainingDataError("There are no training rows to standardize by.")
        overflowing = [
            name
            for name, row in zip(self.features, moments)
            if not math.isfinite(row.deviation)
        ]
        if overflowing:
            raise TrainingDataError(
                f"Values too large to standardize in: {', '.join(overflowing)}"
            )
        return StandardizerModel(
            self.features,
            [row.mean for row in moments],
            [row.deviation for row in moments],
        )


@dataclass(eq=False)
class PreparationModel(Model, Stage):
    """Preprocesses the feature columns in place and assembles them into the ``features`` array that models read."""

    imputer: MedianImputerModel
    standardizer: StandardizerModel | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self.imputer.transform(dataset)
        if self.standardizer:
            df = self.standardizer.transform(df)
        return df.withColumn("features", feature_array(self.imputer.features))


@dataclass(eq=False)
class Preparation(Estimator, Stage):
    """Fits median imputation, followed by optional standardization of the imputed values."""

    features: Sequence[str]
    standardize: bool = True

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        imputer = MedianImputer(self.features).fit(dataset)
        standardizer = (
            Standardizer(self.features).fit(imputer.transform(dataset))
            if self.standardize
            else None
        )
        return PreparationModel(imputer, standardizer)
