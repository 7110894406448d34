"""Base classes and shared helpers for classifiers.

Classifiers train on rows with a key, a 0/1 label and a ``features`` array with no missing values.
Cross-validation, bagging and stacking fit many models on overlapping subsets of the same data, so the core
operation is ``fit_each``, which takes all subsets at once and lets the classifier share work between them.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, size, when

from ballotlens.domain import KEY, LABEL
from ballotlens.errors import TrainingDataError
from ballotlens.functions.numeric import predicted_class
from ballotlens.ml.persistence import Stage
from ballotlens.runtime import checkpoint, run_concurrently

# Training runs hundreds of short jobs, so use n partitions only when each gets at least n times this many rows.
PARTITION_STEP_ROWS = 500
MAX_PARTITION_ROWS = 1_000_000


@dataclass(frozen=True, eq=False)
class Sample:
    """A weighted subset of the training data, used to fit one model.

    ``weight`` is each row's frequency weight; 0 excludes the row. ``features`` lists the feature indices
    the model may use; None means all.
    """

    weight: Column = field(default_factory=lambda: lit(1))
    features: Sequence[int] | None = None

    @property
    def includes_row(self) -> Column:
        """Whether a row is in the sample."""
        return self.weight > 0

    def where(self, condition: Column) -> Sample:
        """Return a copy of the sample filtered to rows that match the condition."""
        return replace(self, weight=when(condition, self.weight).otherwise(0))

    def without_each_fold(self, fold_col: str, n_folds: int) -> list[Sample]:
        """Return one training sample per fold, with that fold held out."""
        return [self.where(col(fold_col) != fold) for fold in range(n_folds)]


class ClassifierModel(Model, Stage):
    """A fitted classifier; ``transform`` adds the probability of election ``p1`` and a ``prediction``."""


class ArrayModel(ClassifierModel):
    """A model that scores with NumPy, so an ensemble needs only one JVM-to-Python round trip per batch."""

    @abstractmethod
    def probability_function(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function from feature rows to ``p1`` that can be serialized to tasks without the model object."""


class Classifier(Estimator, Stage):
    """Base estimator that holds the hyperparameters of an unfitted classifier."""

    @abstractmethod
    def fit_each(
        self, df: DataFrame, samples: Sequence[Sample]
    ) -> list[ClassifierModel]:
        """Fit one model per sample. ``df`` is scanned many times and should come from ``training_rows``."""

    def fit_apart(self, dfs: Sequence[DataFrame]) -> list[ClassifierModel]:
        """Fit one model per DataFrame. Each should come from ``training_rows``."""
        return run_concurrently(
            dfs[0].sparkSession, lambda df: self.fit_each(df, [Sample()])[0], dfs
        )

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        (model,) = self.fit_each(training_rows(dataset), [Sample()])
        return model


def with_probability(df: DataFrame, p1: Column) -> DataFrame:
    """Add the ``p1`` column and the ``prediction`` derived from it."""
    return df.withColumn("p1", p1).withColumn("prediction", predicted_class(col("p1")))


def require_both_classes(n_negative: float | None, n_positive: float | None) -> None:
    """Raise ``TrainingDataError`` if either class has no training examples."""
    missing_classes = [
        f"{LABEL} = {label}"
        for label, count in enumerate((n_negative, n_positive))
        if not count
    ]
    if missing_classes:
        raise TrainingDataError(
            f"Training needs both classes but has no row with {' or '.join(missing_classes)}."
        )


def class_weights(samples: Sequence[Sample]) -> Column:
    """Build an aggregate of each sample's total weight in the negative (defeated) and positive (elected) classes."""
    label = col(LABEL)
    totals = [
        array(F.sum(sample.weight * (1 - label)), F.sum(sample.weight * label))
        for sample in samples
    ]
    return array(*totals)


def feature_count(df: DataFrame) -> int:
    """Return the length of the ``features`` array, read from the first row."""
    return df.select(size("features")).first()[0]


def training_rows(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate that both classes are present, then checkpoint the key, label, features and ``keep`` columns for reuse.

    The partition count depends only on the row count, and each partition is sorted by key. Seeded fits depend on
    this layout, so fixing it makes them reproducible across clusters, input orders and executor failures.
    """
    n_negative, n_positive = df.agg(
        count_if(col(LABEL) == 0), count_if(col(LABEL) == 1)
    ).first()
    require_both_classes(n_negative, n_positive)
    n_rows = n_negative + n_positive
    n_partitions = max(
        math.isqrt(n_rows // PARTITION_STEP_ROWS),
        math.ceil(n_rows / MAX_PARTITION_ROWS),
    )
    projected_df = df.select(*dict.fromkeys([KEY, LABEL, "features", *keep]))
    return checkpoint(
        projected_df.repartition(n_partitions, KEY).sortWithinPartitions(KEY)
    )
