"""Spark ML stages for feature preparation, classification, ensembling and model validation."""

from ballotlens.ml.base import Classifier, ClassifierModel, Sample, training_rows
from ballotlens.ml.preparation import MedianImputer, Preparation, Standardizer
from ballotlens.ml.random_forest import RandomForest

__all__ = [
    "Classifier",
    "ClassifierModel",
    "MedianImputer",
    "Preparation",
    "RandomForest",
    "Sample",
    "Standardizer",
    "training_rows",
]
