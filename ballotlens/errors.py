"""Exceptions that fail a job before it can produce a misleading result."""


class SchemaError(ValueError):
    """A required input column is missing or has the wrong type."""


class TrainingDataError(ValueError):
    """A model cannot be fitted because the training data is missing a class or all values of a feature."""


class SizeLimitError(RuntimeError):
    """A table that must be small, such as a category list or a model, exceeds its size limit."""
