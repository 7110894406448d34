"""Feature selection, train/test splitting and data profiling."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode, when
from pyspark.sql.types import NumericType

from ballotlens.domain import FEATURES, KEY, LABEL, PERIOD
from ballotlens.errors import SchemaError
from ballotlens.functions.numeric import finite_or_null

logger = logging.getLogger(__name__)


class FeatureSelection(NamedTuple):
    """Requested features grouped by selection result; each list preserves the requested order."""

    usable: list[str]
    absent: list[str]
    non_numeric: list[str]


def numeric_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the ``names`` that are numeric columns of ``df``, ignoring case. Booleans are not numeric."""
    numeric_names = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    return [name for name in names if name.lower() in numeric_names]


def select_features(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> FeatureSelection:
    """Select the requested features that are numeric in the training schema, and log the rest.

    Raises ``SchemaError`` if either table lacks a numeric label, no feature is usable, or a selected
    feature is missing or non-numeric in the test table.
    """
    for split_name, df in (("training", train_df), ("test", test_df)):
        if not numeric_columns(df, [label]):
            raise SchemaError(
                f"The {split_name} table has no numeric label column {label}."
            )
    train_columns = {name.lower() for name in train_df.columns}
    usable = numeric_columns(train_df, features)
    selection = FeatureSelection(
        usable,
        absent=[name for name in features if name.lower() not in train_columns],
        non_numeric=[
            name
            for name in features
            if name.lower() in train_columns and name not in usable
        ],
    )
    if selection.absent:
        logger.warning("Absent features: %s", ", ".join(selection.absent))
    if selection.non_numeric:
        logger.warning(
            "Dropped non-numeric features: %s", ", ".join(selection.non_numeric)
        )
    if not usable:
        raise SchemaError(
            "The training table has none of the wanted features as a numeric column."
        )
    invalid_in_test = [
        name for name in usable if name not in numeric_columns(test_df, usable)
    ]
    if invalid_in_test:
        raise SchemaError(
            f"Features absent or not numeric in the test table: {', '.join(invalid_in_test)}"
        )
    return selection


def is_labelled(label: str = LABEL) -> Column:
    """Return a predicate matching rows whose label is 0 or 1."""
    return col(label).isin(0, 1)


def split_label(
    df: DataFrame, features: Sequence[str], label: str = LABEL, key: str = KEY
) -> DataFrame:
    """Select labelled rows, renaming the key and label columns to the names the models expect."""
    for role, name in (("key", key), ("label", label)):
        if not numeric_columns(df, [name]):
            raise SchemaError(f"The table has no numeric {role} column {name}.")
    return df.where(is_labelled(label)).select(
        col(key).alias(KEY), col(label).cast("int").alias(LABEL), *features
    )


def filter_by_election(df: DataFrame, *periods: int) -> DataFrame:
    """Filter rows to the given election years."""
    return df.where(col(PERIOD).isin(*periods))


def temporal_split(df: DataFrame, train_period: int, test_period: int) -> DataFrame:
    """Return the labelled rows of two elections, with ``split`` set to ``train`` or ``test``."""
    split_name = when(col(PERIOD) == train_period, "train").otherwise("test")
    return (
        filter_by_election(df, train_period, test_period)
        .where(is_labelled())
        .withColumn("split", split_name)
    )


def in_feature_order(selected: Collection[str], features: Sequence[str]) -> list[str]:
    """Return the selected names in the order of ``features``, regardless of their ranking."""
    return [name for name in features if name in selected]


def project_selected(
    df: DataFrame, features: Sequence[str], selected: Collection[str]
) -> DataFrame:
    """Replace the feature columns with ``feature_names`` and ``feature_values`` for the selected features."""
    ordered_names = in_feature_order(selected, features)
    return df.withColumns(
        {
            "feature_names": lit(",".join(ordered_names)),
            "feature_values": array(*ordered_names),
        }
    ).drop(*features)


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles."""
    return array(*features).cast("array<double>")


def feature_name(features: Sequence[str], index_col: str = "feature_idx") -> Column:
    """Look up the feature name for the index in ``index_col``."""
    return lit(list(features))[col(index_col)]


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to the ``keep`` columns, ``feature_idx`` and ``value``, which is null if missing or non-finite."""
    long_df = df.select(
        *keep, posexplode(feature_array(features)).alias("feature_idx", "value")
    )
    return long_df.withColumn("value", finite_or_null("value"))


def table_shape(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Count rows, labelled rows, columns and usable features per election."""
    return df.groupBy(PERIOD).agg(
        count("*").alias("n_rows"),
        count_if(is_labelled()).alias("n_labelled"),
        lit(len(df.columns)).alias("n_columns"),
        lit(len(numeric_columns(df, features))).alias("n_features"),
    )


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute row, missing-value and zero counts, and the range of finite values, per election and feature."""
    return (
        unpivot_features(df, features, keep=[PERIOD, LABEL])
        .groupBy(PERIOD, "feature_idx")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_labelled()).alias("n_labelled"),
            count_if(col("value").isNull()).alias("n_gaps"),
            count_if(col("value") == 0).alias("n_zero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("feature", feature_name(features))
    )
