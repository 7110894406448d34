"""Numeric expressions that return null instead of failing on missing values or division by zero."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    java_method,
    lit,
    rint,
    try_divide,
    when,
)

from ballotlens.functions.sql_text import finite_sql

MONEY = "decimal(28,2)"


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return expr(finite_sql(column))


def to_money(amount: Column) -> Column:
    """Cast an amount to the shared ``MONEY`` type, replacing null (such as an empty sum) with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` on a 0 to 100 scale, or null if ``total`` is 0."""
    return ratio(part, total) * 100


def round_half_even(value: Column, digits: int) -> Column:
    """Round as NumPy does: scale, take the nearest integer with ties to even, and scale back.

    Spark's ``bround`` uses the decimal representation instead and rounds 1.015 to 1.02, not 1.01.
    """
    scale = float(10**digits)
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return rint(value * scale) / scale + 0.0


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-logit))


def predicted_class(probability: Column) -> Column:
    """Return 1 (elected) if the probability is strictly greater than 0.5, otherwise 0."""
    return (probability > 0.5).cast("int")


def f_upper_tail(f_score: Column, df_between: Column, df_within: Column) -> Column:
    """Return the upper-tail p-value of ``f_score`` under the F-distribution. Values below 1e-300 become 0."""
    p_value = java_method(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        df_within / (df_within + df_between * f_score),
        df_within / 2.0,
        df_between / 2.0,
    ).cast("double")
    return (
        when(f_score.isNull(), None)
        .when((f_score == math.inf) | (p_value < 1e-300), 0.0)
        .otherwise(p_value)
    )
