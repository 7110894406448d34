"""Exact path-dependent SHAP values for a forest's predicted probability of election.

Uses the value function of Lundberg, Erion and Lee (2018): a split on a feature outside the coalition
averages its children, weighted by training row count. The value function is a sum over leaves, and
each leaf's term is a product with one factor per split condition: its indicator if the feature is in
the coalition, otherwise its training fraction. By Owen's (1972) multilinear extension, the Shapley
value of condition i for one leaf is

    share * (indicator_i - fraction_i) * integral over t in [0, 1] of
        the product over j != i of (t * indicator_j + (1 - t) * fraction_j)

The integrand is a polynomial, which Gauss-Legendre quadrature integrates exactly. Since the values
are additive over leaves, Spark can partition the work by rows or by leaves, whichever side is large.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, posexplode

from ballotlens.domain import KEY
from ballotlens.functions.matrices import to_lists, to_matrix
from ballotlens.operators.features import feature_name
from ballotlens.operators.forest import (
    LEAVES_PER_CHUNK,
    count_nodes,
    leaf_blocks,
    leaf_paths,
    sum_over_leaves,
)
from ballotlens.operators.joins import collect_arrow
from ballotlens.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_BROADCAST_ROWS = 10_000
# This block size keeps the intermediate arrays in the CPU cache.
ROWS_PER_BLOCK = 256

_EXPLANATION_SCHEMA = (
    f"{KEY} bigint, shap_values array<double>, base_value double, p1 double"
)


class _LeafBlock:
    """Leaves with the same number of conditions. Array axes are leaf, condition, quadrature point and row."""

    def __init__(self, leaves: pa.RecordBatch, n_trees: int, n_features: int) -> None:
        conditions = leaves["conditions"].flatten()
        feature_idx, self.low, self.high, fraction = (
            conditions.field(name).to_numpy().reshape(len(leaves), -1, 1)
            for name in ("feature_idx", "low", "high", "fraction")
        )
        self.feature = feature_idx[:, :, 0]
        self.share = leaves["share"].to_numpy() / n_trees
        self.base_value = self.share @ fraction.prod(axis=(1, 2))
        self.to_features = (
            np.arange(n_features)[:, None] == feature_idx.ravel()
        ).astype(float)

        points, weights = np.polynomial.legendre.leggauss(
            (feature_idx.shape[1] + 1) // 2
        )
        t, weights = (points + 1) / 2, weights / 2
        # A condition's factor in the product is `pass_factor` if the row satisfies it, otherwise `fail_factor`.
        fail_factor = (1 - t) * fraction
        pass_factor = fail_factor + t
        self.log_all_fail = np.log(fail_factor).sum(axis=1)[:, :, None]
        self.log_lift = np.log(pass_factor / fail_factor).transpose(0, 2, 1).copy()
        scale = self.share[:, None, None] * weights
        self.debit = scale / (1 - t)
        self.credit = scale * (1 - fraction) / pass_factor + self.debit

    def explain(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return this block's contribution to the SHAP values and ``p1`` for an (n_features, n_rows) array."""
        feature_values = columns[self.feature]
        is_satisfied = (feature_values > self.low) & (feature_values <= self.high)
        indicator = is_satisfied.astype(float)
        product = np.exp(self.log_all_fail + self.log_lift @ indicator)
        contributions = (self.credit @ product) * indicator - self.debit @ product
        return self.to_features @ contributions.reshape(
            -1, columns.shape[1]
        ), self.share @ is_satisfied.all(axis=1)


def _compute_shap_contributions(
    features: np.ndarray, blocks: Iterator[pa.RecordBatch], n_trees: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the contributions of the leaf blocks to each row's SHAP values, base value and ``p1``."""
    columns = features.T.copy()
    values = np.zeros(columns.shape)
    p1 = np.zeros(len(features))
    base_value = 0.0
    for leaves in blocks:
        block = _LeafBlock(leaves, n_trees, len(columns))
        base_value += block.base_value
        for start in range(0, len(features), ROWS_PER_BLOCK):
            row_slice = slice(start, start + ROWS_PER_BLOCK)
            block_values, block_p1 = block.explain(columns[:, row_slice])
            values[:, row_slice] += block_values
            p1[row_slice] += block_p1
    return values.T, np.full(len(features), base_value), p1


def shap_values(
    rows: DataFrame, nodes: DataFrame, leaves_per_chunk: int = LEAVES_PER_CHUNK
) -> DataFrame:
    """Compute SHAP values for any number of rows and any forest size, sending the forest to tasks in chunks.

    ``rows`` must have a key and a ``features`` array with no missing values. Each output row has
    ``shap_values`` in feature order, the forest's ``base_value``, and their sum, the probability ``p1``.
    """
    return sum_over_leaves(
        rows, nodes, _compute_shap_contributions, leaves_per_chunk
    ).toDF(KEY, "shap_values", "base_value", "p1")


def shap_values_of_few(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute ``shap_values`` for up to ``MAX_BROADCAST_ROWS`` rows by sending them to each partition of leaves."""
    collected = collect_arrow(
        rows.select(col(KEY).cast("bigint"), "features"),
        "rows to explain",
        MAX_BROADCAST_ROWS,
    )
    if not collected.num_rows:
        raise ValueError("There are no rows to explain.")
    keys = collected[KEY].to_numpy()
    features = to_matrix(collected["features"].combine_chunks())
    n_trees, _, _ = count_nodes(nodes)

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for paths in batches:
            values, base_value, p1 = _compute_shap_contributions(
                features, leaf_blocks(paths), n_trees
            )
            yield pa.record_batch(
                {
                    KEY: keys,
                    "shap_values": to_lists(values),
                    "base_value": base_value,
                    "p1": p1,
                }
            )

    partial_sums = leaf_paths(nodes).mapInArrow(explain_partition, _EXPLANATION_SCHEMA)
    feature_sums = [
        F.sum(col("shap_values")[index]) for index in range(features.shape[1])
    ]
    return partial_sums.groupBy(KEY).agg(
        array(*feature_sums).alias("shap_values"),
        F.sum("base_value").alias("base_value"),
        F.sum("p1").alias("p1"),
    )


def explode_shap_values(explanations: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode ``shap_values`` into one ``shap_value`` row per key and feature."""
    exploded = explanations.select(
        "*", posexplode("shap_values").alias("feature_idx", "shap_value")
    )
    return exploded.drop("shap_values").withColumn("feature", feature_name(features))


def mean_absolute_shap(explanations: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's ``importance`` (mean absolute SHAP value) and the means used to validate it."""
    return (
        explode_shap_values(explanations, features)
        .groupBy("feature_idx")
        .agg(
            count("*").alias("n_explained"),
            avg(F.abs("shap_value")).alias("importance"),
            avg("shap_value").alias("mean_shap"),
            F.max("base_value").alias("base_value"),
            # Decimal summation is order-independent, so every feature gets an identical mean.
            (F.sum(col("p1").cast("decimal(18,17)")).cast("double") / count("*")).alias(
                "mean_p1"
            ),
        )
        .withColumn("feature", feature_name(features))
    )
