"""Train and apply a separate model per group, such as a state, an election or a delivery.

The number of groups is unbounded and their sizes may be heavily skewed. The models stay in a DataFrame, and each
is cogrouped with its test rows in chunks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ballotlens.domain import LABEL
from ballotlens.functions.matrices import to_matrix, to_probability
from ballotlens.ml.base import with_probability
from ballotlens.ml.boosting import GradientBoosting, to_trees
from ballotlens.operators.features import feature_array
from ballotlens.operators.joins import broadcast_or_checkpoint
from ballotlens.operators.medians import impute_by_group, group_medians
from ballotlens.runtime import checkpoint

ROWS_PER_CHUNK = 100_000


def score_by_group(
    estimator: GradientBoosting,
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    group_col: str,
) -> DataFrame:
    """Score each test row using a model and medians fitted only on its group's training rows.

    The feature columns are replaced by ``n_train``, ``is_fitted``, ``p1`` and ``prediction``. A group whose
    training rows lack either class is not fitted and gets null ``p1`` and ``prediction``.
    """
    combined_df = train_df.select(group_col, LABEL).unionByName(
        test_df.select(group_col), allowMissingColumns=True
    )
    group_stats_df = broadcast_or_checkpoint(
        combined_df.groupBy(group_col).agg(
            count(LABEL).alias("n_train"),
            (F.min(LABEL) < F.max(LABEL)).alias("is_fitted"),
            ceil(count_if(col(LABEL).isNull()) / ROWS_PER_CHUNK).alias("n_chunks"),
        )
    )
    medians = group_medians(train_df, features, [group_col])

    def prepare_features(df: DataFrame) -> DataFrame:
        imputed_df = impute_by_group(df, medians, features, [group_col]).withColumn(
            "features", feature_array(features)
        )
        return (
            imputed_df.drop(*features)
            .join(group_stats_df, group_col, "left")
            .fillna({"n_train": 0, "is_fitted": False})
        )

    def score_chunk(chunk: pa.Table, model: pa.Table) -> pa.Table:
        p1 = pa.nulls(len(chunk), pa.float64())
        if len(chunk) and len(model):
            margins = to_trees(model).margins(
                to_matrix(chunk["features"].combine_chunks())
            )
            p1 = pa.array(to_probability(model["prior"][0].as_py() + margins))
        return chunk.drop_columns("features").append_column("p1", p1)

    fit_df = prepare_features(train_df).where(col("is_fitted") & (col("n_chunks") > 0))
    models_df = checkpoint(
        estimator.fit_table(
            fit_df.withColumns({"fit": col(group_col), "weight": lit(1)})
        )
    )
    replicas_df = models_df.withColumnRenamed("fit", group_col).join(
        group_stats_df, group_col
    )
    replicas_df = replicas_df.withColumn(
        "chunk", explode(sequence(lit(0), col("n_chunks") - 1))
    )
    salted_df = prepare_features(
        test_df.withColumn("chunk", xxhash64(*test_df.columns))
    )
    salted_df = salted_df.withColumn("chunk", pmod("chunk", "n_chunks")).drop(
        "n_chunks"
    )
    schema = (
        salted_df.drop("features").withColumn("p1", lit(None).cast("double")).schema
    )
    cogrouped = salted_df.groupBy(group_col, "chunk").cogroup(
        replicas_df.drop("n_train", "is_fitted").groupBy(group_col, "chunk")
    )
    return with_probability(
        cogrouped.applyInArrow(score_chunk, schema).drop("chunk"), col("p1")
    )
