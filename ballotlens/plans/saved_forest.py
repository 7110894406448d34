"""Jobs that score candidates and explain predictions with the random forest stored in ``forest_nodes``.

The forest splits on unscaled features, so missing values are imputed with the training medians and
no standardization is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit, posexplode, when

from ballotlens.domain import FEATURES, KEY, LABEL, PERIOD
from ballotlens.ml.preparation import Standardizer
from ballotlens.operators.features import feature_name
from ballotlens.operators.forest import impurity_importance, score_with_forest
from ballotlens.operators.ranking import (
    with_consensus_rank,
    consensus_columns,
    join_method_scores,
    ordinal_rank,
    top_k_scores,
)
from ballotlens.operators.sampling import head_sample, uniform_sample
from ballotlens.operators.shapley import (
    mean_absolute_shap,
    explode_shap_values,
    shap_values,
    shap_values_of_few,
)
from ballotlens.operators.statistics import anova_f
from ballotlens.operators.surrogates import fit_linear_surrogates
from ballotlens.plans.inputs import Candidates
from ballotlens.runtime import checkpoint, repartition_if_needed
from ballotlens.settings import DEFAULTS, Settings
from ballotlens.sources.csv_files import write_report
from ballotlens.sources.parquet_tables import write_table
from ballotlens.sources.tables import read_table

N_SAMPLED = 2_000


def _read_candidates_and_forest(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[Candidates, DataFrame]:
    """Return the imputed candidates and the forest nodes.

    The forest references features by index, so every feature column is required.
    """
    nodes = read_table(spark, data_dir, "forest_nodes")
    raw_candidates = read_table(
        spark, data_dir, "candidates", [KEY, PERIOD, LABEL, *FEATURES]
    )
    return Candidates(raw_candidates, FEATURES, settings).filled(), nodes


def saved_forest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score all candidates with the saved forest and write the scores partitioned by election."""
    candidates, nodes = _read_candidates_and_forest(spark, data_dir, settings)
    scores = score_with_forest(candidates.rows, nodes).select(
        KEY, PERIOD, "p1", "n_votes", "prediction"
    )
    return write_table(
        scores,
        f"{settings.output(spark, 'saved_forest_scores')}/forest_scores",
        [PERIOD],
    )


def saved_forest_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the features by normalized impurity decrease in the saved forest."""
    importances = impurity_importance(
        read_table(spark, data_dir, "forest_nodes"), FEATURES
    )
    return importances.select(
        "feature",
        "n_splits",
        "importance",
        ordinal_rank("importance").alias("importance_rank"),
    )


def saved_forest_shap_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact SHAP values for the saved forest's predictions on the later election."""
    candidates, nodes = _read_candidates_and_forest(spark, data_dir, settings)
    explanations = shap_values(repartition_if_needed(candidates.later), nodes)
    return explode_shap_values(explanations, FEATURES).select(
        KEY, "feature", "shap_value", "base_value", "p1"
    )


def local_surrogate_explanations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a local linear surrogate of the saved forest for each candidate in the later election.

    ``weight`` is the local change in predicted probability per training standard deviation of the feature.
    """
    candidates, nodes = _read_candidates_and_forest(spark, data_dir, settings)
    train_stddevs = Standardizer(FEATURES).fit(candidates.train).deviations
    surrogates = fit_linear_surrogates(
        repartition_if_needed(candidates.later), nodes, train_stddevs
    )
    weights = surrogates.select(
        "*", posexplode("weights").alias("feature_idx", "weight")
    )
    return weights.select(
        KEY, feature_name(FEATURES).alias("feature"), "weight", "intercept", "p1"
    )


def saved_forest_shap_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the features by mean absolute SHAP value over all training rows.

    The importance over the first 100 rows is included for comparison.
    """
    candidates, nodes = _read_candidates_and_forest(spark, data_dir, settings)
    (max_sample_id,) = head_sample(candidates.train.select(KEY)).agg(F.max(KEY)).first()
    abs_shap = F.abs("shap_value")
    return (
        explode_shap_values(
            shap_values(repartition_if_needed(candidates.train), nodes), FEATURES
        )
        .groupBy("feature_idx", "feature")
        .agg(
            avg(abs_shap).alias("importance"),
            avg(when(col(KEY) <= max_sample_id, abs_shap)).alias(
                "importance_first_100"
            ),
        )
        .withColumn("importance_rank", ordinal_rank("importance"))
        .drop("feature_idx")
    )


def approx_shap_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the saved forest's SHAP importances from a uniform sample of 2,000 training rows."""
    candidates, nodes = _read_candidates_and_forest(spark, data_dir, settings)
    explanations = shap_values_of_few(
        uniform_sample(candidates.train, N_SAMPLED, settings.seed), nodes
    )
    return mean_absolute_shap(explanations, FEATURES).select(
        "feature",
        col("n_explained").alias("n_sampled"),
        col("importance").alias("approx_importance"),
    )


def _compute_method_scores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ANOVA, impurity and SHAP feature scores. SHAP uses only the first 100 training rows."""
    candidates, nodes = _read_candidates_and_forest(spark, data_dir, settings)
    shap = mean_absolute_shap(
        shap_values_of_few(head_sample(candidates.train), nodes), FEATURES
    )
    return (
        anova_f(candidates.train, FEATURES),
        impurity_importance(nodes, FEATURES),
        shap,
    )


def consensus_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the ANOVA, impurity and SHAP rankings, select the top ten features and write a CSV report."""
    consensus = with_consensus_rank(
        join_method_scores(*_compute_method_scores(spark, data_dir, settings))
    )
    ranks = checkpoint(
        consensus.select(
            "feature",
            "anova_rank",
            "forest_rank",
            "shap_rank",
            "mean_rank",
            "final_rank",
            "selected",
        )
    )
    write_report(
        ranks,
        f"{settings.output(spark, 'consensus_rank')}/consensus_rank",
        ["final_rank"],
    )
    return ranks


def consensus_rank_with_elimination(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the ANOVA, impurity, SHAP and stored recursive feature elimination (RFE) rankings.

    SHAP uses all training rows. RFE has double weight in the mean rank and is ignored for features it
    did not rank. The CSV report includes each method's score and rank.
    """
    candidates, nodes = _read_candidates_and_forest(spark, data_dir, settings)
    rfe_rankings = read_table(spark, data_dir, "elimination_rankings")
    scores = join_method_scores(
        anova_f(candidates.train, FEATURES),
        impurity_importance(nodes, FEATURES),
        mean_absolute_shap(
            shap_values(repartition_if_needed(candidates.train), nodes), FEATURES
        ),
        rfe_rankings.withColumn(
            "feature", get(lit(list(FEATURES)), col("feature_idx").try_cast("int"))
        ),
    )
    ranks = checkpoint(with_consensus_rank(scores))
    path = f"{settings.output(spark, 'consensus_rank_with_elimination')}/consensus_rank_with_elimination"
    write_report(ranks, path, ["final_rank"], ["final_rank", *consensus_columns(ranks)])
    rank_columns = "anova_rank", "forest_rank", "shap_rank", "rfe_ranking", "rfe_rank"
    return ranks.select("feature", *rank_columns, "mean_rank", "final_rank", "selected")


def top_features_per_method(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten features and their scores for each ranking method, for plotting."""
    anova, forest, shap = _compute_method_scores(spark, data_dir, settings)
    return top_k_scores(
        {
            "anova": (anova, "f_score"),
            "forest": (forest, "importance"),
            "shap": (shap, "importance"),
        }
    )
