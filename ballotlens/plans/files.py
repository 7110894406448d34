"""Jobs that ingest, validate and train on delivered CSV files, or export the CSV files used as study input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, bit_get, col, lit, when

from ballotlens.domain import FEATURES, LABEL, PERIOD
from ballotlens.ml import GradientBoosting
from ballotlens.ml.grouped import score_by_group
from ballotlens.operators import deliveries
from ballotlens.operators.features import filter_by_election
from ballotlens.operators.joins import broadcast_or_checkpoint
from ballotlens.operators.metrics import CONFUSION_CELLS, confusion_counts
from ballotlens.plans.prediction import PREDICTION_COLUMNS
from ballotlens.runtime import checkpoint
from ballotlens.settings import DEFAULTS, Settings
from ballotlens.sources.csv_files import read_by_period, write_by_period
from ballotlens.sources.parquet_tables import write_table, write_with_quarantine
from ballotlens.sources.tables import read_table


def feature_files_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse CSV lines into a typed table using each file's header, and quarantine invalid lines with their text."""
    parsed = deliveries.parse_lines(
        read_table(spark, data_dir, "feature_files"), FEATURES
    )
    path = f"{settings.output(spark, 'feature_files_load')}/delivered_features"
    return write_with_quarantine(parsed, col("status") != "ok", path, [PERIOD]).drop(
        "line_text"
    )


def feature_files_schema_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer the column types of each delivery's two files and report which columns are usable for modelling."""
    lines = read_table(spark, data_dir, "feature_files")
    inferred_types = deliveries.column_types(
        lines, [*FEATURES, LABEL], settings.elections
    )
    return deliveries.with_column_actions(inferred_types, *settings.elections)


def feature_files_study(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and evaluate boosted trees on each delivery's pair of files, skipping invalid deliveries.

    Writes three tables to the output directory: row and column counts per file, missing and dropped features
    per delivery with any failure reason, and the predicted probability of every test record.
    """
    lines = read_table(spark, data_dir, "feature_files")
    records = deliveries.labelled_records(
        filter_by_election(lines, *settings.elections), FEATURES
    )
    file_stats = checkpoint(deliveries.summarize_files(lines, records, FEATURES))
    validation = checkpoint(
        deliveries.validate_deliveries(file_stats, FEATURES, *settings.elections)
    )

    is_valid = col("reason").isNull()
    masked_cols = {
        name: when(bit_get("kept", lit(bit)) == 1, col(name))
        for bit, name in enumerate(FEATURES)
    }
    valid_rows = records.join(
        broadcast_or_checkpoint(
            validation.where(is_valid).select("delivery_id", "kept")
        ),
        "delivery_id",
    )
    train, test = (
        filter_by_election(valid_rows.withColumns(masked_cols), election)
        for election in settings.elections
    )
    scored = score_by_group(GradientBoosting(), train, test, FEATURES, "delivery_id")

    output_dir = settings.output(spark, "feature_files_study")
    scored = write_table(
        scored.select("delivery_id", "line_no", *PREDICTION_COLUMNS),
        f"{output_dir}/delivery_scores",
    )
    write_table(
        file_stats.select(*deliveries.FILE_KEY, "n_rows", "n_columns", "n_records"),
        f"{output_dir}/delivery_files",
    )
    summary_cols = {
        "status": when(is_valid, "ok").otherwise("stopped"),
        "n_features": bit_count("kept"),
    }
    summaries = write_table(
        validation.withColumns(summary_cols).drop("kept"),
        f"{output_dir}/delivery_studies",
    )
    results = summaries.join(
        confusion_counts(scored, ["delivery_id"]), "delivery_id", "left"
    )
    return results.select(
        "delivery_id", "status", "n_train", "n_test", "n_features", *CONFUSION_CELLS
    )


def candidates_csv_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the candidate table as CSV files with headers, partitioned by election, and read it back."""
    candidates = read_table(spark, data_dir, "candidates")
    output_dir = f"{settings.output(spark, 'candidates_csv_export')}/candidates_csv"
    write_by_period(candidates, output_dir)
    return read_by_period(spark, output_dir, candidates.schema)
