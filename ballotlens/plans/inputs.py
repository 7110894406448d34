"""Input table readers and views shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballotlens.domain import KEY, LABEL, PERIOD
from ballotlens.ml.preparation import Preparation, PreparationModel
from ballotlens.ml.random_forest import RandomForest
from ballotlens.operators.features import (
    filter_by_election,
    is_labelled,
    select_features,
)
from ballotlens.operators.joins import broadcast_or_checkpoint
from ballotlens.operators.ledger import (
    Category,
    clean_category,
    clean_ledger,
    list_categories,
)
from ballotlens.settings import Settings
from ballotlens.sources.parquet_tables import read_accepted
from ballotlens.sources.stored_ledger import StoredLedger
from ballotlens.sources.tables import validate_schema, read_table, table_path

LEDGER_FOLDER = "ledger"


def read_categories(spark: SparkSession, data_dir: str) -> list[Category]:
    """Read the spend categories in report order."""
    return list_categories(read_table(spark, data_dir, "spend_categories"))


def read_ledger(
    spark: SparkSession, data_dir: str, settings: Settings, all_elections: bool = False
) -> tuple[DataFrame, list[Category]]:
    """Return the cleaned ledger and its spend categories.

    Reads from ``settings.ledger_dir`` if set, otherwise from the raw expenses. Rows are filtered to the two
    configured elections unless ``all_elections`` is true.
    """
    columns = ["expense_id", KEY, PERIOD, "category", "amount"]
    ledger_dir = settings.ledger_dir
    rows = (
        _read_stored_ledger(spark, data_dir, ledger_dir)
        if ledger_dir
        else read_table(spark, data_dir, "expenses", columns)
    )
    if not all_elections:
        rows = filter_by_election(rows, *settings.elections)
    categories = read_categories(spark, data_dir)
    return (
        rows.select(*columns) if ledger_dir else clean_ledger(rows, categories)
    ), categories


def _read_stored_ledger(
    spark: SparkSession, data_dir: str, ledger_dir: str
) -> DataFrame:
    """Read and clean the amended ledger, which stores raw values, or fall back to the ``ledger_load`` output."""
    amended_ledger = StoredLedger(spark, ledger_dir)
    if not amended_ledger.exists():
        return read_accepted(spark, f"{ledger_dir}/{LEDGER_FOLDER}")
    category = clean_category(read_categories(spark, data_dir))
    return (
        amended_ledger.expenses()
        .dropna(subset=["amount"])
        .withColumn("category", category)
    )


def with_state_code(candidates: DataFrame, data_dir: str) -> DataFrame:
    """Add ``state_code`` from the municipalities table, dropping candidates with no matching municipality."""
    municipalities = read_table(
        candidates.sparkSession,
        data_dir,
        "municipalities",
        ["municipality_id", "state_code"],
    )
    return candidates.join(broadcast_or_checkpoint(municipalities), "municipality_id")


def build_random_forest(
    settings: Settings, n_trees: int = RandomForest.n_trees
) -> RandomForest:
    """Build a random forest estimator with the configured depth, bins and seed."""
    return RandomForest(
        n_trees, settings.forest_depth, settings.forest_bins, seed=settings.seed
    )


@dataclass(frozen=True)
class Candidates:
    """A candidate table and its usable features, with a temporal train/test split."""

    rows: DataFrame
    features: Sequence[str]
    settings: Settings

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, settings: Settings) -> Candidates:
        """Read the candidate table, skipping missing or non-numeric features with a warning."""
        rows = spark.read.parquet(table_path(data_dir, "candidates"))
        validate_schema(
            rows,
            StructType.fromDDL(f"{KEY} bigint, {PERIOD} int, {LABEL} int"),
            "candidates",
        )
        return cls(rows, select_features(rows, rows).usable, settings)

    @property
    def train(self) -> DataFrame:
        """The training set: labelled candidates from the earlier election."""
        return filter_by_election(self.rows, self.settings.earlier).where(is_labelled())

    @property
    def later(self) -> DataFrame:
        """All candidates from the later election, labelled or not."""
        return filter_by_election(self.rows, self.settings.later)

    @property
    def test(self) -> DataFrame:
        """The test set: labelled candidates from the later election."""
        return self.later.where(is_labelled())

    def with_rows(self, rows: DataFrame) -> Candidates:
        """Return a copy with the given rows and the same features and settings."""
        return Candidates(rows, self.features, self.settings)

    def fit_preparation(self, standardize: bool = True) -> PreparationModel:
        """Fit imputation and optional standardization on the training set."""
        return Preparation(self.features, standardize).fit(self.train)

    def filled(self) -> Candidates:
        """Impute missing values with the training medians and add a ``features`` array."""
        return self.with_rows(
            self.fit_preparation(standardize=False).transform(self.rows)
        )

    def standardized(self) -> Candidates:
        """Impute and standardize using training set statistics, and add a ``features`` array."""
        return self.with_rows(self.fit_preparation().transform(self.rows))
