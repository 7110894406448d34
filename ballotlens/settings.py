"""Configuration shared by all jobs."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import SparkSession

from ballotlens.domain import (
    EARLIER_ELECTION,
    FOREST_BINS,
    FOREST_DEPTH,
    LATER_ELECTION,
    RECORDED_BASELINES,
    SEED,
)
from ballotlens.runtime import resolve_output_folder

OPTIONAL_METHODS = ("forest", "shap", "rfe")


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Job settings. Reports compare two elections; models train on ``earlier`` and are evaluated on ``later``.

    - ``output_dir``: root folder for job outputs. Each is written to a subfolder that is overwritten on rerun.
    - ``ledger_dir``: output folder of ``ledger_load`` or an amendment job. If set, batch jobs read the ledger
      stored there, preferring the amended one if both exist, which avoids their largest shuffle.
    - ``declared_totals``: (election, amount) pairs that override the ledger totals in the spend report and
      its summary. Use when the official total differs from the sum of the categories.
    - ``base_models_dir``: optional folder of saved hyperparameters for the ensemble study's base classifiers.
    - ``methods``: feature importance methods that the importance study runs in addition to ANOVA.
    - ``forest_depth``, ``forest_bins``: maximum depth and number of bins for every random forest.
    - ``csv_files``: names of a study's training and test files within its input folder. ``multiline_csv``
      allows multiline values, at the cost of reading each file in a single task.
    - ``baselines``: (name, accuracy, F1, ROC-AUC) of the baseline models that new ensembles should beat.
    - ``svm_costs``, ``boosting_shapes``: the tuning grid, as SVM C values and (n_trees, max_depth) pairs.
    """

    earlier: int = EARLIER_ELECTION
    later: int = LATER_ELECTION
    seed: int = SEED
    output_dir: str | None = None
    ledger_dir: str | None = None
    declared_totals: Sequence[tuple[int, Decimal]] = ()
    base_models_dir: str | None = None
    methods: Collection[str] = OPTIONAL_METHODS
    forest_depth: int = FOREST_DEPTH
    forest_bins: int = FOREST_BINS
    csv_files: Sequence[str] | None = None
    multiline_csv: bool = False
    baselines: Sequence[tuple[str, float, float, float]] = RECORDED_BASELINES
    svm_costs: Sequence[float] = (0.1, 0.5, 1.0)
    boosting_shapes: Sequence[tuple[int, int]] = ((50, 3), (100, 3), (50, 5), (100, 5))

    def __post_init__(self) -> None:
        if self.earlier >= self.later:
            raise ValueError(
                f"The earlier election, {self.earlier}, must precede the later one, {self.later}."
            )
        if not set(self.methods) <= set(OPTIONAL_METHODS):
            raise ValueError(
                f"The methods must be among {', '.join(OPTIONAL_METHODS)}."
            )
        if self.csv_files is not None and len(self.csv_files) != 2:
            raise ValueError(
                "Name exactly two CSV files: one to train on and one to test on."
            )
        if not self.svm_costs or not self.boosting_shapes:
            raise ValueError("Tuning needs at least one setting of each base model.")

    @property
    def elections(self) -> tuple[int, int]:
        """The ``(earlier, later)`` election years."""
        return self.earlier, self.later

    def output(self, spark: SparkSession, job: str) -> str:
        """The chosen output folder, or else a new one for this run under ``spark.checkpoint.dir``."""
        return resolve_output_folder(spark, job, self.output_dir)


DEFAULTS = Settings()
