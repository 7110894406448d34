"""Command-line interface: ``python -m ballotlens JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ballotlens.plans import (
    files,
    importance,
    ledger,
    prediction,
    preparation,
    saved_forest,
    score_log,
    spend,
    statistics,
    studies,
    validation,
)
from ballotlens.runtime import build_session
from ballotlens.settings import DEFAULTS, OPTIONAL_METHODS, Settings
from ballotlens.sources.parquet_tables import write_table
from ballotlens.streaming import scoring as scoring_streams
from ballotlens.streaming import spend as spend_streams

Job = Callable[[SparkSession, str, Settings], DataFrame]

JOB_MODULES = (
    spend,
    ledger,
    files,
    preparation,
    statistics,
    prediction,
    validation,
    importance,
    saved_forest,
    score_log,
    studies,
    spend_streams,
    scoring_streams,
)


def jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _declared_total(text: str) -> tuple[int, Decimal]:
    year, amount = text.split(",")
    return int(year), Decimal(amount)


def _baseline(text: str) -> tuple[str, float, float, float]:
    name, accuracy, f1, roc_auc = text.rsplit(",", 3)
    return name, float(accuracy), float(f1), float(roc_auc)


def _boosting_shape(text: str) -> tuple[int, int]:
    n_trees, depth = text.split(",")
    return int(n_trees), int(depth)


def _build_argument_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--input", required=True, help="folder of the input tables, or of the CSV files"
    )
    options.add_argument(
        "--output",
        required=True,
        help="folder for the job's files and its result table",
    )
    options.add_argument(
        "--earlier",
        type=int,
        default=DEFAULTS.earlier,
        help="election to compare from or train on",
    )
    options.add_argument(
        "--later",
        type=int,
        default=DEFAULTS.later,
        help="election to compare to or predict",
    )
    options.add_argument(
        "--seed", type=int, default=DEFAULTS.seed, help="seed of all random draws"
    )
    options.add_argument(
        "--ledger",
        help="folder of a loaded or amended ledger, to read instead of the raw expenses",
    )
    options.add_argument(
        "--declared-totals",
        nargs="+",
        type=_declared_total,
        default=DEFAULTS.declared_totals,
        metavar="YEAR,AMOUNT",
        help="official totals to report shares against",
    )
    options.add_argument("--base-models", help="folder of saved base-model settings")
    options.add_argument(
        "--methods",
        nargs="*",
        choices=OPTIONAL_METHODS,
        default=OPTIONAL_METHODS,
        help="importance methods besides ANOVA",
    )
    options.add_argument(
        "--forest-depth",
        type=int,
        default=DEFAULTS.forest_depth,
        help="levels of a forest's trees",
    )
    options.add_argument(
        "--forest-bins",
        type=int,
        default=DEFAULTS.forest_bins,
        help="bins per feature in a forest",
    )
    options.add_argument(
        "--csv-files",
        nargs=2,
        metavar=("TRAIN", "TEST"),
        help="a study's files in the input folder",
    )
    options.add_argument(
        "--multiline-csv",
        action="store_true",
        help="allow line breaks inside CSV values",
    )
    options.add_argument(
        "--baselines",
        nargs="+",
        type=_baseline,
        default=DEFAULTS.baselines,
        metavar="NAME,ACCURACY,F1,AUC",
        help="recorded results that new ensembles should beat",
    )
    options.add_argument(
        "--svm-costs",
        nargs="+",
        type=float,
        default=DEFAULTS.svm_costs,
        help="values of C to try",
    )
    options.add_argument(
        "--boosting-shapes",
        nargs="+",
        type=_boosting_shape,
        default=DEFAULTS.boosting_shapes,
        metavar="TREES,DEPTH",
        help="sizes of boosted models to try",
    )
    options.add_argument(
        "--master", help="Spark master, if not started by spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="ballotlens", description="Campaign-spending reports and outcome studies."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparsers.add_parser(
            name,
            parents=[options],
            help=description.splitlines()[0],
            description=description,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result as Parquet to ``OUTPUT/results/JOB`` and show the first rows."""
    args = _build_argument_parser().parse_args(argv)
    settings = Settings(
        earlier=args.earlier,
        later=args.later,
        seed=args.seed,
        output_dir=args.output,
        ledger_dir=args.ledger,
        declared_totals=args.declared_totals,
        base_models_dir=args.base_models,
        methods=args.methods,
        forest_depth=args.forest_depth,
        forest_bins=args.forest_bins,
        csv_files=args.csv_files,
        multiline_csv=args.multiline_csv,
        baselines=args.baselines,
        svm_costs=args.svm_costs,
        boosting_shapes=args.boosting_shapes,
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ballotlens").setLevel(logging.INFO)
    spark = build_session(args.master)
    result_df = jobs()[args.job](spark, args.input, settings)
    write_table(
        result_df, f"{settings.output(spark, args.job)}/results/{args.job}"
    ).show(truncate=40)
