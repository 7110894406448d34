"""Command-line interface: ``python -m ballotlens.llm JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from ballotlens.llm import queries
from ballotlens.runtime import build_session
from ballotlens.sources.parquet_tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job, write its result as Parquet to ``OUTPUT/results/JOB`` and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="ballotlens.llm", description="Prepares text corpora for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            job_parser = subparsers.add_parser(
                name, help=inspect.getdoc(job).replace("%", "%%")
            )
            job_parser.add_argument(
                "--input", required=True, help="folder of the input tables"
            )
            job_parser.add_argument(
                "--output", required=True, help="folder for the result table"
            )
            job_parser.add_argument(
                "--master", help="Spark master, if not started by spark-submit"
            )
    args = parser.parse_args(argv)
    result_df = getattr(queries, args.job)(build_session(args.master), args.input)
    write_table(result_df, f"{args.output.rstrip('/')}/results/{args.job}").show(
        truncate=40
    )


if __name__ == "__main__":
    main()
