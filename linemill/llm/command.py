"""Command-line runner for corpus jobs."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.session import build_session
from linemill.sources.folders import atomic_output_folder

Job = Callable[[SparkSession, str], DataFrame]


def run_as_command(jobs: Mapping[str, Job], argv: Sequence[str] | None = None) -> None:
    """Parse ``JOB TABLES OUTPUT``, run the selected job and write its result atomically as Parquet."""
    parser = argparse.ArgumentParser(
        description="Prepare documents for training language models."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("``", "")
        )
        subparser.add_argument("tables", help="the folder of the corpus tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = build_session(f"linemill {args.job}")
    with atomic_output_folder(spark, args.output) as staging_dir:
        jobs[args.job](spark, args.tables).write.parquet(staging_dir)
