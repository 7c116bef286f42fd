"""Command-line interface for the training-data jobs: ``python -m rentmill.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rentmill.llm.jobs import JOBS
from rentmill.session import build_session


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate command-line arguments before Spark starts."""
    job_summaries = (
        f"  {name:<20}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="rentmill.llm",
        description="Run one training-data job on a folder of tables.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=JOBS, metavar="JOB", help="one of the jobs below")
    add(
        "--input",
        required=True,
        metavar="DIR",
        help="the folder that holds the input tables",
    )
    add(
        "--output",
        required=True,
        metavar="DIR",
        help="a new folder for the result, as Parquet",
    )
    add(
        "--store",
        metavar="DIR",
        help="where to keep the job's index, archive, tokens or shards",
    )
    add("--master", help="the Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    if args.store and "path" not in inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} keeps no store")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job and write its result."""
    options = {"path": args.store} if args.store else {}
    JOBS[args.job](spark, args.input, **options).write.parquet(args.output)


if __name__ == "__main__":
    arguments = parse_arguments()
    with build_session(f"rentmill {arguments.job}", arguments.master) as session:
        run(session, arguments)
