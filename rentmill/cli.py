"""Command-line interface for running a single job on a data directory."""

from __future__ import annotations

import argparse
import datetime
import inspect
import tomllib
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rentmill.jobs import JOBS
from rentmill.session import build_session
from rentmill.settings import Site
from rentmill.sources.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    args = parse_arguments(argv)
    with build_session(f"rentmill {args.job}", args.master, dict(args.conf)) as spark:
        result = run(spark, args)
        if args.show:
            result.show(args.show, truncate=40)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and return its result.

    Jobs that accept ``output_root`` write their own tables. For other jobs, the result is saved
    under the job name if ``--output`` is set.
    """
    job = JOBS[args.job]
    if "output_root" in inspect.signature(job).parameters:
        return job(spark, args.input, args.output, **args.options)
    result = job(spark, args.input, **args.options)
    return Outputs(spark, args.output).save(args.job, result) if args.output else result


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate arguments before Spark starts, collecting job kwargs in ``options``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    args.options = {name: _parse_toml_value(text) for name, text in args.option}
    filters = {"dates": args.dates, "cities": args.cities}
    args.options |= {name: values for name, values in filters.items() if values}
    if args.site or args.set:
        try:
            args.options["site"] = _load_site_config(args.site, args.set)
        except (OSError, TypeError, ValueError) as error:
            parser.error(f"bad site settings: {error}")
    unknown = sorted(
        set(args.options) - set(inspect.getfullargspec(JOBS[args.job]).kwonlyargs)
    )
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(unknown)}")
    return args


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name:<28}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="rentmill",
        description="Run one job on a folder of tables.",
        epilog="\n".join(["jobs:", *job_summaries]).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    kv_kwargs = {
        "action": "append",
        "default": [],
        "type": _split_pair,
        "metavar": "NAME=VALUE",
    }
    add("job", choices=JOBS, metavar="JOB", help="one of the jobs below")
    add(
        "--input",
        required=True,
        metavar="DIR",
        help="the folder that holds the input tables",
    )
    add("--output", metavar="DIR", help="the output root; without it nothing is kept")
    add("--site", type=Path, metavar="FILE", help="a TOML file of site settings")
    add("--set", **kv_kwargs, help="one site setting, such as retry.max_attempts=10")
    add("--option", **kv_kwargs, help="a keyword of the job, such as places=3")
    add("--conf", **kv_kwargs, help="a Spark setting")
    add("--dates", nargs="+", type=datetime.date.fromisoformat, help="only these days")
    add(
        "--cities",
        nargs="+",
        type=_parse_city,
        metavar="PREFECTURE/CITY",
        help="only these cities",
    )
    add("--master", help="the Spark master, unless spark-submit sets it")
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print (default: 20)",
    )
    return parser


def _load_site_config(path: Path | None, overrides: Sequence[tuple[str, str]]) -> Site:
    config = tomllib.loads(path.read_text(encoding="utf-8")) if path else {}
    for name, text in overrides:
        section, _, key = name.rpartition(".")
        (config.setdefault(section, {}) if section else config)[key] = (
            _parse_toml_value(text)
        )
    return Site.from_dict(config)


def _parse_toml_value(text: str) -> Any:
    """Parse a TOML value such as a number, boolean or list, falling back to the raw string."""
    try:
        return tomllib.loads(f"value = {text}")["value"]
    except tomllib.TOMLDecodeError:
        return text


def _split_pair(text: str, separator: str = "=") -> tuple[str, str]:
    left, found, right = text.partition(separator)
    if not found:
        raise argparse.ArgumentTypeError(f"expected {separator!r} in {text!r}")
    return left, right


def _parse_city(text: str) -> tuple[str, str]:
    return _split_pair(text, "/")
