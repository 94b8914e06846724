"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tracklake.registry import JOBS, Jobs
from tracklake.session import build_session

# argparse settings for each job parameter. Omitted options fall back to the job's default.
_OPTION_SPECS = {
    "output_dir": {"help": "where the job writes; reuse it to continue an earlier run"},
    "namespace": {"help": "the catalog namespace of the job's tables and views"},
    "link_key": {"help": "the member of external_urls that holds links; default web"},
    "interval": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "take in the rows loaded from this UTC time",
    },
    "as_of": {"type": date.fromisoformat, "help": "the report date; default today"},
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tracklake", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in _get_job_options(job):
            option_spec = {
                "default": argparse.SUPPRESS,
                **_OPTION_SPECS.get(parameter, {}),
            }
            subparser.add_argument(f"--{parameter.replace('_', '-')}", **option_spec)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise print this many rows"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by ``args`` and save or print its result."""
    job = args.function
    options = {
        name: value
        for name, value in vars(args).items()
        if name in _get_job_options(job)
    }
    result_df = job(spark, args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    with build_session() as spark:
        run(spark, args)


def _get_job_options(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)[2:]
