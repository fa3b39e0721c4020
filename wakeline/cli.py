"""Run a job from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from wakeline.registry import all_jobs
from wakeline.session import build_session


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        "wakeline", description="Vessel-track analytics and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                is_text = parameter.annotation == str | None or isinstance(
                    parameter.default, str
                )
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=str if is_text else json.loads,
                    metavar="TEXT" if is_text else "JSON",
                    default=argparse.SUPPRESS,
                    help=f"default: {json.dumps(parameter.default)}",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    output_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    result = job(
        SparkSession.getActiveSession() or build_session(), data_dir, **options
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
