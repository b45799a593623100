"""Run any job from the command line: ``python -m reviewrec <job> --data <folder>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewrec.plans import (
    coverage,
    evaluation,
    factorisation,
    hybrid,
    ingestion,
    preparation,
    products,
    profiling,
    serving,
    similarity,
    suspects,
    tensor,
    text,
)
from reviewrec.session import build_session
from reviewrec.sources.schemas import SCHEMAS
from reviewrec.sources.store import Output
from reviewrec.sources.tables import source_locations
from reviewrec.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    hybrid,
    serving,
    preparation,
    ingestion,
    text,
    profiling,
    products,
    suspects,
    similarity,
    factorisation,
    tensor,
    coverage,
    evaluation,
    streams,
)


def _get_parameter_names(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``(spark, inputs)``, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and _get_parameter_names(job)[:2] == ["spark", "inputs"]
    }


def _assignment(argument: str) -> tuple[str, str]:
    name, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {argument!r}")
    return name, value


def _option(argument: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, value = _assignment(argument)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parse_args(argv: Sequence[str] | None, jobs: dict[str, Job]) -> argparse.Namespace:
    job_help = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="reviewrec",
        description="Review analytics and product recommendation on Spark.",
        epilog="jobs:\n" + "\n".join(job_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )

    def add_list_arg(
        flag: str, metavar: str, help_text: str, parse: Callable = str
    ) -> None:
        parser.add_argument(
            flag,
            metavar=metavar,
            help=help_text,
            type=parse,
            action="append",
            default=[],
        )

    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", metavar="FOLDER", help="a folder that holds <table>.parquet"
    )
    add_list_arg(
        "--table", "NAME=PATH", "one table: Parquet, CSV or a stored one", _assignment
    )
    add_list_arg("--user", "ID", "serve this user instead of the stored requests")
    add_list_arg(
        "--option",
        "NAME=VALUE",
        "a further argument of the job, such as rank=60",
        _option,
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="keep the job's tables and result here"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=30, help="rows to print"
    )

    args = parser.parse_args(argv)
    valid_options = set(_get_parameter_names(jobs[args.job])[2:]) - {"output_dir"}
    for provided, known in ((args.table, SCHEMAS), (args.option, valid_options)):
        if unknown := sorted(dict(provided).keys() - known):
            parser.error(
                f"unknown name {unknown[0]!r}; known: {', '.join(sorted(known))}"
            )
    return args


def _run(spark: SparkSession, job: Job, args: argparse.Namespace) -> DataFrame:
    inputs = {**(source_locations(args.data) if args.data else {}), **dict(args.table)}
    if args.user:
        inputs["recommendation_requests"] = spark.createDataFrame(
            list(enumerate(args.user, 1)), "request_id bigint, user_id string"
        )
    options = dict(args.option)
    if "output_dir" in _get_parameter_names(job):
        options["output_dir"] = args.output
    result = job(spark, inputs, **options)
    if args.output and job.__module__ != streams.__name__:
        return Output(spark, args.output).within("results").store(job.__name__, result)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    args = _parse_args(argv, jobs)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reviewrec").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = _run(spark, jobs[args.job], args)
    if "rank" in result.columns:
        result = result.orderBy(result.columns[0], "rank")
    result.show(args.show, truncate=60)
