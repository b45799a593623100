"""Run a corpus job from the command line: ``python -m reviewrec.llm <job> --data <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reviewrec.llm import jobs
from reviewrec.session import build_session
from reviewrec.sources.store import Output


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in jobs.JOBS}
    job_help = [f"  {name}\n      {job.__doc__}" for name, job in jobs_by_name.items()]
    parser = argparse.ArgumentParser(
        prog="reviewrec.llm",
        description="Prepare a text corpus for language-model training.",
        epilog="jobs:\n" + "\n".join(job_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, help="a folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="keep the job's files and result here"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    job = jobs_by_name[args.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark, args.data, **{"output_dir": args.output} if writes_files else {}
    )
    Output(spark, args.output).within("results").store(args.job, result).show()


if __name__ == "__main__":
    main()
