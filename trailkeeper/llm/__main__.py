"""Run one corpus job over a folder of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trailkeeper.llm import jobs
from trailkeeper.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if "sf_dir" in inspect.signature(function).parameters
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m trailkeeper.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--source",
        required=True,
        help="folder that holds each table as <table>.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master (default: as spark-submit is configured)"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](spark or build_session(args.master), args.source).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
