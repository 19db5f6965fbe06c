"""Run one corpus job on a data directory and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tellerlake.llm import queries
from tellerlake.runtime import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m tellerlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in JOBS.items():
        job_parser = subparsers.add_parser(name, help=function.__doc__)
        job_parser.add_argument("data_dir", help="the folder with the corpus tables")
        job_parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
