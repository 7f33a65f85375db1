"""Registry of the library's jobs by name, and a command line to run one.

Run a job over a folder of landed tables and print its rows::

    python -m trendlake.jobs top_chart_positions /data/landed --show 20
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans import (
    catalog, categories, channels, charts, cleaning, history, incremental, ingest, landings, models, network,
    notifications, refresh, serving, sketches, text, versions, videos,
)
from trendlake.streaming import notifications as streams
from trendlake.streaming import outcomes

Job = Callable[[SparkSession, str], DataFrame]

MODULES = [
    catalog, categories, channels, charts, cleaning, history, incremental, ingest, landings, models, network,
    notifications, refresh, serving, sketches, text, versions, videos, streams, outcomes,
]


def jobs_of(module) -> dict[str, Job]:
    """The module's own public functions that take a session and the tables' folder and return a DataFrame."""
    return {name: job for name, job in vars(module).items()
            if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(job).parameters)[:2] == ["spark", "root"] and job.__annotations__["return"] == "DataFrame"}


JOBS: dict[str, Job] = {name: job for module in MODULES for name, job in jobs_of(module).items()}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding <table>.parquet for each landed table")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    from trendlake.session import build_session

    spark = build_session(args.master)
    JOBS[args.job](spark, args.root).show(args.show, truncate=80)


if __name__ == "__main__":
    main()
