"""Command line: ``python -m sheltercast <job> <folder> [--as-of TEXT] [--show N]``.

Runs one job of ``sheltercast.jobs`` over the extracts in ``folder`` with the
active (or a new, web-UI-less) Spark session and prints the first rows of its result.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sheltercast import jobs


def _job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sheltercast", description=__doc__)
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("folder", help="folder holding the extracts")
    parser.add_argument("--as-of", default=None, help="build instant in UTC, e.g. '2023-11-15 12:00:00'")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"sheltercast-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    fn = getattr(jobs, args.job)
    kwargs = {"as_of": args.as_of} if "as_of" in inspect.signature(fn).parameters and args.as_of else {}
    fn(spark, args.folder, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
