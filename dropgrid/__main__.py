"""Run one job from the command line or spark-submit.

    python -m dropgrid warehouse_kpis /data/delivery --as-of "2025-01-01 09:00:00" --show 20
    spark-submit --master yarn dropgrid/__main__.py kpi_history /data/delivery --output /out/kpi_history

The job's result is shown, or written as Parquet to --output, which must not
exist yet: the command never deletes data it did not write.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from dropgrid import jobs


def job_names() -> list[str]:
    """Public job functions of dropgrid.jobs taking (spark, folder, ...)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    """Parses the arguments, runs the job and shows or writes its result."""
    parser = argparse.ArgumentParser(prog="dropgrid", description="Run a delivery analytics job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder with one Parquet table per table name")
    parser.add_argument("--as-of", help="the instant to report at, e.g. '2025-01-01 09:00:00'")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --output is given")
    args = parser.parse_args(argv)

    # A batch job needs no web UI; the session serves no page.
    spark = SparkSession.builder.appName(f"dropgrid-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no --as-of")
        kwargs["as_of"] = args.as_of
    df = fn(spark, args.folder, **kwargs)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
