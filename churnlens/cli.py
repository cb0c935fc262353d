"""Command-line runner: ``python -m churnlens run <job> <data_dir> [options]``.

Runs one job over the tables under ``data_dir`` and writes its result as
Parquet (or shows the first rows).
"""

from __future__ import annotations

import argparse
import inspect

from churnlens.plans import (
    erasure_jobs,
    forecast_jobs,
    ingest_jobs,
    log_jobs,
    model_jobs,
    refresh_jobs,
    report_jobs,
    serving_jobs,
    snapshot_jobs,
    stream_jobs,
)

_MODULES = (snapshot_jobs, ingest_jobs, report_jobs, model_jobs, serving_jobs, log_jobs, stream_jobs, refresh_jobs,
            forecast_jobs, erasure_jobs)


def jobs() -> dict:
    """Every ``*_job`` function of the plans, by job name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="churnlens", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet for each input table")
    run.add_argument("--reference-date", help="snapshot date YYYY-MM-DD (default: resolved from the data)")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    run.add_argument("--checkpoint-dir", help="shared checkpoint folder, if the session has none")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    from churnlens.session import apply_recommended

    spark = apply_recommended(SparkSession.builder.appName(f"churnlens-{args.job}"),
                              args.checkpoint_dir).getOrCreate()
    fn = registry[args.job]
    kwargs = {}
    if args.reference_date and "reference_date" in inspect.signature(fn).parameters:
        kwargs["reference_date"] = args.reference_date
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
