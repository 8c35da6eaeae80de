"""Run one job from the command line.

    spark-submit --py-files ridelens.zip ridelens/__main__.py top_pickup_boroughs s3a://bucket/trips/ \\
        --output s3a://bucket/reports/top_pickup_boroughs
    python -m ridelens top_pickup_boroughs /data/trips
    python -m ridelens monthly_report_exports /data/trips --folder /data/exports
    python -m ridelens csv_trip_reports trips.csv zones.csv /data/reports
    python -m ridelens load_trip_records /data/raw_csv /data/table /data/quarantine
    python -m ridelens incremental_trip_load /data/landing /data/table /data/quarantine /data/checkpoint

The session comes from the launcher's configuration (master, memory,
`spark.checkpoint.dir` and so on). The job's result is written as Parquet to
`--output`, or shown when no output is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ridelens.jobs import drivers, estimates, graph, quality, reports, streams
from ridelens.plans.exports import csv_trip_reports
from ridelens.sources.loading import incremental_trip_load, load_trip_files

# Jobs on files, whose paths all come from the caller.
FILE_JOBS = {
    "csv_trip_reports": csv_trip_reports,
    "load_trip_records": load_trip_files,
    "incremental_trip_load": incremental_trip_load,
}
MODULES = (reports, graph, drivers, quality, estimates, streams)
# Helpers with the job signature that return an input rather than a result.
NOT_JOBS = {"feed"}


def available_jobs() -> dict:
    """Every job function `(spark, data_dir) -> DataFrame` of the jobs modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (
                fn.__module__ == module.__name__
                and list(sig.parameters)[:2] == ["spark", "data_dir"]
                and sig.return_annotation in ("DataFrame", "'DataFrame'")
                and name not in NOT_JOBS
                and not name.startswith("_")
            ):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs() | FILE_JOBS
    parser = argparse.ArgumentParser(prog="ridelens", description="Run one trip analytics job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("paths", nargs="+", help="folder holding the trip tables, or the paths that a job on files takes")
    parser.add_argument("--folder", help="where an export job writes its files")
    parser.add_argument("--one-row-per-line", action="store_true", help="CSV values hold no line breaks, so that large files are split over tasks")
    parser.add_argument("--output", help="write the result here as Parquet (default: show it)")
    parser.add_argument("--mode", default="errorifexists", help="save mode of everything the job writes")
    args = parser.parse_args(argv)
    job = jobs[args.job]
    takes = inspect.signature(job).parameters
    options = {"mode": args.mode} if "mode" in takes else {}
    if args.one_row_per_line:
        if "line_breaks" not in takes:
            parser.error(f"{args.job} takes no --one-row-per-line")
        options["line_breaks"] = False
    if args.folder:
        if args.job in FILE_JOBS or "output_dir" not in takes:
            parser.error(f"{args.job} takes no --folder")
        options["output_dir"] = args.folder
    needed = [n for n, p in takes.items() if p.default is p.empty][1:]
    if len(args.paths) != len(needed):
        parser.error(f"{args.job} takes these paths: {' '.join(needed)}")

    spark = SparkSession.builder.appName(f"ridelens-{args.job}").getOrCreate()
    result = job(spark, *args.paths, **options)
    if args.output:
        result.write.mode(args.mode).parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
