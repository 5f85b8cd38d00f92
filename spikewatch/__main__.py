"""Run a named job, or the ingest service.

``python -m spikewatch JOB DATA_DIR [OUTPUT] [--publisher NAME]`` runs a job over a folder of
tables. With OUTPUT the result is written there as Parquet (the folder must not exist);
without it the first rows are shown.

``python -m spikewatch ingest SOURCE TARGET`` reads topics until it is stopped and adds
their results to TARGET. SOURCE is a folder of landed records, or ``kafka:`` and the
brokers' addresses. Started again, it goes on where it stopped.

The Spark session takes its master and settings from the environment
(``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import argparse
import inspect

from spikewatch.operators.ingest import DEFAULT_TOPICS
from spikewatch.plans import jobs
from spikewatch.streaming import ingest, service


def job_names() -> list[str]:
    """Every job of the form ``(spark, data_dir)`` in :mod:`spikewatch.plans.jobs`."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        required = [k for k, p in inspect.signature(fn).parameters.items() if p.default is p.empty]
        if required == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def parser() -> argparse.ArgumentParser:
    out = argparse.ArgumentParser(prog="spikewatch", description="Run a spikewatch job, or the ingest service.")
    commands = out.add_subparsers(dest="job", required=True, metavar="JOB")
    run = commands.add_parser("ingest", help="read topics until stopped")
    run.add_argument("source", help="folder of landed records, or kafka:HOST:PORT,...")
    run.add_argument("target", help="folder of the ingest table")
    run.add_argument("--topics", default=DEFAULT_TOPICS, help="comma-separated topic names")
    run.add_argument("--trigger", default=ingest.DEFAULT_TRIGGER, help="time between micro-batches")
    run.add_argument("--format", default=ingest.PARQUET, help="storage format of the table")
    run.add_argument("--checkpoint", help="folder for the stream's progress (default: within the target)")
    run.add_argument("--merge-every", type=float, default=3600, help="seconds between merges of small batches; 0 for never")
    for name in job_names():
        job = commands.add_parser(name)
        job.add_argument("data_dir", help="folder holding raw_records.parquet, messages.parquet, ...")
        job.add_argument("output", nargs="?", help="Parquet folder to write the result to")
        if "publisher" in inspect.signature(getattr(jobs, name)).parameters:
            job.add_argument("--publisher", default=jobs.BUSIEST, help="exact name (default: the busiest publisher)")
    return out


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"spikewatch-{args.job}").getOrCreate()
    if args.job == "ingest":
        service.run(spark, args.source, args.target, args.topics, args.trigger, args.format, args.checkpoint, args.merge_every)
        return
    options = {"publisher": args.publisher} if "publisher" in args else {}
    result = getattr(jobs, args.job)(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
