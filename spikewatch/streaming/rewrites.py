"""Which batches of an ingest table have been rewritten as others.

Upkeep never changes a batch in place. It writes new rows as a run of its own and then
creates one small file that names this run and the batches it stands for. That file is
the commit: readers that don't see it use the old batches, all others the new run, and
nobody sees a row twice or misses one. A rewrite stopped before its commit leaves a run
that no one reads. Replaced batches stay on disk for readers that have started.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spikewatch.session import create_file, matching_paths

#: Runs written by upkeep have names that start so.
PREFIX = "rewritten-"


def _commit_folder(target: str) -> str:
    return f"{target.rstrip('/')}/_rewrites"


def committed(spark: SparkSession, target: str) -> list[dict]:
    """Every committed rewrite in order: its ``run``, and ``until``, the last batch it replaces by outcome and run."""
    names = matching_paths(spark, f"{_commit_folder(target)}/*.json")
    if not names:
        return []
    found = []
    for r in spark.read.option("wholetext", True).text(names).collect():
        try:
            found.append(json.loads(r["value"]))
        except ValueError:  # created, but not written yet
            continue
    return sorted(found, key=lambda c: c["number"])


def commit(spark: SparkSession, target: str, run: str, until: dict[str, dict[str, int]], number: int) -> None:
    """Makes a rewrite count; fails if another one has taken its number."""
    text = json.dumps({"number": number, "run": run, "until": until})
    create_file(spark, f"{_commit_folder(target)}/{number:09d}.json", text)


def is_live(spark: SparkSession, target: str, outcome: str) -> Column:
    """Whether a row's ``run`` and ``batch`` count; Spark prunes the folders of those that don't."""
    done = committed(spark, target)
    until: dict[str, int] = {}
    for c in done:
        for run, batch in c["until"].get(outcome, {}).items():
            until[run] = max(batch, until.get(run, batch))
    live = ~F.col("run").startswith(PREFIX) | F.col("run").isin([c["run"] for c in done])
    for run, batch in until.items():
        live = live & ~((F.col("run") == run) & (F.col("batch") <= batch))
    return F.col("run").isNull() | live
