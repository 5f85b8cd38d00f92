"""Where jobs keep the tables and checkpoints they write.

Jobs that write a table or run a stream need a folder that every executor and
the driver can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``. When the session does not name one (a local run), the
session's warehouse folder is used and registered as the checkpoint folder, so
that ``DataFrame.checkpoint()`` and the jobs agree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK_CHILD = "_spikewatch_work"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/" + _FALLBACK_CHILD
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _folder(spark: SparkSession, path: str):
    """A path in the session's file system, and that file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    path, files = _folder(spark, path)
    return files.exists(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that match a pattern with ``*``, in any file system that Spark reads; none if the folder is missing."""
    path, files = _folder(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(path) or [])


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file, and fails if it exists."""
    path, files = _folder(spark, path)
    out = files.create(path, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder; only for folders that the caller has made itself."""
    path, files = _folder(spark, path)
    files.delete(path, True)
