"""Results that are replaced without ever being away.

Every run writes to a folder of its own below the result's path, and readers
take the newest complete one. A run that fails or is stopped midway leaves an
incomplete folder, which readers pass over, so the last good result stays
readable. Older runs are kept; removing them is up to the owner of the folder. Only
a stream removes runs, those it has written itself since it started.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.session import checkpoint_root

PREFIX = "run-"


def new_run(path: str) -> str:
    """A folder for one run's output; names sort by time."""
    return f"{path.rstrip('/')}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_run(spark: SparkSession, path: str) -> str:
    """The folder of the newest run that was written to its end."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
    for name in sorted((n for n in names if n.startswith(PREFIX)), reverse=True):
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(root, f"{name}/_SUCCESS")):
            return f"{path.rstrip('/')}/{name}"
    raise FileNotFoundError(f"no complete run under {path}")


def results_path(spark: SparkSession, job: str) -> str:
    """Where a job keeps its runs when it is given no folder: below the session's shared folder, by the job's name."""
    return os.path.join(checkpoint_root(spark), "leadlens", "results", job)


def store(result: DataFrame, path: str) -> DataFrame:
    """Write a result as a new run below `path` and continue from that copy."""
    run = new_run(path)
    result.write.parquet(run)
    return result.sparkSession.read.schema(result.schema).parquet(run)


def remove_run(spark: SparkSession, run: str) -> None:
    """Remove a run's folder; only for the process that wrote it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(run)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
