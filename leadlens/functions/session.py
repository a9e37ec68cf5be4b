"""Session helpers: the shared checkpoint folder and the recommended settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a lead-funnel job wants on any cluster: adaptive execution for
# runtime re-planning, partition coalescing toward ~128 MB and skew-join
# splitting; scan splits of 256 MB; the RocksDB state store, which keeps
# long-lived stream state (per lead, per day and source) off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach "
            "(for example on the cluster's distributed file system)"
        )
    return root.removeprefix("file:") if root.startswith("file:/") else root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point DataFrame.checkpoint() at spark.checkpoint.dir when not yet set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run.

    Used for streaming checkpoints and written outputs of jobs that are not
    given an explicit location. Never reused, so a run never sees or removes
    another run's files.
    """
    return os.path.join(checkpoint_root(spark), "leadlens", purpose, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and continue from that copy.

    An eager checkpoint computes the rows once, in one job that writes them;
    every later use reads the written copy. The copy cuts the lineage and
    survives lost executors, unlike a cache. Nothing reads the shuffle files of
    that job again, so they are removed at its end; they would stay on the
    executors' disks until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a frame takes the setting when it is made
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
