"""Session helpers."""

from __future__ import annotations

import time
from pathlib import Path

from leadlens.functions.session import SHUFFLE_CLEANUP, materialize


def shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f for folder in folders for f in Path(folder.getPath()).glob("*/shuffle_*")}


def test_a_materialized_step_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    grouped = spark.range(10_000).selectExpr("id % 1000 as k").groupBy("k").count()
    stored = materialize(grouped)
    until = time.time() + 20  # files are removed in the background
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert stored.count() == grouped.count() == 1000
