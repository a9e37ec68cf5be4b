"""The command-line entry point lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from leadlens import __main__ as cli


def test_writes_a_job_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="leadlens-cli-"), "trend")
    assert cli.main(["daily_trend", "--tables", sf001, "--as-of", "2026-03-15", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["day", "label", "leads", "handed_off"] and written.count() > 0
