"""Written outputs are safe to rerun: archives replace days, merges rewrite."""

from __future__ import annotations

import os
import tempfile

import pytest

from leadlens.plans import jobs
from leadlens.sources.runs import newest_run, results_path
from leadlens.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _read_archive(spark, path, schema):
    return spark.read.schema(schema).parquet(path).select("report_date", "snapshot_id", "committed_at", "runs", "invalid")


def test_current_lead_table_rewrite_is_idempotent(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="leadlens-current-"), "leads")
    first = _rows(jobs.lead_changes_merge(spark, sf001, out))
    jobs.lead_changes_merge(spark, sf001, out)
    assert _rows(spark.read.parquet(newest_run(spark, out))) == first == _rows(jobs.current_leads(spark, sf001))


def test_jobs_write_what_they_set_apart(spark, sf01, odd):
    """Read from where each job writes when it is given no folder."""
    stored = lambda name: spark.read.parquet(newest_run(spark, results_path(spark, name)))
    for folder in (sf01, odd):
        snapshots = read_table(spark, folder, "report_snapshots")
        read = {r.snapshot_id for r in jobs.read_report(spark, folder).collect()}
        apart = {r.snapshot_id: r.body for r in stored("read_report_quarantine").collect()}
        assert not read & apart.keys()
        assert read | apart.keys() == {r.snapshot_id for r in snapshots.collect()}
        assert apart.items() <= {r.snapshot_id: r.body for r in snapshots.collect()}.items()
        leads = {r.lead_id for r in jobs.scan_leads(spark, folder).collect()}
        clean = {r.lead_id for r in jobs.exclude_test_records(spark, folder).collect()}
        jobs.test_record_quarantine(spark, folder)
        assert {r.lead_id for r in stored("test_record_quarantine").collect()} == leads - clean
        jobs.lead_changes_merge(spark, folder)
        assert _rows(stored("lead_changes_merge")) == _rows(jobs.current_leads(spark, folder))
