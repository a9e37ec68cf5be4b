"""Every job runs on empty tables and returns typed results (zeros where it reports counts)."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from leadlens.__main__ import available_jobs

TABLES = ("lead_report", "lead_changes", "spend_payloads", "spend_fallback", "report_snapshots")


@pytest.fixture(scope="module")
def empty_dir(sf001):
    folder = tempfile.mkdtemp(prefix="leadlens-empty-")
    for t in TABLES:
        pq.write_table(pq.read_table(os.path.join(sf001, f"{t}.parquet")).slice(0, 0), os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = available_jobs()[name](spark, empty_dir).collect()
    if name in ("funnel_counts", "hot_leads", "headline_kpis", "flow_totals", "detail_coverage", "month_to_date_kpis"):
        assert len(rows) == 1 and all(v == 0 for v in rows[0] if isinstance(v, int))
