"""Physical plans stay JVM-side and pruned; results ignore the session zone."""

from __future__ import annotations

import contextlib
import io

import pytest

from leadlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "day_kpis", "headline_kpis", "source_breakdown", "flow_counts", "new_leads_ranked", "recent_handoffs",
    "funnel_by_source", "cost_per_lead", "current_leads", "snapshot_history_kpis", "spend_payload_audit",
])
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_period_queries_push_instant_bounds_to_the_scan(spark, sf001):
    pushed = [line for line in _formatted(jobs.day_kpis(spark, sf001)).splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(first_contact_at,2026-05-18 05:00:00.0)" in pushed[0]
    assert "LessThan(first_contact_at,2026-05-22 05:00:00.0)" in pushed[0]


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _formatted(jobs.funnel_counts(spark, sf001))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("odoo_stage", "odoo_lead_id", "last_activity_at", "conversation_count"):
        assert unused not in read_schema


@pytest.mark.parametrize("name", ["key_findings", "monthly_kpis", "rolling_7d_trend"])
def test_leads_are_read_once(spark, sf001, name):
    scans = [line for line in _formatted(getattr(jobs, name)(spark, sf001)).splitlines() if line.startswith("Location") and "lead_report" in line]
    assert len(scans) == 1


def test_hand_off_list_is_a_top_k(spark, sf001):
    df = jobs.recent_handoffs(spark, sf001)
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


@pytest.mark.parametrize("name", ["with_local_day", "day_kpis", "daily_trend", "headline_kpis_backfill", "lead_detail"])
def test_results_do_not_depend_on_session_zone(spark, sf001, name):
    base = sorted(tuple(r) for r in getattr(jobs, name)(spark, sf001).collect())
    for zone in ("Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = getattr(jobs, name)(spark, sf001)
            rows = sorted(tuple(r) for r in df.select([c for c in df.columns if c != "first_contact_at"]).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        ref = [tuple(v for c, v in zip(df.columns, r) if c != "first_contact_at") for r in base]
        assert rows == sorted(ref), zone


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = sorted(tuple(r) for r in jobs.flow_counts_daily(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(tuple(r) for r in jobs.flow_counts_daily(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
