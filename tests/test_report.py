"""The report document, its published form, the backfill and the page metrics."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.plans import backfill, jobs, report
from leadlens.sources import tables

AS_OF = dt.date(2026, 5, 20)


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return (
        jobs.clean_leads(spark, sf001),
        tables.read_table(spark, sf001, "spend_payloads"),
        tables.read_table(spark, sf001, "spend_fallback"),
    )


@pytest.fixture(scope="module")
def document(inputs):
    return report.report_document(*inputs, C.ReportConfig(as_of=AS_OF)).first().asDict(recursive=True)


def test_document_has_the_report_keys_and_consistent_sections(spark, sf001, document):
    assert list(document) == list(report.REPORT_KEYS)
    assert sum(s["total"] for s in document["fuentes"]) == document["funnel"]["leads"]
    assert len(document["detalle_nuevos"]) == document["hoy"]["leads"]
    assert len(document["detalle_ventas"]) == min(80, document["funnel"]["ventas"])
    breakdown = [tuple(r)[1:] for r in jobs.source_breakdown(spark, sf001).orderBy("position").collect()]
    assert [(s["fuente"], s["mtd"], s["act"], s["ventas"], s["total"]) for s in document["fuentes"]] == breakdown
    trend = [(r.label, r.leads, r.handed_off) for r in jobs.daily_trend(spark, sf001).orderBy("day").collect()]
    assert [(d["lbl"], d["leads"], d["ventas"]) for d in document["daily"]] == trend
    flow = jobs.flow_counts(spark, sf001).collect()
    assert sum(s["total"] for s in document["sankey"]) == sum(r.total for r in flow)
    cpl = {r.source: r for r in jobs.cost_per_lead(spark, sf001).collect()}[C.PAID_SOURCE]
    assert document["meta"]["cpl"] == cpl.cpl and document["meta"]["auto"] == cpl.is_live
    assert document["sankey_periodo"] == "14/05 – 20/05 (últimos 7 días)"


@pytest.mark.parametrize("day", ["2026-03-01", "2026-03-31", "2026-05-20"])
def test_backfilled_day_equals_report_on_leads_known_that_day(spark, inputs, day):
    leads, payloads, fallback = inputs
    d = dt.date.fromisoformat(day)
    docs = backfill.backfill_documents(leads, payloads, fallback, dt.date(2026, 2, 20), dt.date(2026, 5, 20))
    got = docs.filter(F.col("as_of") == F.lit(d)).first().asDict(recursive=True)
    known = leads.filter(F.col("day").isNull() | (F.col("day") <= F.lit(d)))
    expected = report.report_document(known, payloads, fallback, C.ReportConfig(as_of=d)).first().asDict(recursive=True)
    for key in report.REPORT_KEYS:
        if key != "generado_en":
            assert got[key] == expected[key], key


def test_backfill_has_one_document_per_day(spark, inputs):
    docs = backfill.backfill_documents(*inputs, dt.date(2025, 6, 1), dt.date(2026, 5, 31))
    assert docs.count() == 365
    assert docs.select("as_of").distinct().count() == 365
