"""Test-record rule, periods, KPIs, funnel, flow and lists on hand-built edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from leads_fixture import AS_OF, KEPT, lead_frame
from leadlens.operators import calendar, classify, cleaning, details, flow, kpis


@pytest.fixture(scope="module")
def raw(spark):
    return lead_frame(spark)


@pytest.fixture(scope="module")
def leads(raw):
    return classify.prepare_leads(cleaning.exclude_test_records(raw))


def test_exclusion_keeps_exactly_the_clean_rows(raw):
    kept = sorted(r.lead_id for r in cleaning.exclude_test_records(raw).collect())
    assert kept == KEPT


def test_exclusion_is_idempotent(raw):
    once = cleaning.exclude_test_records(raw)
    twice = cleaning.exclude_test_records(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_quarantine_partitions_the_table(raw):
    q = {r.lead_id: r for r in cleaning.test_record_quarantine(raw).collect()}
    assert sorted(q) == list(range(1, 10))
    assert q[8].null_only and not any([q[8].rule_phone, q[8].rule_name, q[8].rule_email])
    assert q[9].null_only
    assert q[7].rule_no_contact and not q[7].null_only
    assert q[1].rule_phone and q[2].rule_phone and q[3].rule_name and q[4].rule_name
    assert q[5].rule_email and q[6].rule_contact_key


def test_audit_counts(raw):
    audit = {r.rule: (r.rows, r.dropped, r.kept) for r in cleaning.test_record_audit(raw).collect()}
    assert audit["null_only"] == (2, 9, 14)
    assert audit["phone"][0] == 2 and audit["name"][0] == 2 and audit["email"][0] == 1
    assert audit["contact_key"][0] == 1 and audit["no_contact"][0] == 1


def test_local_day_boundaries(leads):
    days = {r.lead_id: r.day for r in leads.select("lead_id", "day").collect()}
    assert days[11] == dt.date(2026, 3, 15)
    assert days[12] == dt.date(2026, 3, 14)
    assert days[16] == dt.date(2026, 2, 28)
    assert days[19] == dt.date(2026, 1, 31)
    assert days[21] is None


def test_day_kpis(leads):
    got = {r.period: tuple(r)[1:] for r in kpis.day_kpis(leads, AS_OF).collect()}
    assert got == {"today": (4, 4, 1, 2, 4, 0), "yesterday": (2, 1, 0, 3, 1, 1)}


def test_month_kpis(leads):
    assert tuple(kpis.month_to_date_kpis(leads, AS_OF).first()) == (8, 2, 5, 7)
    assert tuple(kpis.previous_month_kpis(leads, AS_OF).first()) == (3, 1, 1, 3)
    assert tuple(kpis.previous_month_same_span(leads, AS_OF).first()) == (1,)
    assert tuple(kpis.previous_month_same_span(leads, dt.date(2026, 3, 31)).first()) == (3,)


def test_headline_matches_parts(leads):
    h = kpis.headline_kpis(leads, AS_OF).first().asDict()
    assert (h["today_label"], h["month_label"], h["prev_month_label"]) == ("15/03/2026", "03/2026", "02/2026")
    assert (h["today_leads"], h["yesterday_leads"], h["mtd_leads"], h["prev_month_leads"]) == (4, 2, 8, 3)
    assert h["prev_month_same_span_leads"] == 1


def test_flow_counts(leads):
    got = {r.source: r.asDict() for r in flow.flow_counts(leads, AS_OF).collect()}
    nonzero = {s: {k: v for k, v in d.items() if k not in ("source", "position") and v} for s, d in got.items()}
    assert nonzero["meta_ad"] == {"total": 6, "ai": 6, "ai_active": 5, "ai_abandoned": 1, "call": 1, "chat": 4,
                                  "call_assigned": 1, "chat_unassigned": 4}
    assert nonzero["organic"] == {"total": 1, "ai": 1, "ai_abandoned": 1}
    assert nonzero["(sin fuente)"] == {"total": 1, "no_ai": 1, "no_ai_active": 1, "chat": 1}


def test_lists(leads):
    assert [r.lead_id for r in details.new_leads_ranked(leads, AS_OF).collect()] == [11, 10, 23, 22]
    assert [r.lead_id for r in details.recent_handoffs(leads).collect()] == [21, 11, 14, 16]


def test_detail_defaults(leads):
    d = {r.lead_id: r for r in details.lead_detail(leads).collect()}
    assert d[10].probability == 50 and d[21].date_label is None and d[13].source == "(sin fuente)"
    assert d[17].source == "" and d[10].ref == "-" and d[10].closer == "(sin asignar)"
    assert d[14].status == "won" and d[10].status == "Activo" and d[10].stage == "(sin etapa)"


def test_periods_are_exploded_once_per_membership(leads):
    got = {(r.period, r.lead_id) for r in calendar.period_memberships(leads, AS_OF).collect()}
    flags = calendar.with_period_bounds(leads, AS_OF).collect()
    expected = {(name[3:], r.lead_id) for r in flags for name, v in r.asDict().items() if name.startswith("in_") and v}
    assert got == expected
    assert ("today", 11) in got and ("yesterday", 12) in got and ("trailing_7", 14) in got
    assert ("trailing_7", 15) not in got and ("trailing_21", 17) in got and ("month_open", 20) in got
