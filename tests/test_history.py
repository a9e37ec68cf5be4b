"""Lead history on made-up changes: deletes, ties, repeats, unknown leads and late arrivals."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from leads_fixture import BASE, at
from leadlens.operators import changes as merging
from leadlens.operators import history
from leadlens.plans import jobs
from leadlens.sources.runs import newest_run
from leadlens.sources.tables import CHANGE_COLUMNS, LEAD_SCHEMA, struct_schema


def lead_table(spark, contacts):
    rows = [{**BASE, "last_activity_at": None, "lead_id": i, "odoo_stage": "stored", "first_contact_at": t} for i, t in contacts.items()]
    return spark.createDataFrame([tuple(r[f.name] for f in LEAD_SCHEMA.fields) for r in rows], LEAD_SCHEMA)


def feed(spark, rows):
    names = [n for n, _ in CHANGE_COLUMNS]
    full = [{**dict.fromkeys(names), "ingested_at": at(4, 1, 0), **r} for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], struct_schema(CHANGE_COLUMNS))


def change(change_id, lead_id, when, stage, **more):
    op = {"op": "delete"} if stage == "delete" else {"op": "upsert", "odoo_stage": stage}
    return {"change_id": change_id, "lead_id": lead_id, "changed_at": when, **op, **more}


CONTACTS = {1: at(3, 1, 12), 2: at(3, 2, 12), 3: None, 4: at(3, 3, 12)}
CHANGES = [
    change(11, 1, at(3, 4, 10), "new"), change(12, 1, at(3, 4, 10), "called"),  # of two at one instant the greater id counts
    change(13, 1, at(3, 5, 10), "called"), change(14, 1, at(3, 6, 16), "sold", was_handed_off=True),
    change(21, 2, at(3, 5, 10), None), change(22, 2, at(3, 6, 10), "delete"), change(23, 2, at(3, 8, 10), "new"), change(24, 2, at(3, 9, 22), "delete"),
    change(91, 9, at(3, 5, 10), "no such lead"),
]


def utc(t):
    return t and t.replace(tzinfo=None)


def test_states_with_the_time_they_held(spark):
    leads = lead_table(spark, CONTACTS)
    rows = CHANGES * 2
    random.Random(1).shuffle(rows)
    found = history.lead_state_history(leads, feed(spark, rows)).select("lead_id", "valid_from", "valid_to", "change_id", "odoo_stage")
    expected = [
        (1, at(3, 4, 10), at(3, 5, 10), 12, "called"), (1, at(3, 5, 10), at(3, 6, 16), 13, "called"), (1, at(3, 6, 16), None, 14, "sold"),
        (2, at(3, 5, 10), at(3, 6, 10), 21, None), (2, at(3, 8, 10), at(3, 9, 22), 23, "new"),
        (3, None, None, None, "stored"), (4, at(3, 3, 12), None, None, "stored"),
    ]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([(i, utc(a), utc(b), c, s) for i, a, b, c, s in expected], key=repr)


def test_moves_between_stages(spark):
    found = history.stage_moves(history.lead_state_history(lead_table(spark, CONTACTS), feed(spark, CHANGES)))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("called", "sold", 1, 1, 0, 54.0), ("sold", None, 1, 1, 1, None), ("(sin etapa)", None, 1, 1, 0, None),
        ("new", None, 1, 1, 0, None), ("stored", None, 2, 2, 2, None),
    ], key=repr)


def test_reports_on_past_days(spark):
    periods = history.lead_periods(lead_table(spark, CONTACTS), feed(spark, CHANGES))
    start, end = dt.date(2026, 3, 1), dt.date(2026, 3, 10)
    daily = {r.day.day: (r.leads, r.active, r.handed_off, r.unknown) for r in history.funnel_history_daily(periods, start, end).collect()}
    assert daily == {
        1: (2, 1, 0, 1), 2: (3, 1, 0, 2), 3: (4, 2, 0, 2), 4: (4, 3, 0, 1), 5: (4, 4, 0, 0),
        6: (3, 3, 1, 0), 7: (3, 3, 1, 0), 8: (4, 4, 1, 0), 9: (3, 3, 1, 0), 10: (3, 3, 1, 0),
    }
    past = {r.as_of.day: (r.today_leads, r.mtd_leads, r.mtd_handed_off, r.unknown) for r in history.headline_kpis_as_of(periods, start, end).collect()}
    assert past[1] == (1, 1, 0, 1) and past[3] == (1, 3, 0, 2) and past[4] == (0, 3, 0, 1)
    assert past[6] == (0, 2, 0, 0)  # the report is made at 15:00, before the hand-off at 16:00
    assert past[7] == (0, 2, 1, 0) and past[9] == (0, 3, 1, 0) and past[10] == (0, 2, 1, 0)


def test_open_periods_are_the_current_leads(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="leadlens-history-"), "states")
    first = sorted(map(tuple, jobs.lead_state_history(spark, sf01, out).collect()), key=repr)
    again = sorted(map(tuple, jobs.lead_state_history(spark, sf01, out).collect()), key=repr)
    stored = spark.read.parquet(newest_run(spark, out))
    assert first == again == sorted(map(tuple, stored.collect()), key=repr)
    columns = ["lead_id", *merging.MUTABLE_COLUMNS]
    rows = lambda df: sorted(map(tuple, df.select(*columns).collect()), key=repr)
    assert rows(stored.filter("valid_to is null")) == rows(jobs.current_leads(spark, sf01))
