"""Persons, dealing and published personal data against plain computations on made-up leads."""

from __future__ import annotations

import heapq
import json
import random
from collections import Counter, defaultdict

from leads_fixture import BASE, at
from leadlens.operators import dealing
from leadlens.plans import jobs
from leadlens.sources.tables import LEAD_SCHEMA


def made_up(spark, changes):
    rows = [{**BASE, "last_activity_at": None, "lead_id": i, **over} for i, over in enumerate(changes, 1)]
    return spark.createDataFrame([tuple(r[f.name] for f in LEAD_SCHEMA.fields) for r in rows], LEAD_SCHEMA)


def _persons(spark, folder):
    people = defaultdict(list)
    cluster = {r.lead_id: r.cluster_id for r in jobs.lead_identity_clusters(spark, folder).collect()}
    for r in jobs.clean_leads(spark, folder).collect():
        people[cluster[r.lead_id]].append(r)
    for leads in people.values():
        leads.sort(key=lambda r: (r.first_contact_at is None, r.first_contact_at, r.lead_id) if r.first_contact_at else (True, at(1, 1, 0).replace(tzinfo=None), r.lead_id))
    return people


def test_first_touch_and_master_records(spark, sf01, odd):
    for folder in (sf01, odd):
        people = _persons(spark, folder)
        expected = Counter()
        for leads in people.values():
            key = leads[0].source_label, next((r.source_label for r in leads if r.odoo_won), None)
            expected.update({(key, "persons"): 1, (key, "leads"): len(leads), (key, "handed_off"): any(r.was_handed_off for r in leads)})
        got = jobs.first_touch_sales(spark, folder).collect()
        assert {(r.first_source, r.won_source) for r in got} == {k for k, _ in expected}
        for r in got:
            assert (r.persons, r.leads, r.handed_off) == tuple(expected[(r.first_source, r.won_source), m] for m in ("persons", "leads", "handed_off"))

        master = {r.customer_id: r for r in jobs.customer_master(spark, folder).collect()}
        assert master.keys() == people.keys()
        for person, leads in people.items():
            r, newest = master[person], sorted(leads, key=lambda x: (x.first_contact_at is not None, x.first_contact_at or 0, x.lead_id) if x.first_contact_at else (False, 0, x.lead_id))[::-1]
            assert r.name == next((x.customer_name.strip(" ") for x in newest if (x.customer_name or "").strip(" ")), None)
            assert r.email == next((x.customer_email.strip().lower() for x in newest if (x.customer_email or "").strip()), None)
            assert r.first_contact_at == min((x.first_contact_at for x in leads if x.first_contact_at), default=None)
            assert r.last_activity_at == max((x.last_activity_at for x in leads if x.last_activity_at), default=None)
            assert (r.leads, r.won) == (len(leads), sum(bool(x.odoo_won) for x in leads))
            assert r.closers == len({x.odoo_salesperson for x in leads if x.disposition is None and x.was_handed_off and x.odoo_salesperson})


def _one_large_customer(spark, tmp_path, monkeypatch):
    """A folder of made-up leads: 300 from one customer, of which the 200th was won, and 20 from customers of their own."""
    monkeypatch.setattr("leadlens.functions.joins.CROWDED", 50)
    one = {"customer_email": "desk@example.org", "source": "web"}
    changes = [{**one, "source": "walk_in", "odoo_won": True} if i == 199 else one for i in range(300)]
    changes += [{"customer_email": f"own{i}@example.org", "source": "web"} for i in range(20)]
    made_up(spark, [{"customer_phone": "998", "odoo_won": False, "was_handed_off": False, **c} for c in changes]).write.parquet(str(tmp_path / "lead_report.parquet"))
    return str(tmp_path)


def test_master_record_of_a_large_customer(spark, by_key, tmp_path, monkeypatch):
    got = jobs.customer_master(spark, _one_large_customer(spark, tmp_path, monkeypatch)).collect()
    assert {r.customer_id: (r.leads, r.won, r.email) for r in got} == {
        1: (300, 1, "desk@example.org"), **{301 + i: (1, 0, f"own{i}@example.org") for i in range(20)}
    }


def test_first_touch_of_a_large_customer(spark, by_key, tmp_path, monkeypatch):
    got = jobs.first_touch_sales(spark, _one_large_customer(spark, tmp_path, monkeypatch)).collect()
    assert sorted((r.won_source is not None, r.persons, r.leads, r.handed_off) for r in got) == [(False, 20, 20, 0), (True, 1, 300, 0)]


def test_dealing_is_one_after_another(spark, monkeypatch):
    monkeypatch.setattr(dealing, "PLACES", 4)
    rng = random.Random(6)
    for closers, waiting in (({}, 3), ({"Zoe": 2}, 25), ({c: rng.randrange(1, 15) for c in "BADCéE"}, 40), ({"A": 9, "B": 1}, 3), ({"A": 1}, 0)):
        owned = [{"was_handed_off": True, "odoo_salesperson": c} for c, n in closers.items() for _ in range(n)]
        free = [{"was_handed_off": True, "odoo_salesperson": rng.choice([None, ""]), "odoo_probability": rng.choice([None, 10.0, 20.0])} for _ in range(waiting)]
        leads = made_up(spark, [*owned, *free, {"was_handed_off": None}, {"was_handed_off": True, "disposition": "lost"}])
        heap, order = [(n, c.encode(), c) for c, n in closers.items()], []
        heapq.heapify(heap)
        for i, lead in sorted(enumerate(free, len(owned) + 1), key=lambda x: (-(x[1]["odoo_probability"] or -1), x[0])):
            load, code, closer = heapq.heappop(heap) if heap else (None, None, None)
            if closer:
                heapq.heappush(heap, (load + 1, code, closer))
            order.append((len(order) + 1, i, closer, closer and load + 1))
        assert sorted(map(tuple, dealing.deal_unassigned_handoffs(leads).collect())) == order
