"""Hand-off waits against a brute-force computation over the collected rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlens.operators import velocity
from leadlens.plans import jobs
from leadlens.sources.tables import read_table


def test_time_to_handoff_matches_brute_force(spark, odd):
    leads = jobs.clean_leads(spark, odd)
    changes = read_table(spark, odd, "lead_changes")
    first = {}
    for r in changes.filter("op = 'upsert' AND was_handed_off").select("lead_id", "changed_at").collect():
        if r.lead_id not in first or r.changed_at < first[r.lead_id]:
            first[r.lead_id] = r.changed_at
    groups = {}
    for r in leads.filter(F.col("first_contact_at").isNotNull()).select(
        "lead_id", F.trunc("day", "MM").alias("month"), "source_label", "first_contact_at"
    ).collect():
        if r.lead_id in first:
            hours = (first[r.lead_id] - r.first_contact_at).total_seconds() / 3600
            groups.setdefault((r.month, r.source_label), []).append(hours)
    got = {(r.month, r.source): r for r in velocity.time_to_handoff(leads, changes).collect()}
    assert set(got) == set(groups)
    for key, waits in groups.items():
        row = got[key]
        assert row.handed_off == len(waits)
        assert row.within_24h == sum(1 for w in waits if 0 <= w <= 24)
        assert row.before_first_contact == sum(1 for w in waits if w < 0)
        xs = sorted(waits)
        for q, v in ((0.5, row.median_hours), (0.9, row.p90_hours)):
            assert min(xs) - 1e-6 <= v <= max(xs) + 1e-6
            below = sum(1 for x in xs if x < v - 1e-9)
            at_most = sum(1 for x in xs if x <= v + 1e-9)
            assert below - 1 <= q * len(xs) <= at_most + 1
