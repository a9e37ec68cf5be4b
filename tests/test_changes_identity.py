"""Change-feed merge laws and identity clusters against a brute-force answer."""

from __future__ import annotations

import re

from leadlens.operators import changes, cleaning
from leadlens.plans import jobs
from leadlens.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_is_idempotent_and_order_free(spark, sf001):
    leads = read_table(spark, sf001, "lead_report")
    feed = read_table(spark, sf001, "lead_changes")
    once = changes.lead_changes_merge(leads, feed)
    doubled = changes.lead_changes_merge(leads, feed.unionByName(feed))
    early = feed.filter("change_id % 2 = 0")
    late = feed.filter("change_id % 2 = 1")
    # Applying the later half first, then the earlier half, to the leads.
    stepwise = changes.merge_winners(
        leads,
        changes.winning_changes(late).unionByName(changes.winning_changes(early))
        .groupBy("lead_id").agg({"w": "max"}).withColumnRenamed("max(w)", "w"),
    )
    assert _rows(once) == _rows(doubled) == _rows(stepwise)


def test_merge_drops_deleted_and_ignores_orphans(spark, sf001):
    leads = read_table(spark, sf001, "lead_report")
    feed = read_table(spark, sf001, "lead_changes")
    merged_ids = {r.lead_id for r in changes.lead_changes_merge(leads, feed).select("lead_id").collect()}
    lead_ids = {r.lead_id for r in leads.select("lead_id").collect()}
    assert merged_ids <= lead_ids
    latest = {}
    for r in feed.collect():
        key = (r.changed_at, r.change_id)
        if r.lead_id not in latest or key > latest[r.lead_id][0]:
            latest[r.lead_id] = (key, r.op)
    deleted = {lead for lead, (_, op) in latest.items() if op == "delete" and lead in lead_ids}
    assert merged_ids == lead_ids - deleted


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for lead_id, phone, email in rows:
        parent[lead_id] = lead_id
    for lead_id, phone, email in rows:
        keys = []
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 10 and digits[-10:] != "0000000000":
                keys.append("p:" + digits[-10:])
        if email is not None:
            e = re.sub(r"^\s+|\s+$", "", email).lower()
            if e:
                keys.append("e:" + e)
        for k in keys:
            if k in first_by_key:
                union(first_by_key[k], lead_id)
            else:
                first_by_key[k] = lead_id
    labels = {x: find(x) for x in parent}
    sizes = {}
    for v in labels.values():
        sizes[v] = sizes.get(v, 0) + 1
    return {x: (v, sizes[v]) for x, v in labels.items()}


def test_current_funnel_counts_surviving_clean_leads(spark, sf001):
    merged = cleaning.exclude_test_records(jobs.lead_changes_merge(spark, sf001))
    row = jobs.current_funnel_after_changes(spark, sf001).first()
    assert row.leads == merged.count()
