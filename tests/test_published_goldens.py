"""Derived page metrics on the aggregate figures of one published report.

Only aggregate numbers of that report are used (no lead rows); the expected
values are what the page showed for them.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadlens.functions import columns as X
from leadlens.operators import flow, metrics, spend

FLOW_ROWS = [
    # source, total, ai, no_ai, ai_active, ai_abandoned, ai_duplicate, no_ai_active, no_ai_abandoned,
    # no_ai_duplicate, call, chat, call_assigned, call_unassigned, chat_assigned, chat_unassigned
    ("meta_ad", 41, 41, 0, 21, 18, 2, 0, 0, 0, 9, 12, 9, 0, 3, 9),
    ("organic", 2, 2, 0, 1, 1, 0, 0, 0, 0, 0, 1, 0, 0, 0, 1),
]


@pytest.fixture(scope="module")
def flow_rows(spark):
    return spark.createDataFrame(FLOW_ROWS, ["source", *flow.FLOW_COUNTS])


def test_period_deltas(spark):
    head = spark.createDataFrame([{
        "today_leads": 2, "yesterday_leads": 11, "today_active": 2, "yesterday_active": 11,
        "today_handed_off": 0, "yesterday_handed_off": 3, "today_calls": 0, "yesterday_calls": 5,
        "today_chats": 2, "yesterday_chats": 13, "today_abandoned": 0, "yesterday_abandoned": 0,
        "mtd_leads": 181, "prev_month_leads": 3, "mtd_handed_off": 53, "prev_month_handed_off": 0,
        "mtd_calls": 306, "prev_month_calls": 0, "mtd_chats": 269, "prev_month_chats": 3,
    }])
    got = {(r.comparison, r.metric): (r.pct_change, r.direction, r.sentiment)
           for r in metrics.period_deltas(head).collect()}
    assert got[("day", "leads")] == (-82, "down", "bad")
    assert got[("day", "active")] == (-82, "down", "bad")
    assert got[("day", "handed_off")] == (-100, "down", "bad")
    assert got[("day", "calls")] == (-100, "down", "bad")
    assert got[("day", "chats")] == (-85, "down", "bad")
    assert got[("day", "abandoned")] == (None, "flat", "neutral")
    assert got[("month", "leads")] == (5933, "up", "good")
    assert got[("month", "handed_off")] == (None, "new", "good")
    assert got[("month", "calls")] == (None, "new", "good")
    assert got[("month", "chats")] == (8867, "up", "good")


def test_abandonment_falling_is_good_news(spark):
    head = spark.createDataFrame([{f"{p}_{m}": 1 for p in ("today", "yesterday", "mtd", "prev_month")
                                   for m in ("leads", "active", "handed_off", "calls", "chats", "abandoned")}])
    head = head.withColumn("today_abandoned", F.lit(1)).withColumn("yesterday_abandoned", F.lit(8))
    row = [r for r in metrics.period_deltas(head).collect() if r.metric == "abandoned"][0]
    # (1 - 8) / 8 * 100 = -87.5, and halves round toward +infinity.
    assert (row.pct_change, row.direction, row.sentiment) == (-87, "down", "good")


def test_funnel_shares(spark):
    funnel = spark.createDataFrame([(991, 230, 611, 98, 303, 6)],
                                   ["leads", "active", "abandoned", "duplicate", "handed_off", "won"])
    got = [(r.stage, r.pct) for r in metrics.funnel_shares(funnel).orderBy("position").collect()]
    assert got == [("leads", 100), ("active", 23), ("handed_off", 31), ("won", 1), ("abandoned", 62), ("duplicate", 10)]


def test_flow_totals_nodes_and_edges(flow_rows):
    assert tuple(flow.flow_totals(flow_rows).first()) == (9, 12)
    nodes = flow.flow_nodes(flow_rows).groupBy("source").count().collect()
    edges = flow.flow_edges(flow_rows).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in nodes} == {"meta_ad": 9, "organic": 6}
    assert {r.source: r["count"] for r in edges} == {"meta_ad": 9, "organic": 5}


def test_cost_per_lead(spark):
    spent = spark.createDataFrame([("meta_ad", Decimal("6954.91"), None, False)],
                                  "source string, spend decimal(18,2), updated date, is_live boolean")
    counts = spark.createDataFrame([("meta_ad", 964)], "source string, leads bigint")
    row = spend.cost_per_lead_from_counts(spent, counts).first()
    assert row.cpl == Decimal("7.21") and row.leads == 964


def test_rounding_divides_before_multiplying(spark):
    row = spark.range(1).select(
        X.rounded_pct(F.lit(29), F.lit(200)).alias("a"),
        X.rounded_pct(F.lit(-25), F.lit(200)).alias("b"),
        X.rounded_pct(F.lit(611), F.lit(991)).alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == (14, -12, 62)
