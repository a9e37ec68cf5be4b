"""Derived report metrics: period deltas, funnel shares and key findings.

These run on the one-row aggregates (or on published documents), so they
cost nothing next to the scans that feed them. Percentages follow the page's
rounding: divide, multiply by 100, add 0.5 and floor, in doubles.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X
from leadlens.operators.calendar import period_bounds

# (comparison, metric, current column, previous column) of the page's cards.
DELTA_ROWS = (
    ("day", "leads", "today_leads", "yesterday_leads"),
    ("day", "active", "today_active", "yesterday_active"),
    ("day", "handed_off", "today_handed_off", "yesterday_handed_off"),
    ("day", "abandoned", "today_abandoned", "yesterday_abandoned"),
    ("day", "calls", "today_calls", "yesterday_calls"),
    ("day", "chats", "today_chats", "yesterday_chats"),
    ("month", "leads", "mtd_leads", "prev_month_leads"),
    ("month", "handed_off", "mtd_handed_off", "prev_month_handed_off"),
    ("month", "calls", "mtd_calls", "prev_month_calls"),
    ("month", "chats", "mtd_chats", "prev_month_chats"),
)

# Measures for which going up is bad news.
UP_IS_BAD = ("abandoned",)


def delta_columns(current: Column, previous: Column, metric: Column) -> dict[str, Column]:
    """pct_change, direction and sentiment of one comparison.

    A zero baseline has no percentage: 'new' when the current value is
    positive (always good news), otherwise 'flat'.
    """
    cur = F.coalesce(current, F.lit(0)).cast("bigint")
    prev = F.coalesce(previous, F.lit(0)).cast("bigint")
    pct = F.when(prev != 0, X.rounded_pct(cur - prev, prev))
    direction = (
        F.when(prev == 0, F.when(cur > 0, F.lit("new")).otherwise(F.lit("flat")))
        .when(pct > 0, F.lit("up"))
        .when(pct < 0, F.lit("down"))
        .otherwise(F.lit("flat"))
    )
    up_bad = metric.isin(*UP_IS_BAD)
    sentiment = (
        F.when(direction == "new", F.lit("good"))
        .when(direction == "flat", F.lit("neutral"))
        .when(direction == "up", F.when(up_bad, F.lit("bad")).otherwise(F.lit("good")))
        .otherwise(F.when(up_bad, F.lit("good")).otherwise(F.lit("bad")))
    )
    return {"current": cur, "previous": prev, "pct_change": pct, "direction": direction, "sentiment": sentiment}


def unpivot_deltas(df: DataFrame, rows=DELTA_ROWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per comparison of a wide headline row (or per document)."""
    pairs = F.array(*[
        F.struct(
            F.lit(comp).alias("comparison"), F.lit(metric).alias("metric"),
            F.col(cur).cast("bigint").alias("cur"), F.col(prev).cast("bigint").alias("prev"),
        )
        for comp, metric, cur, prev in rows
    ])
    long = df.select(*keep, F.inline(pairs))
    d = delta_columns(F.col("cur"), F.col("prev"), F.col("metric"))
    return long.select(*keep, "comparison", "metric", *[v.alias(k) for k, v in d.items()])


def period_deltas(headline: DataFrame) -> DataFrame:
    """Today vs yesterday and month-to-date vs the full previous month."""
    return unpivot_deltas(headline)


FUNNEL_SHARE_ORDER = ("leads", "active", "handed_off", "won", "abandoned", "duplicate")


def funnel_shares(funnel: DataFrame) -> DataFrame:
    """Each stage as a rounded share of all leads, in display order; 0 with no leads."""
    rows = F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(s).alias("stage"), F.col(s).alias("leads"))
        for i, s in enumerate(FUNNEL_SHARE_ORDER)
    ])
    return funnel.select(F.col("leads").alias("_total"), F.inline(rows)).select(
        "position", "stage", "leads",
        F.coalesce(X.rounded_pct(F.col("leads"), F.col("_total")), F.lit(0)).cast("bigint").alias("pct"),
    )


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row.

    Union by name (missing columns as null) and take each column's only
    non-null value: no join, and empty frames simply contribute nulls.
    """
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in merged.columns])


def key_findings_from_leads(leads: DataFrame, as_of: dt.date, paid_source: str = C.PAID_SOURCE, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The lead-side findings in one aggregate pass over clean leads.

    The paid share's denominator is the sum of all source totals, which is
    the clean lead count; called and assigned are the seven-day flow totals,
    while active is all-time, as the report states them.
    """
    paid = X.count_where(F.col("source_label") == F.lit(paid_source))
    in_flow = period_bounds(as_of)["trailing_7"].contains(F.col("day"))
    active = X.is_active()
    calls = X.zero_if_null("outbound_call_count")
    leads_n = F.count("*")
    share_denominator = F.when(leads_n == 0, F.lit(1)).otherwise(leads_n)
    return leads.agg(
        paid.alias("paid_leads"),
        F.coalesce(X.rounded_pct(paid, share_denominator), F.lit(0)).alias("paid_share"),
        X.count_where(active).alias("active_all_time"),
        X.count_where(in_flow & active & (calls > 0)).alias("called_7d"),
        X.count_where(in_flow & active & (F.col("was_handed_off") == F.lit(True))).alias("assigned_7d"),
        F.coalesce(X.rounded_pct(X.count_where(X.is_abandoned()), leads_n), F.lit(0)).alias("abandonment_pct"),
        X.count_where(F.col("odoo_probability") >= 50.0).alias("hot_50"),
        X.count_where(F.col("odoo_probability") >= 70.0).alias("hot_70"),
        X.count_where(F.col("odoo_won")).alias("won"),
    )


KEY_FINDINGS_COLUMNS = (
    "paid_share", "active_all_time", "called_7d", "assigned_7d", "abandonment_pct",
    "hot_50", "hot_70", "cost_per_lead", "won",
)


def key_findings(lead_findings: DataFrame, spend: DataFrame, paid_source: str = C.PAID_SOURCE) -> DataFrame:
    """The nine numbers behind the report's findings, in one row.

    The paid source's leads are among the findings, so its cost per lead needs
    only its resolved spend and no second look at the leads.
    """
    paid = spend.filter(F.col("source") == F.lit(paid_source)).select("spend")
    row = combine_rows(lead_findings, paid)
    cost = X.money(F.try_divide(F.col("spend"), F.col("paid_leads")))
    return row.select(
        *[F.col(c).cast("bigint").alias(c) for c in KEY_FINDINGS_COLUMNS[:7]],
        F.coalesce(cost, F.lit(0)).cast("decimal(18,2)").alias("cost_per_lead"),
        F.col("won").cast("bigint"),
    )
