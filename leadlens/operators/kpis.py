"""Period KPIs by local first-contact day (cohort measures).

Calls, chats and hand-offs belong to the lead's first-contact day, not to the
day they happened. Every measure is a conditional count or sum inside one
aggregate, so each query is one scan with partial (map-side) aggregation and
a single tiny final merge; empty periods give zeros, never nulls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X
from leadlens.operators.calendar import period_bounds, restrict_to_days

DAY_MEASURES = ("leads", "active", "handed_off", "calls", "chats", "abandoned")
MONTH_MEASURES = ("leads", "handed_off", "calls", "chats")


def measure_columns(in_period: Column, names=DAY_MEASURES) -> dict[str, Column]:
    """Conditional aggregates of one period over prepared leads."""
    defs = {
        "leads": lambda: X.count_where(in_period),
        "active": lambda: X.count_where(in_period & X.is_active()),
        "handed_off": lambda: X.count_where(in_period & X.is_true("was_handed_off")),
        "calls": lambda: X.sum_where(in_period, F.col("outbound_call_count")),
        "chats": lambda: X.sum_where(in_period, F.col("conversation_count")),
        "abandoned": lambda: X.count_where(in_period & X.is_abandoned()),
        "won": lambda: X.count_where(in_period & X.is_true("odoo_won")),
    }
    return {n: defs[n]() for n in names}


def _period_aggs(prefix: str, cond: Column, names) -> list[Column]:
    return [v.alias(f"{prefix}{k}") for k, v in measure_columns(cond, names).items()]


def day_kpis(leads: DataFrame, as_of: dt.date, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Six measures for the reporting day and the day before, as two rows."""
    p = period_bounds(as_of)
    day = F.col("day")
    scoped = restrict_to_days(leads, p["yesterday"].lo, p["today"].hi, tz)
    totals = scoped.agg(
        *_period_aggs("today_", p["today"].contains(day), DAY_MEASURES),
        *_period_aggs("yesterday_", p["yesterday"].contains(day), DAY_MEASURES),
    )
    rows = [
        F.struct(F.lit(period).alias("period"), *[F.col(f"{period}_{m}").alias(m) for m in DAY_MEASURES])
        for period in ("today", "yesterday")
    ]
    return totals.select(F.inline(F.array(*rows)))


def _one_period(leads: DataFrame, as_of: dt.date, period: str, names, tz: str) -> DataFrame:
    p = period_bounds(as_of)[period]
    scoped = restrict_to_days(leads, p.lo, p.hi, tz)
    return scoped.agg(*[v.alias(k) for k, v in measure_columns(p.contains(F.col("day")), names).items()])


def month_to_date_kpis(leads: DataFrame, as_of: dt.date, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Leads, hand-offs, calls and chats from the month's first day to as_of."""
    return _one_period(leads, as_of, "mtd", MONTH_MEASURES, tz)


def previous_month_kpis(leads: DataFrame, as_of: dt.date, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The same four measures over the whole previous calendar month."""
    return _one_period(leads, as_of, "prev_month", MONTH_MEASURES, tz)


def previous_month_same_span(leads: DataFrame, as_of: dt.date, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Leads of the previous month up to the same (clamped) day number."""
    return _one_period(leads, as_of, "prev_month_same_span", ("leads",), tz)


HEADLINE_COLUMNS = (
    ["today_label", "month_label", "prev_month_label"]
    + [f"today_{m}" for m in DAY_MEASURES]
    + [f"yesterday_{m}" for m in DAY_MEASURES]
    + [f"mtd_{m}" for m in MONTH_MEASURES]
    + [f"prev_month_{m}" for m in MONTH_MEASURES]
    + ["prev_month_same_span_leads"]
)


def headline_kpis(leads: DataFrame, as_of: dt.date, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Every headline measure for one reporting day in a single aggregate row.

    One row even for empty input (a global aggregate always returns a row).
    The scan is bounded to the previous month's first day through as_of.
    """
    p = period_bounds(as_of)
    day = F.col("day")
    scoped = restrict_to_days(leads, p["prev_month"].lo, as_of, tz)
    prev_month_first = p["prev_month"].lo
    aggs = (
        _period_aggs("today_", p["today"].contains(day), DAY_MEASURES)
        + _period_aggs("yesterday_", p["yesterday"].contains(day), DAY_MEASURES)
        + _period_aggs("mtd_", p["mtd"].contains(day), MONTH_MEASURES)
        + _period_aggs("prev_month_", p["prev_month"].contains(day), MONTH_MEASURES)
        + _period_aggs("prev_month_same_span_", p["prev_month_same_span"].contains(day), ("leads",))
    )
    return scoped.agg(*aggs).select(
        F.lit(as_of.strftime("%d/%m/%Y")).alias("today_label"),
        F.lit(as_of.strftime("%m/%Y")).alias("month_label"),
        F.lit(prev_month_first.strftime("%m/%Y")).alias("prev_month_label"),
        *HEADLINE_COLUMNS[3:],
    )


def daily_kpis_by_source(leads: DataFrame) -> DataFrame:
    """The six day measures for every (local day, source label) with leads."""
    everything = F.lit(True)
    return (
        leads.filter(F.col("day").isNotNull())
        .groupBy("day", F.col("source_label").alias("source"))
        .agg(*[v.alias(k) for k, v in measure_columns(everything, DAY_MEASURES).items()])
    )


def monthly_kpis(leads: DataFrame) -> DataFrame:
    """Per local month: leads, hand-offs, calls, chats and the change in leads.

    The month before is the row before, if that row is the calendar month
    before; this window runs over one row per month, not over leads.
    """
    everything = F.lit(True)
    months = (
        leads.filter(F.col("day").isNotNull())
        .groupBy(X.local_month("day").alias("month"))
        .agg(*[v.alias(k) for k, v in measure_columns(everything, MONTH_MEASURES).items()])
    )
    before = Window.orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return months.withColumn("prev_leads", F.when(follows, F.lag("leads").over(before))).select(
        "month",
        F.date_format("month", "MM/yyyy").alias("label"),
        *MONTH_MEASURES,
        X.rounded_pct(F.col("leads") - F.col("prev_leads"), F.col("prev_leads")).alias("leads_pct_change"),
    )


BACKFILL_COLUMNS = (
    "as_of", "today_leads", "today_handed_off", "yesterday_leads", "mtd_leads",
    "mtd_handed_off", "mtd_calls", "mtd_chats", "prev_month_leads", "prev_month_same_span_leads",
)


def reporting_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day in [start, end], generated in parallel."""
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("as_of"))


def daily_totals(leads: DataFrame) -> DataFrame:
    """Leads, hand-offs, calls and chats per local day (small: one row per day)."""
    everything = F.lit(True)
    return (
        leads.filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(*[v.alias(k) for k, v in measure_columns(everything, MONTH_MEASURES).items()])
    )


def headline_kpis_backfill(leads: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The headline measures as if the report had run on every day in [start, end].

    Leads are reduced to one row per day first. Each reporting day then needs
    only the days of its own month and of the previous month, so it is paired
    with those two month keys and joined to the daily totals on month: an
    equi-join of two small tables instead of a range join, followed by one
    conditional aggregate per reporting day. Days without leads give zeros.
    """
    spark = leads.sparkSession
    daily = daily_totals(leads).withColumn("month", X.local_month("day"))
    days = reporting_days(spark, start, end).withColumn("this_month", X.local_month("as_of"))
    keyed = days.select(
        "as_of", "this_month",
        F.explode(F.array(F.col("this_month"), F.add_months("this_month", -1))).alias("month"),
    )
    joined = keyed.join(daily, "month", "left")
    d, t = F.col("day"), F.col("as_of")
    this_month = F.col("month") == F.col("this_month")
    prev_month = F.col("month") == F.add_months(F.col("this_month"), -1)

    def total(cond: Column, value: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("bigint")

    return joined.groupBy("as_of").agg(
        total(d == t, "leads").alias("today_leads"),
        total(d == t, "handed_off").alias("today_handed_off"),
        total(d == F.date_sub(t, 1), "leads").alias("yesterday_leads"),
        total(this_month & (d <= t), "leads").alias("mtd_leads"),
        total(this_month & (d <= t), "handed_off").alias("mtd_handed_off"),
        total(this_month & (d <= t), "calls").alias("mtd_calls"),
        total(this_month & (d <= t), "chats").alias("mtd_chats"),
        total(prev_month, "leads").alias("prev_month_leads"),
        total(prev_month & (d <= F.add_months(t, -1)), "leads").alias("prev_month_same_span_leads"),
    )


def headline_totals(daily: DataFrame, *sums: str) -> DataFrame:
    """The 21 headline measures of every reporting day, from daily totals.

    `daily` has a row for each reporting day (as_of) and each local day that can
    count for it, with the DAY_MEASURES of that day; `sums` names further columns
    to add up. A reporting day without any day gives zeros.
    """
    d, t = F.col("day"), F.col("as_of")
    this_month = X.local_month("day") == X.local_month("as_of")
    prev_month = X.local_month("day") == F.add_months(X.local_month("as_of"), -1)
    periods = {
        "today_": (d == t, DAY_MEASURES), "yesterday_": (d == F.date_sub(t, 1), DAY_MEASURES),
        "mtd_": (this_month & (d <= t), MONTH_MEASURES), "prev_month_": (prev_month, MONTH_MEASURES),
        "prev_month_same_span_": (prev_month & (d <= F.add_months(t, -1)), ("leads",)),
    }
    totals = [X.sum_where(cond, F.col(m)).alias(f"{name}{m}") for name, (cond, measures) in periods.items() for m in measures]
    return daily.groupBy("as_of").agg(*totals, *[X.sum_where(F.lit(True), F.col(c)).alias(c) for c in sums])


def headline_kpis_on(leads: DataFrame, days: DataFrame) -> DataFrame:
    """The 21 headline measures for each reporting day in `days` (column as_of), over one table of prepared leads.

    Leads are reduced to one row per day first; each reporting day then meets the
    days of its own and of the previous month.
    """
    daily = leads.filter(F.col("day").isNotNull()).groupBy("day").agg(*[v.alias(k) for k, v in measure_columns(F.lit(True)).items()])
    this_month = X.local_month("as_of")
    keyed = days.select("as_of", F.explode(F.array(this_month, F.add_months(this_month, -1))).alias("month"))
    return headline_totals(keyed.join(daily.withColumn("month", X.local_month("day")), "month", "left"))
