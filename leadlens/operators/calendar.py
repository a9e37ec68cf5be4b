"""Local-day assignment and the eight reporting periods around a reporting day.

The periods are computed once on the driver from the reporting day (a few
date literals), so every filter is a constant comparison that Catalyst folds;
no one-row calendar table has to be joined to the leads.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X

PERIODS = (
    "today",
    "yesterday",
    "mtd",
    "prev_month",
    "prev_month_same_span",
    "month_open",
    "trailing_21",
    "trailing_7",
)


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift by whole months, clamping to the end of a shorter month."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


@dataclass(frozen=True)
class Period:
    name: str
    lo: dt.date
    hi: dt.date | None  # None: no upper bound, later days included

    def contains(self, day: Column) -> Column:
        cond = day >= F.lit(self.lo)
        if self.hi is not None:
            cond = cond & (day <= F.lit(self.hi))
        return cond


def period_bounds(as_of: dt.date, trend_days: int = C.TREND_DAYS, flow_days: int = C.FLOW_DAYS) -> dict[str, Period]:
    """Inclusive local-day bounds of every reporting period for one day."""
    month_start = as_of.replace(day=1)
    prev_start = add_months(month_start, -1)
    one = dt.timedelta(days=1)
    spans = {
        "today": (as_of, as_of),
        "yesterday": (as_of - one, as_of - one),
        "mtd": (month_start, as_of),
        "prev_month": (prev_start, month_start - one),
        "prev_month_same_span": (prev_start, add_months(as_of, -1)),
        "month_open": (month_start, None),
        "trailing_21": (as_of - dt.timedelta(days=trend_days - 1), None),
        "trailing_7": (as_of - dt.timedelta(days=flow_days - 1), None),
    }
    return {k: Period(k, lo, hi) for k, (lo, hi) in spans.items()}


def with_local_day(df: DataFrame, tz: str = C.REPORT_ZONE, col: str = "first_contact_at", name: str = "day") -> DataFrame:
    """Add the calendar day of first contact in the reporting zone."""
    return df.withColumn(name, X.local_day(col, tz))


def restrict_to_days(df: DataFrame, lo: dt.date | None, hi: dt.date | None, tz: str = C.REPORT_ZONE, day: str = "day") -> DataFrame:
    """Keep rows whose local day lies in [lo, hi], with a pushed-down instant bound."""
    cond = X.instant_bounds("first_contact_at", lo, hi, tz)
    if lo is not None:
        cond = cond & (F.col(day) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(day) <= F.lit(hi))
    return df.filter(cond)


def filter_period(leads: DataFrame, period: str, as_of: dt.date, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Rows of one reporting period; `leads` must carry the local `day`."""
    p = period_bounds(as_of)[period]
    return restrict_to_days(leads, p.lo, p.hi, tz)


def period_flags(as_of: dt.date, day: str = "day") -> dict[str, Column]:
    """One non-null membership flag per period; a null day is in none."""
    d = F.col(day)
    return {name: F.coalesce(p.contains(d), F.lit(False)) for name, p in period_bounds(as_of).items()}


def with_period_bounds(leads: DataFrame, as_of: dt.date) -> DataFrame:
    """lead_id, day and the eight in_<period> flags for one reporting day."""
    flags = period_flags(as_of)
    return leads.select("lead_id", "day", *[v.alias(f"in_{k}") for k, v in flags.items()])


def period_memberships(leads: DataFrame, as_of: dt.date, tz: str = C.REPORT_ZONE) -> DataFrame:
    """One (period, lead_id) row per period a lead falls in.

    A single pass: each lead's matching period names are exploded, instead of
    scanning the leads once per period and unioning.
    """
    flags = period_flags(as_of)
    names = F.array(*[F.when(v, F.lit(k)) for k, v in flags.items()])
    earliest = min(p.lo for p in period_bounds(as_of).values())
    return (
        restrict_to_days(leads, earliest, None, tz)
        .select(F.explode(F.filter(names, lambda n: n.isNotNull())).alias("period"), "lead_id")
    )
