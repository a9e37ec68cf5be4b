"""Ad spend: current lifetime spend per source, cost per lead, daily spend.

The payload table is small next to the leads and every spend frame here is
aggregated to one row per campaign, source or month before it meets lead
counts, which are themselves aggregated per source first. Joins therefore
pair small aggregates; Spark's size-based broadcast choice applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X
from leadlens.sources.spend import spend_from_payloads


def latest_valid_per_campaign(payloads: DataFrame, fetched_before=None) -> DataFrame:
    """Per campaign, its valid fetch with the greatest (fetched_at, fetch_id).

    A max over a struct is an ordinary partial aggregate, so repeated rows
    and a campaign with most of the fetches cost nothing extra.
    """
    spend = spend_from_payloads(payloads).filter(F.col("spend").isNotNull())
    if fetched_before is not None:
        spend = spend.filter(F.col("fetched_at") < F.lit(fetched_before))
    latest = spend.groupBy("campaign_id").agg(
        F.max(F.struct("fetched_at", "fetch_id", "source", "spend")).alias("w")
    )
    return latest.select(
        "campaign_id", F.col("w.source").alias("source"), F.col("w.fetch_id").alias("fetch_id"),
        F.col("w.fetched_at").alias("fetched_at"), F.col("w.spend").alias("spend"),
    )


def resolve_spend(payloads: DataFrame, fallback: DataFrame, as_of: dt.date, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Each source's current lifetime spend: live when any valid payload, else fallback.

    Live spend counts payloads fetched up to the end of local day as_of and
    sums the latest value of each of the source's campaigns; it is dated
    as_of and wins even when it is zero. Otherwise the manually entered
    amount is used with its own date.
    """
    end_of_day = X.day_start_utc(as_of + dt.timedelta(days=1), tz)
    live = (
        latest_valid_per_campaign(payloads, end_of_day)
        .groupBy("source")
        .agg(F.sum("spend").cast("decimal(18,2)").alias("live_spend"))
    )
    manual = fallback.select("source", F.col("spend").alias("fallback_spend"), F.col("updated").alias("fallback_updated"))
    joined = live.join(manual, "source", "full")
    has_live = F.col("live_spend").isNotNull()
    return joined.select(
        "source",
        F.when(has_live, F.col("live_spend")).otherwise(F.col("fallback_spend")).cast("decimal(18,2)").alias("spend"),
        F.when(has_live, F.lit(as_of)).otherwise(F.col("fallback_updated")).alias("updated"),
        has_live.alias("is_live"),
    )


def leads_per_stored_source(clean: DataFrame) -> DataFrame:
    """All-time clean leads per source value exactly as stored (small)."""
    return clean.filter(F.col("source").isNotNull()).groupBy("source").agg(F.count("*").alias("leads"))


def cost_per_lead(spend: DataFrame, clean: DataFrame) -> DataFrame:
    """Resolved spend over the source's all-time clean leads, to cents.

    Sources match exactly; a source with spend but no leads gets 0 leads and
    a cost of 0.00 rather than a division error.
    """
    return cost_per_lead_from_counts(spend, leads_per_stored_source(clean))


def cost_per_lead_from_counts(spend: DataFrame, counts: DataFrame) -> DataFrame:
    """cost_per_lead with lead counts already aggregated per source (source, leads)."""
    joined = spend.join(counts, "source", "left")
    leads = F.coalesce(F.col("leads"), F.lit(0)).cast("bigint")
    cpl = F.coalesce(X.money(F.try_divide(F.col("spend"), leads)), F.lit(0).cast("decimal(18,2)"))
    return joined.select("source", "spend", "updated", leads.alias("leads"), cpl.alias("cpl"), "is_live")


def campaign_daily_spend(payloads: DataFrame, tz: str = C.REPORT_ZONE) -> DataFrame:
    """One lifetime figure and one increment per (campaign, local fetch day).

    The day's figure is its latest valid fetch; the increment subtracts the
    campaign's previous day that has a figure. Rows are reduced to one per
    campaign and day before the per-campaign window, so the window only
    orders days, never raw fetches.
    """
    parsed = spend_from_payloads(payloads).withColumn("day", X.local_day("fetched_at", tz))
    valid = F.col("spend").isNotNull()
    per_day = parsed.groupBy("campaign_id", "day").agg(
        F.max(F.when(valid, F.struct("fetched_at", "fetch_id", "source", "spend"))).alias("w"),
        F.count_distinct("fetch_id").alias("fetches"),
    ).filter(F.col("w").isNotNull())
    w = Window.partitionBy("campaign_id").orderBy("day")
    lifetime = F.col("w.spend")
    return per_day.select(
        "campaign_id", "day", F.col("w.source").alias("source"),
        lifetime.cast("decimal(18,2)").alias("lifetime"),
        (lifetime - F.lag(lifetime).over(w)).cast("decimal(18,2)").alias("daily_spend"),
        "fetches",
    )


def monthly_cost_per_lead(daily_spend: DataFrame, clean_with_day: DataFrame) -> DataFrame:
    """Spend per (local month, source) against that month's clean leads.

    Both sides are aggregated to (month, source) before the join. The cost
    is null when the month has no leads of that source.
    """
    spend = daily_spend.groupBy(X.local_month("day").alias("month"), "source").agg(
        F.coalesce(F.sum("daily_spend"), F.lit(0)).cast("decimal(18,2)").alias("spend")
    )
    leads = (
        clean_with_day.filter(F.col("day").isNotNull() & F.col("source").isNotNull())
        .groupBy(X.local_month("day").alias("month"), "source")
        .agg(F.count("*").alias("leads"))
    )
    joined = spend.join(leads, ["month", "source"], "left")
    n = F.coalesce(F.col("leads"), F.lit(0)).cast("bigint")
    return joined.select(
        "month", "source", "spend", n.alias("leads"), X.money(F.try_divide(F.col("spend"), n)).alias("cpl")
    )
