"""Runnable jobs: each reads the tables from a folder and returns its result.

Every job takes (spark, tables_dir) plus keyword parameters whose defaults
reproduce the published report (reporting day, zone, list sizes). The folder
holds one Parquet table per name: lead_report, lead_changes,
spend_payloads, spend_fallback and report_snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leadlens import config as C
from leadlens.operators import (
    approx,
    attribution,
    calendar,
    changes,
    classify,
    cleaning,
    customers,
    dealing,
    details,
    flow,
    funnel,
    history,
    identity,
    kpis,
    metrics,
    spend,
    trend,
    velocity,
)
from leadlens.sources import privacy, reports, tables
from leadlens.sources import spend as spend_source
from leadlens.sources.runs import results_path, store

DateLike = dt.date | str | None


def raw_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead table as stored, typed by its declared schema."""
    return tables.read_leads(spark, tables_dir)


def clean_leads(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Clean leads with their local day and source label."""
    return classify.prepare_leads(cleaning.exclude_test_records(raw_leads(spark, tables_dir)), tz)


def _T(as_of: DateLike) -> dt.date:
    return C.as_date(as_of)


# Sources and cleaning -------------------------------------------------------

def scan_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lead table with its declared schema, values unchanged."""
    return raw_leads(spark, tables_dir)


def exclude_test_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead rows that pass the test-record rule, all columns unchanged."""
    return cleaning.exclude_test_records(raw_leads(spark, tables_dir))


def test_record_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Set apart the lead rows the test-record rule drops, flagged by the test that caught each."""
    path = output_dir or results_path(spark, "test_record_quarantine")
    return store(cleaning.test_record_quarantine(raw_leads(spark, tables_dir)), path)


def test_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows caught per test-record test, with the dropped and kept totals."""
    return cleaning.test_record_audit(raw_leads(spark, tables_dir))


def lead_data_quality(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Raw rows failing each of the eight data-quality checks."""
    return cleaning.lead_data_quality(raw_leads(spark, tables_dir), _T(as_of), tz)


# Calendar and classification -------------------------------------------------

def with_local_day(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Each clean lead's first-contact day in the reporting zone."""
    return clean_leads(spark, tables_dir, tz).select("lead_id", "first_contact_at", "day")


def filter_period(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """One (period, lead) row for every reporting period a clean lead falls in."""
    return calendar.period_memberships(clean_leads(spark, tables_dir, tz), _T(as_of), tz)


def with_period_bounds(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Each clean lead's local day and its membership flag for every reporting period."""
    return calendar.with_period_bounds(clean_leads(spark, tables_dir, tz), _T(as_of))


def classify_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean lead's funnel outcome and flow-graph bucket."""
    return classify.classify_disposition(exclude_test_records(spark, tables_dir))


def classify_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean lead's agent handling and, when active, its channel and assignment."""
    return classify.classify_engagement(exclude_test_records(spark, tables_dir))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean leads with missing counters as 0 and a missing source as the no-source label."""
    return classify.fill_defaults(exclude_test_records(spark, tables_dir))


def lead_detail(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Clean leads projected to the report's display columns, without customer identifiers."""
    return details.lead_detail(clean_leads(spark, tables_dir, tz))


# KPIs and trends ---------------------------------------------------------------

def day_kpis(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The six day measures for the reporting day and the day before."""
    return kpis.day_kpis(clean_leads(spark, tables_dir, tz), _T(as_of), tz)


def month_to_date_kpis(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Leads, hand-offs, calls and chats of the reporting month up to the reporting day."""
    return kpis.month_to_date_kpis(clean_leads(spark, tables_dir, tz), _T(as_of), tz)


def previous_month_kpis(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The same four measures over the whole previous calendar month."""
    return kpis.previous_month_kpis(clean_leads(spark, tables_dir, tz), _T(as_of), tz)


def previous_month_same_span(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Leads of the previous month up to the reporting day's day number."""
    return kpis.previous_month_same_span(clean_leads(spark, tables_dir, tz), _T(as_of), tz)


def headline_kpis(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Every headline measure and label of the reporting day in one row."""
    return kpis.headline_kpis(clean_leads(spark, tables_dir, tz), _T(as_of), tz)


def headline_kpis_backfill(
    spark: SparkSession, tables_dir: str,
    start: DateLike = "2025-06-01", end: DateLike = "2026-05-31", tz: str = C.REPORT_ZONE,
) -> DataFrame:
    """The headline measures as if the report had run on every day in [start, end]."""
    return kpis.headline_kpis_backfill(clean_leads(spark, tables_dir, tz), C.as_date(start), C.as_date(end))


def daily_kpis_by_source(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The six day measures for every local day and source label."""
    return kpis.daily_kpis_by_source(clean_leads(spark, tables_dir, tz))


def monthly_kpis(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Monthly leads, hand-offs, calls and chats with the month-over-month change in leads."""
    return kpis.monthly_kpis(clean_leads(spark, tables_dir, tz))


def daily_trend(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Leads and hand-offs per local day over the trailing 21 days (sparse)."""
    return trend.daily_trend(clean_leads(spark, tables_dir, tz), _T(as_of), tz=tz)


def rolling_7d_trend(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Dense daily leads and hand-offs with trailing seven-day sums."""
    return trend.rolling_7d_trend(clean_leads(spark, tables_dir, tz))


# Funnel and CRM ------------------------------------------------------------------

def funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time funnel stage counts over clean leads."""
    return funnel.funnel_counts(exclude_test_records(spark, tables_dir))


def hot_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time clean leads whose close probability reaches 50 and 70."""
    return funnel.hot_leads(exclude_test_records(spark, tables_dir))


def funnel_by_source(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Funnel and hot-lead counts per source label."""
    return funnel.funnel_by_source(clean_leads(spark, tables_dir, tz))


def funnel_by_cohort_month(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Funnel counts per local month of first contact."""
    return funnel.funnel_by_cohort_month(clean_leads(spark, tables_dir, tz))


def hot_leads_by_closer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, hand-offs, hot leads and wins per closer."""
    return funnel.hot_leads_by_closer(exclude_test_records(spark, tables_dir))


def closer_conversion(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Hand-offs, wins and open hot leads per closer and monthly cohort."""
    return funnel.closer_conversion(clean_leads(spark, tables_dir, tz))


def stage_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean leads per CRM stage and status, with hand-offs and mean probability."""
    return funnel.stage_breakdown(exclude_test_records(spark, tables_dir))


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed win and hand-off rates per ten-point probability band."""
    return funnel.probability_calibration(exclude_test_records(spark, tables_dir))


def funnel_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each funnel stage as a rounded share of all clean leads."""
    return metrics.funnel_shares(funnel_counts(spark, tables_dir))


# Sources -------------------------------------------------------------------------

def source_breakdown(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Per source label: this month's leads, active and hand-offs, and the all-time total."""
    return attribution.source_breakdown(clean_leads(spark, tables_dir, tz), _T(as_of))


def source_share(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Each source label's rounded share of all-time clean leads."""
    return attribution.source_share(source_breakdown(spark, tables_dir, as_of, tz))


def monthly_source_breakdown(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Leads, active, hand-offs and wins per local month and source label."""
    return attribution.monthly_source_breakdown(clean_leads(spark, tables_dir, tz))


def source_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored source values that differ only by case, spaces or invisible characters."""
    return attribution.source_label_variants(exclude_test_records(spark, tables_dir))


# Flow graph ----------------------------------------------------------------------

def flow_counts(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The 15 flow-graph counts per source label over the trailing seven days."""
    return flow.flow_counts(clean_leads(spark, tables_dir, tz), _T(as_of), tz=tz)


def flow_counts_daily(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The 15 flow-graph counts per local day and source label."""
    return flow.flow_counts_daily(clean_leads(spark, tables_dir, tz))


def flow_totals(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Seven-day active leads called and assigned, summed over sources."""
    return flow.flow_totals(flow_counts(spark, tables_dir, as_of, tz))


def flow_nodes(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Non-empty nodes of each source's seven-day flow graph, numbered in display order."""
    return flow.flow_nodes(flow_counts(spark, tables_dir, as_of, tz))


def flow_edges(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Weighted edges between the surviving nodes of each source's flow graph."""
    return flow.flow_edges(flow_counts(spark, tables_dir, as_of, tz))


# Lists -----------------------------------------------------------------------------

def new_leads_ranked(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Every clean lead of the reporting day, ranked for the new-leads list."""
    return details.new_leads_ranked(clean_leads(spark, tables_dir, tz), _T(as_of), tz)


def recent_handoffs(spark: SparkSession, tables_dir: str, k: int = C.HANDOFF_LIST_SIZE, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The most recently active handed-off clean leads, for the hand-off list."""
    return details.recent_handoffs(clean_leads(spark, tables_dir, tz), k)


def recent_handoffs_by_closer(spark: SparkSession, tables_dir: str, k: int = C.CLOSER_LIST_SIZE, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Each closer's most recently active handed-off leads."""
    return details.recent_handoffs_by_closer(clean_leads(spark, tables_dir, tz), k)


def detail_coverage(spark: SparkSession, tables_dir: str, as_of: DateLike = None, k: int = C.HANDOFF_LIST_SIZE, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Rows shown in the two report lists and the hand-off total behind them."""
    return details.detail_coverage(clean_leads(spark, tables_dir, tz), _T(as_of), k)


# Derived metrics ---------------------------------------------------------------------

def period_deltas(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Percent changes of the headline measures with direction and sentiment."""
    return metrics.period_deltas(headline_kpis(spark, tables_dir, as_of, tz))


def key_findings(spark: SparkSession, tables_dir: str, as_of: DateLike = None, paid_source: str = C.PAID_SOURCE, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The nine numbers behind the report's findings."""
    T = _T(as_of)
    leads = clean_leads(spark, tables_dir, tz)
    lead_part = metrics.key_findings_from_leads(leads, T, paid_source, tz)
    return metrics.key_findings(lead_part, resolve_spend(spark, tables_dir, T, tz), paid_source)


# Spend ---------------------------------------------------------------------------------

def spend_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime spend parsed from every stored ads-API response."""
    return spend_source.spend_from_payloads(tables.read_table(spark, tables_dir, "spend_payloads"))


def spend_payload_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ads-API responses per source and problem found."""
    return spend_source.spend_payload_audit(tables.read_table(spark, tables_dir, "spend_payloads"))


def resolve_spend(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Each source's current lifetime spend: live payloads first, manual amounts otherwise."""
    return spend.resolve_spend(
        tables.read_table(spark, tables_dir, "spend_payloads"),
        tables.read_table(spark, tables_dir, "spend_fallback"),
        _T(as_of), tz,
    )


def cost_per_lead(spark: SparkSession, tables_dir: str, as_of: DateLike = None, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Resolved spend over each source's all-time clean leads."""
    return spend.cost_per_lead(resolve_spend(spark, tables_dir, as_of, tz), exclude_test_records(spark, tables_dir))


def campaign_daily_spend(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Lifetime spend and daily increment per campaign and local day."""
    return spend.campaign_daily_spend(tables.read_table(spark, tables_dir, "spend_payloads"), tz)


def monthly_cost_per_lead(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Monthly spend per source against that month's clean leads."""
    return spend.monthly_cost_per_lead(campaign_daily_spend(spark, tables_dir, tz), clean_leads(spark, tables_dir, tz))


# Change feed -----------------------------------------------------------------------------

def current_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead table with the CRM change feed applied."""
    return changes.lead_changes_merge(raw_leads(spark, tables_dir), tables.read_table(spark, tables_dir, "lead_changes"))


def lead_changes_merge(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current lead table: the leads with the CRM change feed applied.

    Every run writes the whole table anew, from the same leads and changes, so
    a replay after a stop has no double effects.
    """
    return store(current_leads(spark, tables_dir), output_dir or results_path(spark, "lead_changes_merge"))


def lead_changes_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of the change feed: repeats, orphans, deletes and late arrivals."""
    return changes.lead_changes_audit(raw_leads(spark, tables_dir), tables.read_table(spark, tables_dir, "lead_changes"))


def current_funnel_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel and hot-lead counts over the current lead state."""
    current = cleaning.exclude_test_records(current_leads(spark, tables_dir))
    return funnel.funnel_and_hot(current)


def lead_state_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every state that each lead has had, with the time it held.

    The whole history follows from the leads and the feed, so replaying the feed
    writes the same rows again.
    """
    found = history.lead_state_history(raw_leads(spark, tables_dir), tables.read_table(spark, tables_dir, "lead_changes"))
    return store(found, output_dir or results_path(spark, "lead_state_history"))


def _clean_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.lead_periods(exclude_test_records(spark, tables_dir), tables.read_table(spark, tables_dir, "lead_changes"))


def stage_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of clean leads between CRM stages, and how long they stayed before."""
    return history.stage_moves(_clean_periods(spark, tables_dir).filter("not unknown"))


def funnel_history_daily(
    spark: SparkSession, tables_dir: str,
    start: DateLike = "2025-06-01", end: DateLike = "2026-05-31", tz: str = C.REPORT_ZONE,
) -> DataFrame:
    """The funnel of clean leads as it stood at the end of every day in [start, end]."""
    return history.funnel_history_daily(_clean_periods(spark, tables_dir), C.as_date(start), C.as_date(end), tz)


def headline_kpis_as_of(
    spark: SparkSession, tables_dir: str,
    start: DateLike = "2025-06-01", end: DateLike = "2026-05-31", tz: str = C.REPORT_ZONE,
) -> DataFrame:
    """The headline measures of every day in [start, end] as they stood when that day's report was made."""
    return history.headline_kpis_as_of(_clean_periods(spark, tables_dir), C.as_date(start), C.as_date(end), tz=tz)


def deal_unassigned_handoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A closer for every open hand-off that has none, with even loads."""
    return dealing.deal_unassigned_handoffs(exclude_test_records(spark, tables_dir))


def time_to_handoff(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Hand-off waits per month and source, from the change feed."""
    return velocity.time_to_handoff(clean_leads(spark, tables_dir, tz), tables.read_table(spark, tables_dir, "lead_changes"))


# Identity and reach -------------------------------------------------------------------------

def lead_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean lead's identity cluster, linked through shared phones and emails."""
    return identity.lead_identity_clusters(exclude_test_records(spark, tables_dir))


def _leads_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.leads_by_person(clean_leads(spark, tables_dir), lead_identity_clusters(spark, tables_dir))


def first_touch_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons and sales by the source that first brought the person."""
    return customers.first_touch_sales(_leads_by_person(spark, tables_dir))


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per customer, merged from all their leads."""
    return customers.customer_master(_leads_by_person(spark, tables_dir))


def repeat_contact_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact keys shared by several clean leads."""
    return identity.repeat_contact_leads(clean_leads(spark, tables_dir))


def approx_distinct_contacts(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Estimated distinct contact keys per local month and source label."""
    return approx.approx_distinct_contacts(clean_leads(spark, tables_dir, tz))


def approx_probability_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of close probability per source label."""
    return approx.approx_probability_quantiles(clean_leads(spark, tables_dir))


# Archived reports -----------------------------------------------------------------------------

def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "report_snapshots")


def read_report(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Archived report documents as a table of headline numbers; unparsable ones are written apart."""
    snapshots = _snapshots(spark, tables_dir)
    store(reports.unparsable_documents(snapshots), quarantine_dir or results_path(spark, "read_report_quarantine"))
    return reports.read_report(snapshots)


def report_snapshot_archive(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The latest valid archived report of each local report day, with run counts."""
    return reports.report_snapshot_archive(_snapshots(spark, tables_dir), tz)


def snapshot_history_kpis(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Headline numbers as published, per report day."""
    return reports.snapshot_history_kpis(_snapshots(spark, tables_dir), tz)


def snapshot_source_history(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The published per-source table of every report day."""
    return reports.snapshot_source_history(_snapshots(spark, tables_dir), tz)


def snapshot_period_deltas(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The page's period comparisons recomputed from every archived report day."""
    return reports.snapshot_period_deltas(_snapshots(spark, tables_dir), tz)


def report_restatements(spark: SparkSession, tables_dir: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """How far the headline numbers of every archived report day have moved since it was published."""
    current = classify.prepare_leads(cleaning.exclude_test_records(current_leads(spark, tables_dir)), tz)
    return reports.report_restatements(_snapshots(spark, tables_dir), current, tz)


def published_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers' names, phones and emails found in each archived report; there should be none."""
    return privacy.published_personal_data(_snapshots(spark, tables_dir), raw_leads(spark, tables_dir))
