"""Row-level classification used by the funnel, KPIs and flow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X


def classify_disposition(leads: DataFrame) -> DataFrame:
    """outcome (funnel) and flow_bucket (flow graph) of each lead.

    The two disagree on purpose: the funnel counts only the four listed
    dispositions as abandoned and leaves won/lost/other text unclassified,
    while the flow graph puts every non-null, non-duplicate disposition in
    its abandoned bucket. Matching is exact (case and spaces count).
    """
    d = F.col("disposition")
    outcome = (
        F.when(d.isNull(), F.lit("active"))
        .when(X.is_abandoned(), F.lit("abandoned"))
        .when(X.is_duplicate(), F.lit("duplicate"))
        .otherwise(F.lit("unclassified"))
    )
    return leads.select("lead_id", outcome.alias("outcome"), X.flow_bucket().alias("flow_bucket"))


def engagement_columns():
    active = X.is_active()
    calls = X.zero_if_null("outbound_call_count")
    return {
        "ai": X.is_true("ai_handled"),
        "channel": F.when(active, F.when(calls > 0, F.lit("call")).otherwise(F.lit("chat"))),
        # As stored: a null hand-off flag is neither assigned nor unassigned.
        "assigned": F.when(active, F.col("was_handed_off")),
    }


def classify_engagement(leads: DataFrame) -> DataFrame:
    """ai (null as false) and, for active leads only, channel and assigned."""
    cols = engagement_columns()
    return leads.select("lead_id", *[v.alias(k) for k, v in cols.items()])


def fill_defaults(leads: DataFrame) -> DataFrame:
    """Null counters become 0; a null source becomes the no-source label."""
    return leads.select(
        "lead_id",
        X.source_label().alias("source"),
        X.zero_if_null("conversation_count").cast("int").alias("conversation_count"),
        X.zero_if_null("outbound_call_count").cast("int").alias("outbound_call_count"),
    )


def prepare_leads(clean: DataFrame, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Clean leads plus the derived columns every aggregate groups or filters on.

    `day` is the local first-contact day and `source_label` the grouping
    label; the stored columns stay as they are.
    """
    return clean.withColumn("day", X.local_day("first_contact_at", tz)).withColumn(
        "source_label", X.source_label()
    )
