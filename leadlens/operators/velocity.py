"""Follow-up speed: how long leads wait before a closer gets them.

The lead table only says whether a lead was handed off, not when; the change
feed says when. A lead's hand-off time is the commit time of its first
upsert that sets was_handed_off to true. Copies of a change and changes of
unknown leads do not matter: the first time is a min, taken per lead before
the (then one-row-per-lead) join with the leads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions import columns as X

HOUR_MICROS = 3_600_000_000


def first_handoffs(changes: DataFrame) -> DataFrame:
    """(lead_id, handed_off_at): the first change that hands each lead off."""
    return (
        changes.filter((F.col("op") == F.lit("upsert")) & (F.col("was_handed_off") == F.lit(True)))
        .groupBy("lead_id")
        .agg(F.min("changed_at").alias("handed_off_at"))
    )


def handoff_delays(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Per prepared clean lead with a first contact and a hand-off change: the wait in hours."""
    waits = leads.filter(F.col("first_contact_at").isNotNull()).join(first_handoffs(changes), "lead_id")
    hours = (F.unix_micros("handed_off_at") - F.unix_micros("first_contact_at")) / F.lit(float(HOUR_MICROS))
    return waits.select(
        "lead_id", "day", F.col("source_label").alias("source"), "first_contact_at", "handed_off_at",
        hours.alias("hours"),
    )


def time_to_handoff(leads: DataFrame, changes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (local month of first contact, source label): hand-off waits.

    handed_off counts leads with a hand-off change; within_24h those handed
    off at most 24 hours after first contact; median_hours and p90_hours are
    approximate percentiles (rank error at most handed_off / accuracy).
    A hand-off committed before the recorded first contact gives a negative
    wait and is counted in before_first_contact.
    """
    delays = handoff_delays(leads, changes)
    h = F.col("hours")
    return delays.groupBy(X.local_month("day").alias("month"), "source").agg(
        F.count("*").alias("handed_off"),
        X.count_where((h >= 0) & (h <= 24)).alias("within_24h"),
        X.count_where(h < 0).alias("before_first_contact"),
        F.percentile_approx(h, 0.5, accuracy).alias("median_hours"),
        F.percentile_approx(h, 0.9, accuracy).alias("p90_hours"),
    )
