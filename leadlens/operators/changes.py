"""Apply the CRM change feed to the lead table.

The feed is at-least-once: redelivered rows repeat a change, changes can
arrive late and out of order, and a few refer to unknown leads. Per lead the
change with the greatest (changed_at, change_id) wins. That choice is a max
over a struct: associative, commutative and idempotent, so duplicates,
arrival order and replays of any piece of the feed cannot change the result,
and the max runs as a partial aggregate even when one lead has most changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.sources.tables import LEAD_COLUMNS

# Lead columns an upsert overwrites (with nulls); the rest keep the lead's values.
MUTABLE_COLUMNS = (
    "disposition", "was_handed_off", "odoo_stage", "odoo_probability", "odoo_won",
    "odoo_salesperson", "conversation_count", "outbound_call_count", "last_activity_at",
)

WINNER_FIELDS = ("changed_at", "change_id", "op", *MUTABLE_COLUMNS)


def winning_changes(changes: DataFrame) -> DataFrame:
    """One row per lead: its winning change as struct column `w`."""
    return changes.groupBy("lead_id").agg(F.max(F.struct(*WINNER_FIELDS)).alias("w"))


def merge_winners(leads: DataFrame, winners: DataFrame) -> DataFrame:
    """Overlay winning changes on the leads; a winning delete removes the lead.

    The left join from the leads drops changes of unknown leads. The winners
    come out of the aggregate already hash-partitioned by lead_id, so only
    the lead table is shuffled for the join.
    """
    joined = leads.join(winners, "lead_id", "left")
    changed = F.col("w").isNotNull()
    out = []
    for name, _ in LEAD_COLUMNS:
        if name in MUTABLE_COLUMNS:
            out.append(F.when(changed, F.col(f"w.{name}")).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.filter(~changed | (F.col("w.op") != F.lit("delete"))).select(*out)


def lead_changes_merge(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Current lead state after the change feed: 18 lead columns per surviving lead."""
    return merge_winners(leads, winning_changes(changes))


def lead_changes_audit(leads: DataFrame, changes: DataFrame, late_after: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Feed health in one row: repeats, orphans, deletes, late arrivals.

    Copies are collapsed per change_id, then reduced per lead, and only then
    matched against the lead table: a lead with a huge share of the feed is
    one row by the time it meets the join.
    """
    late_seconds = int(late_after.total_seconds())
    per_change = changes.groupBy("change_id").agg(
        F.count("*").alias("copies"),
        F.max("lead_id").alias("lead_id"),
        F.max("op").alias("op"),
        F.max(
            F.col("ingested_at") > F.col("changed_at") + F.make_dt_interval(secs=F.lit(late_seconds))
        ).alias("late"),
    )
    per_lead = per_change.groupBy("lead_id").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("changes"),
        F.count_if(F.col("op") == F.lit("delete")).alias("deletes"),
        F.count_if(F.col("late")).alias("late"),
    )
    known = leads.select("lead_id", F.lit(True).alias("known"))
    matched = per_lead.join(known, "lead_id", "left")
    is_known = F.coalesce(F.col("known"), F.lit(False))
    return matched.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("changes"), F.lit(0)).cast("bigint").alias("changes"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.coalesce(F.sum("changes"), F.lit(0))).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(~is_known, F.col("changes"))), F.lit(0)).cast("bigint").alias("orphans"),
        F.coalesce(F.sum("deletes"), F.lit(0)).cast("bigint").alias("deletes"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late"),
        F.count_if(is_known).alias("leads_changed"),
    )
