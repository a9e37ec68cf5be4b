"""Row-level lead lists without customer identifiers.

The new-leads list has no limit, so it is numbered with a distributed
numbering (global sort, per-partition row numbers, per-partition offsets)
rather than one window over all rows. The hand-off lists are top-k: Spark
plans a global top-k as TakeOrderedAndProject and a per-group top-k with a
partial WindowGroupLimit before the shuffle, so a dominant closer never
ships more than k rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X
from leadlens.functions.session import materialize
from leadlens.operators.calendar import restrict_to_days

DETAIL_COLUMNS = ("ref", "date_label", "source", "stage", "status", "probability", "closer")


def detail_columns() -> dict[str, Column]:
    return {
        "ref": F.coalesce(F.nullif(F.col("odoo_lead_id"), F.lit("")), F.lit(C.NO_REF_LABEL)),
        "date_label": X.day_label(F.col("day")),
        "source": X.source_label(),
        "stage": X.stage_label(),
        "status": X.status_label(),
        "probability": X.display_probability(),
        "closer": X.closer_label(),
    }


def lead_detail(leads: DataFrame) -> DataFrame:
    """lead_id and the seven display columns; no name, phone, email or key."""
    return leads.select("lead_id", *[v.alias(k) for k, v in detail_columns().items()])


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1..n in `order` without gathering the rows in one task.

    The rows are range-partitioned and sorted once, and stored with
    monotonically_increasing_id, which encodes each row's partition (upper
    bits) and its place within the partition (lower 33 bits). Rows and offsets
    both come from that stored copy: sorting anew for each could cut the
    partitions differently and lose rows. A per-partition count table (one row
    per partition, so its broadcast is bounded by the partition count) gives
    each partition its offset. `order` must be a total order.
    """
    low_bits = (1 << 33) - 1
    sorted_df = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    within = sorted_df.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_row", F.col("_mid").bitwiseAND(F.lit(low_bits)) + 1
    )
    counts = within.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        within.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row")).cast("bigint"))
        .drop("_mid", "_part", "_row", "_offset")
    )


def new_leads_order() -> list[Column]:
    return [
        F.col("odoo_probability").desc_nulls_last(),
        F.col("last_activity_at").desc_nulls_last(),
        F.col("lead_id").asc(),
    ]


def new_leads_ranked(leads: DataFrame, as_of: dt.date, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Every lead first contacted on as_of, by raw probability then activity.

    No limit. A null probability sorts after 0; ties go to the smaller lead_id.
    """
    today = restrict_to_days(leads, as_of, as_of, tz)
    ranked = number_rows(today, new_leads_order())
    return ranked.select("position", "lead_id", *[v.alias(k) for k, v in detail_columns().items()])


def handoff_order() -> list[Column]:
    return [F.col("last_activity_at").desc_nulls_last(), F.col("lead_id").asc()]


def recent_handoffs(leads: DataFrame, k: int = C.HANDOFF_LIST_SIZE) -> DataFrame:
    """The k most recently active handed-off leads of any date and outcome."""
    top = leads.filter(F.col("was_handed_off")).orderBy(*handoff_order()).limit(k)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*handoff_order())).cast("bigint"))
    return ranked.select("position", "lead_id", *[v.alias(k2) for k2, v in detail_columns().items()]).orderBy(
        "position"
    )


def recent_handoffs_by_closer(leads: DataFrame, k: int = C.CLOSER_LIST_SIZE) -> DataFrame:
    """Per closer, the k most recently active handed-off leads."""
    cols = detail_columns()
    with_closer = leads.filter(F.col("was_handed_off")).withColumn("closer", cols["closer"])
    w = Window.partitionBy("closer").orderBy(*handoff_order())
    top = with_closer.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return top.select(
        "closer", F.col("position").cast("bigint"), "lead_id",
        *[v.alias(name) for name, v in cols.items() if name != "closer"],
    )


def detail_coverage(leads: DataFrame, as_of: dt.date, k: int = C.HANDOFF_LIST_SIZE) -> DataFrame:
    """Rows shown in the two lists and the hand-off total they come from.

    Derived in one aggregate: the new-leads list holds every lead of the day
    and the hand-off list min(k, hand-offs) rows.
    """
    handed = X.count_where(F.col("was_handed_off"))
    return leads.agg(
        X.count_where(F.col("day") == F.lit(as_of)).alias("new_shown"),
        F.least(handed, F.lit(k).cast("bigint")).alias("handoffs_shown"),
        handed.alias("handoffs_total"),
    )
