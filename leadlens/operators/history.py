"""What each lead looked like when: states with the time they held, and reports on them.

The change feed gives a lead's full state at every change, so a state holds from
its change to the lead's next one. Reports on past moments need no scan per
moment: each period is first turned into the range of report days that it
covers, equal ranges are added up, and only these sums are spread over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X
from leadlens.operators.changes import MUTABLE_COLUMNS
from leadlens.operators.details import number_rows
from leadlens.operators.funnel import FUNNEL_STAGES, funnel_columns, hot_columns
from leadlens.operators.kpis import DAY_MEASURES, headline_totals, measure_columns, reporting_days

HISTORY_COLUMNS = ("lead_id", "valid_from", "valid_to", "change_id", *MUTABLE_COLUMNS)


def lead_periods(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Every period of every lead: HISTORY_COLUMNS, first_contact_at and unknown.

    Redelivered changes count once, changes of unknown leads not at all, and of a
    lead's changes at one instant only the one with the greatest id. A lead without
    changes keeps the state of the lead table from its first contact on. What a
    changed lead was before its first change isn't known; that time, from its first
    contact on, is a period with `unknown` true and no state. The time after a
    delete is no period.
    """
    points = changes.groupBy("lead_id", "changed_at").agg(F.max(F.struct("change_id", "op", *MUTABLE_COLUMNS)).alias("change"))
    by_time = Window.partitionBy("lead_id").orderBy("changed_at")
    stored = leads.select("lead_id", "first_contact_at", F.struct(*MUTABLE_COLUMNS).alias("state"))
    rows = stored.join(points, "lead_id", "left").select(
        "*", F.lead("changed_at").over(by_time).alias("next_at"), (F.row_number().over(by_time) == 1).alias("is_first")
    )

    def period(start: str, end: Column, change: Column, state: str | None, unknown: bool) -> Column:
        types = {f.name: f.dataType for f in leads.schema.fields}
        values = [(F.col(f"{state}.{c}") if state else F.lit(None).cast(types[c])).alias(c) for c in MUTABLE_COLUMNS]
        return F.struct(F.col(start).alias("valid_from"), end.alias("valid_to"), change.alias("change_id"), *values, F.lit(unknown).alias("unknown"))

    changed = F.col("change").isNotNull()
    none = {"valid_to": F.lit(None).cast("timestamp"), "change_id": F.lit(None).cast("bigint")}
    periods = F.array(
        F.when(~changed, period("first_contact_at", none["valid_to"], none["change_id"], "state", False)),
        F.when(changed & F.col("is_first"), period("first_contact_at", F.col("changed_at"), none["change_id"], None, True)),
        F.when(F.col("change.op") != "delete", period("changed_at", F.col("next_at"), F.col("change.change_id"), "change", False)),
    )
    return rows.select("lead_id", "first_contact_at", F.inline(F.array_compact(periods)))


def lead_state_history(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Every known state of every lead, with the time it held (valid_to is null while it holds)."""
    return lead_periods(leads, changes).filter(~F.col("unknown")).select(*HISTORY_COLUMNS)


def stage_stays(history: DataFrame) -> DataFrame:
    """Longest unbroken runs of one CRM stage: lead_id, stage, start, end, and the stage that follows at once."""
    by_time = Window.partitionBy("lead_id").orderBy("valid_from")
    rows = history.select("lead_id", "valid_from", "valid_to", X.stage_label().alias("stage"))
    goes_on = (F.lag("stage").over(by_time) == F.col("stage")) & (F.lag("valid_to").over(by_time) == F.col("valid_from"))
    numbered = rows.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    numbered = numbered.withColumn("stay", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stays = numbered.groupBy("lead_id", "stay").agg(
        F.first("stage").alias("stage"), F.min("valid_from").alias("start"), F.max(F.struct("valid_from", "valid_to"))["valid_to"].alias("end")
    )
    by_stay = Window.partitionBy("lead_id").orderBy("stay")
    return stays.select(
        "lead_id", "stage", "start", "end",
        F.when(F.lead("start").over(by_stay) == F.col("end"), F.lead("stage").over(by_stay)).alias("next_stage"),
    )


def stage_moves(history: DataFrame) -> DataFrame:
    """Moves between CRM stages, with the exact median of the hours stayed before.

    The stays of all moves are ranked in one distributed sort; a median is the
    middle of a move's ranks, so no move's stays are gathered.
    """
    stays = stage_stays(history).select("lead_id", "start", "end", F.col("stage").alias("from_stage"), F.col("next_stage").alias("to_stage"))
    counts = stays.groupBy("from_stage", "to_stage").agg(
        F.count("*").alias("stays"), F.count_distinct("lead_id").alias("leads"), F.count_if(F.col("end").isNull()).alias("still_there")
    )
    hours = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(3.6e9)
    left = stays.filter(F.col("to_stage").isNotNull()).select("from_stage", "to_stage", hours.alias("hours"), "lead_id", "start")
    ranked = number_rows(left, [F.col(c) for c in ("from_stage", "to_stage", "hours", "lead_id", "start")])
    middle = ranked.groupBy("from_stage", "to_stage").agg(((F.min("position") + F.max("position")) / 2).alias("middle"))
    medians = (
        middle.select("*", F.explode(F.array_distinct(F.array(F.floor("middle"), F.ceil("middle")))).alias("position"))
        .join(ranked.select("position", "hours"), "position")
        .groupBy("from_stage", "to_stage").agg(F.avg("hours").alias("median_hours"))
    )
    return counts.join(medians, ["from_stage", "to_stage"], "left")


def funnel_history_daily(periods: DataFrame, start: dt.date, end: dt.date, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Funnel and hot-lead counts as they stood at the end of every local day in [start, end].

    A period adds its lead on the first day whose end it covers and takes it away
    after the last one; the counts of a day are the sum of all changes up to it.
    Leads in a period that isn't known count in `leads` and `unknown` only.
    """
    known = ~F.col("unknown")
    state = periods.withColumn("disposition", F.when(known, F.col("disposition")).otherwise(F.lit("")))  # neither active nor any outcome
    first = F.greatest(F.coalesce(X.local_day("valid_from", tz), F.lit(start)), F.lit(start))
    last = F.least(F.coalesce(F.date_sub(X.local_day("valid_to", tz), 1), F.lit(end)), F.lit(end))
    measures = {**funnel_columns(), **hot_columns(), "unknown": F.count_if("unknown")}
    spans = state.select("*", first.alias("first"), last.alias("last")).filter("first <= last").groupBy("first", "last")
    totals = spans.agg(*[v.alias(k) for k, v in measures.items()])
    steps = totals.select("first", "last", F.inline(F.array(*[
        F.struct(day.alias("day"), *[(sign * F.col(m)).alias(m) for m in measures]) for day, sign in ((F.col("first"), 1), (F.date_add("last", 1), -1))
    ]))).drop("first", "last")
    days = reporting_days(periods.sparkSession, start, end).withColumnRenamed("as_of", "day")
    changed = steps.unionByName(days, allowMissingColumns=True).groupBy("day").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    order = [*FUNNEL_STAGES, *(m for m in measures if m not in FUNNEL_STAGES)]
    return changed.select("day", *[F.sum(m).over(so_far).alias(m) for m in order]).filter(F.col("day") <= F.lit(end))


def _first_report(at: Column | str, hour: int) -> Column:
    """The first day whose report, made at `hour` UTC, comes at or after an instant."""
    wall = X.utc_wall_clock(at) - F.expr(f"INTERVAL {hour} HOURS 1 MICROSECOND")
    return F.date_add(F.to_date(wall), 1)


def headline_kpis_as_of(periods: DataFrame, start: dt.date, end: dt.date, hour: int = C.REPORT_HOUR, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The headline measures of every day in [start, end] as they stood when that day's report was made.

    Leads first contacted after that moment don't count. Leads whose state then
    isn't known count in the _leads measures only, and in `unknown`.
    """
    leads = periods.filter(F.col("first_contact_at").isNotNull()).withColumn("day", X.local_day("first_contact_at", tz))
    # A lead is in the reports of its own and the following month.
    first = F.greatest(_first_report(F.greatest("valid_from", "first_contact_at"), hour), F.lit(start))
    last = F.least(F.coalesce(F.date_sub(_first_report("valid_to", hour), 1), F.lit(end)), F.last_day(F.add_months("day", 1)), F.lit(end))
    measures = {k: v if k == "leads" else F.when(~F.col("unknown"), v).otherwise(0) for k, v in measure_columns(F.lit(True), DAY_MEASURES).items()}
    spans = leads.select("*", first.alias("first"), last.alias("last")).filter("first <= last").groupBy("day", "first", "last", "unknown")
    totals = spans.agg(*[v.alias(k) for k, v in measures.items()])
    daily = totals.select("day", F.explode(F.sequence("first", "last")).alias("as_of"), *DAY_MEASURES, F.when(F.col("unknown"), F.col("leads")).alias("unknown"))
    return headline_totals(reporting_days(periods.sparkSession, start, end).join(daily, "as_of", "left"), "unknown")
