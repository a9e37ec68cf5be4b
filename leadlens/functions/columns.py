"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens import config as C

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(col: str | Column) -> Column:
    """A TIMESTAMP instant as a TIMESTAMP_NTZ holding its UTC wall clock.

    Casting TIMESTAMP to TIMESTAMP_NTZ goes through the session time zone;
    adding the instant's microseconds to the NTZ epoch does not, so results
    never depend on spark.sql.session.timeZone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH_NTZ))


def local_day(col: str | Column, tz: str = C.REPORT_ZONE) -> Column:
    """Calendar date of an instant in the reporting zone; null stays null."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(col)))


def local_month(day: str | Column) -> Column:
    """First day of the month of a date."""
    d = F.col(day) if isinstance(day, str) else day
    return F.trunc(d, "MM")


def day_start_utc(day: dt.date, tz: str = C.REPORT_ZONE) -> dt.datetime:
    """The UTC instant at which a local calendar day starts."""
    local = dt.datetime.combine(day, dt.time(0), tzinfo=ZoneInfo(tz))
    return local.astimezone(dt.timezone.utc)


def instant_bounds(col: str, lo: dt.date | None, hi: dt.date | None, tz: str = C.REPORT_ZONE) -> Column:
    """A pushdown-friendly bound on the raw instant column for local days [lo, hi].

    The zone conversion in local_day() hides the column from Parquet
    row-group pruning, so filters on local days also get this plain
    comparison on the stored instant. It is widened by a day on both sides
    to stay safe around offset changes; the exact day filter still applies.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(day_start_utc(lo, tz) - dt.timedelta(days=1)))
    if hi is not None:
        cond = cond & (F.col(col) < F.lit(day_start_utc(hi + dt.timedelta(days=1), tz) + dt.timedelta(days=1)))
    return cond


def source_label(col: str = "source") -> Column:
    """Source as stored, or the no-source label when null; empty stays empty."""
    return F.coalesce(F.col(col), F.lit(C.NO_SOURCE_LABEL))


def closer_label(col: str = "odoo_salesperson") -> Column:
    """Salesperson, or the unassigned label when null or empty."""
    return F.coalesce(F.nullif(F.col(col), F.lit("")), F.lit(C.NO_CLOSER_LABEL))


def stage_label(col: str = "odoo_stage") -> Column:
    return F.coalesce(F.col(col), F.lit(C.NO_STAGE_LABEL))


def status_label(col: str = "disposition") -> Column:
    return F.coalesce(F.col(col), F.lit(C.ACTIVE_STATUS_LABEL))


def is_active(col: str = "disposition") -> Column:
    return F.col(col).isNull()


def is_abandoned(col: str = "disposition") -> Column:
    """Funnel abandonment: exactly one of the listed dispositions."""
    return F.col(col).isin(*C.ABANDONED_DISPOSITIONS)


def is_duplicate(col: str = "disposition") -> Column:
    return F.col(col) == F.lit(C.DUPLICATE_DISPOSITION)


def flow_bucket(col: str = "disposition") -> Column:
    """Flow-graph bucket: active, duplicate, or abandoned for anything else."""
    return (
        F.when(F.col(col).isNull(), F.lit("active"))
        .when(F.col(col) == F.lit(C.DUPLICATE_DISPOSITION), F.lit("duplicate"))
        .otherwise(F.lit("abandoned"))
    )


def is_true(col: str | Column) -> Column:
    """True only for a stored true; null and false are both not true."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))


def zero_if_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def count_where(cond: Column) -> Column:
    """Number of rows where cond is true (null counts as not true); 0 on no rows."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_where(cond: Column, value: Column) -> Column:
    """Sum of value (null as 0) over rows where cond is true; 0 on no rows."""
    return F.coalesce(
        F.sum(F.when(F.coalesce(cond, F.lit(False)), F.coalesce(value, F.lit(0)))), F.lit(0)
    ).cast("bigint")


def rounded_pct(numerator: Column, denominator: Column) -> Column:
    """floor(n / d * 100 + 0.5) in doubles: round half up, divide first.

    Null when the denominator is zero or null.
    """
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.floor(ratio * F.lit(100.0) + F.lit(0.5)).cast("bigint")


def money(col: Column) -> Column:
    """Round half up to cents as DECIMAL(18,2)."""
    return F.round(col, 2).cast("decimal(18,2)")


def display_probability(col: str = "odoo_probability") -> Column:
    """Close probability rounded half to even, 0 when missing."""
    return F.coalesce(F.bround(F.col(col), 0).try_cast("int"), F.lit(0))


def day_label(day: Column) -> Column:
    return F.date_format(day, "dd/MM")
