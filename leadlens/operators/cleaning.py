"""Test-record exclusion, its quarantine and audit, and raw-row validation.

The CRM holds QA and test rows. Every report drops them with one rule made of
five tests; a row is kept only when every test is definitely false, so a null
test (null name, null contact key) drops the row too. All of this is one
filter or one aggregate over the scan: no shuffle beyond the final count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X

RULES = ("phone", "name", "email", "contact_key", "no_contact")


def rule_phone() -> Column:
    """Phone (null as empty) starts with a test prefix, ignoring case."""
    phone = F.lower(F.coalesce(F.col("customer_phone"), F.lit("")))
    cond = F.lit(False)
    for prefix in C.TEST_PHONE_PREFIXES:
        cond = cond | phone.startswith(prefix)
    return cond


def rule_name() -> Column:
    """Name contains 'test' or starts with 'web visitor', ignoring case; null stays null."""
    name = F.lower(F.col("customer_name"))
    return name.contains(C.TEST_NAME_SUBSTRING) | name.startswith(C.TEST_NAME_PREFIX)


def rule_email() -> Column:
    """Email (null as empty) ends with '@test.com', ignoring case."""
    return F.lower(F.coalesce(F.col("customer_email"), F.lit(""))).endswith(C.TEST_EMAIL_SUFFIX)


def rule_contact_key() -> Column:
    """Contact key is an optional '+' and one to three digits; null stays null."""
    return F.col("contact_key").rlike(C.SHORT_CONTACT_KEY_PATTERN)


def rule_no_contact() -> Column:
    """Name, phone and email are all null."""
    return (
        F.col("customer_name").isNull()
        & F.col("customer_phone").isNull()
        & F.col("customer_email").isNull()
    )


def rule_columns() -> dict[str, Column]:
    return {
        "phone": rule_phone(),
        "name": rule_name(),
        "email": rule_email(),
        "contact_key": rule_contact_key(),
        "no_contact": rule_no_contact(),
    }


def is_test_record() -> Column:
    """OR of the five tests, with SQL three-valued logic (may be null)."""
    r = rule_columns()
    return r["phone"] | r["name"] | r["email"] | r["contact_key"] | r["no_contact"]


def is_kept() -> Column:
    """True only when every test is definitely false."""
    return F.coalesce(~is_test_record(), F.lit(False))


def exclude_test_records(raw: DataFrame) -> DataFrame:
    """Drop test and QA rows; columns and values are unchanged.

    `filter(NOT rules)` rejects rows whose rule evaluates to null, exactly as
    the rule intends. Applying it twice changes nothing.
    """
    return raw.filter(~is_test_record())


def test_record_flags(raw: DataFrame) -> DataFrame:
    """Every raw row with one non-null flag per test and the keep decision."""
    r = rule_columns()
    flags = {f"rule_{k}": F.coalesce(v, F.lit(False)) for k, v in r.items()}
    any_true = F.lit(False)
    for v in flags.values():
        any_true = any_true | v
    return raw.select(
        "lead_id",
        "source",
        *[v.alias(k) for k, v in flags.items()],
        is_kept().alias("kept"),
        (~any_true & ~is_kept()).alias("null_only"),
    )


def test_record_quarantine(raw: DataFrame) -> DataFrame:
    """The rows the exclusion drops, flagged by the test that caught each.

    null_only marks rows dropped only because a test was null. Together with
    exclude_test_records this partitions the raw table by lead_id.
    """
    return (
        test_record_flags(raw)
        .filter(~F.col("kept"))
        .select(
            "lead_id", "source", "rule_phone", "rule_name", "rule_email",
            "rule_contact_key", "rule_no_contact", "null_only",
        )
    )


def test_record_audit(raw: DataFrame) -> DataFrame:
    """Rows caught per test (a row can count under several), plus totals.

    One aggregate pass; the six rule rows are then unpivoted from its single
    output row, so every rule appears even with zero rows.
    """
    flags = test_record_flags(raw)
    measures = [F.count_if(F.col(f"rule_{k}")).alias(k) for k in RULES]
    measures += [
        F.count_if(F.col("null_only")).alias("null_only"),
        F.count_if(~F.col("kept")).alias("dropped"),
        F.count_if(F.col("kept")).alias("kept"),
    ]
    totals = flags.agg(*measures)
    rows = [
        F.struct(F.lit(k).alias("rule"), F.col(k).alias("rows"))
        for k in (*RULES, "null_only")
    ]
    return totals.select(F.inline(F.array(*rows)), "dropped", "kept").select(
        "rule", "rows", "dropped", "kept"
    )


QUALITY_CHECKS = (
    "first_contact_null",
    "activity_before_first_contact",
    "future_first_contact",
    "probability_out_of_range",
    "negative_counter",
    "disposition_off_list",
    "source_null_or_empty",
    "source_not_canonical",
)


def quality_check_columns(as_of: dt.date, tz: str = C.REPORT_ZONE) -> dict[str, Column]:
    first, last = F.col("first_contact_at"), F.col("last_activity_at")
    prob = F.col("odoo_probability")
    src, disp = F.col("source"), F.col("disposition")
    return {
        "first_contact_null": first.isNull(),
        "activity_before_first_contact": last < first,
        "future_first_contact": X.local_day(first, tz) > F.lit(as_of),
        "probability_out_of_range": (prob < 0) | (prob > 100),
        "negative_counter": (F.col("conversation_count") < 0) | (F.col("outbound_call_count") < 0),
        "disposition_off_list": disp.isNotNull() & ~disp.isin(*C.KNOWN_DISPOSITIONS),
        "source_null_or_empty": src.isNull() | (src == F.lit("")),
        "source_not_canonical": src.isNotNull()
        & (src != F.lit(""))
        & ((src != F.lower(F.trim(src))) | src.rlike("[^a-z0-9_]")),
    }


def lead_data_quality(raw: DataFrame, as_of: dt.date, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Count raw rows (test records included) failing each of eight checks."""
    checks = quality_check_columns(as_of, tz)
    totals = raw.agg(*[X.count_where(c).alias(k) for k, c in checks.items()])
    rows = [F.struct(F.lit(k).alias("check"), F.col(k).alias("rows")) for k in QUALITY_CHECKS]
    return totals.select(F.inline(F.array(*rows)))
