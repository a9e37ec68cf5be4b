"""Spend payload parsing on made-up responses, and declared-schema checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from leadlens.operators import spend
from leadlens.sources.tables import SchemaMismatch, SPEND_PAYLOAD_COLUMNS, conform, scan_leads, struct_schema

# Made-up ads-API responses covering every diagnosis.
BODIES = [
    (1, '{"data":[{"spend":"19.3794"}]}', "ok", Decimal("19.38")),
    (2, '{"data":[{"spend":"8123.455","date_start":"2026-01-01"}]}', "ok", Decimal("8123.46")),
    (3, '{"data":[{"spend":301.273}]}', "ok", Decimal("301.27")),
    (4, '{"data":[{"spend":"0"}]}', "ok", Decimal("0.00")),
    (5, '{"data":[{"spend":"1,234.50"}]}', "bad_spend", None),
    (6, '{"data":[{"spend":" 12.5"}]}', "bad_spend", None),
    (7, '{"data":[{"spend":null}]}', "missing_spend", None),
    (8, '{"data":[{"date_start":"2026-01-01"}]}', "missing_spend", None),
    (9, '{"data":[]}', "empty_data", None),
    (10, '{"paging":{}}', "empty_data", None),
    (11, '{"error":{"message":"Access token rejected","code":401}}', "error_object", None),
    (12, '{"data": [{"spend": "1897.58",', "not_json", None),
    (13, "<html><body>502 Bad Gateway</body></html>", "not_json", None),
    (14, None, "null_body", None),
    (15, '[{"data":[{"spend":"1"}]}]', "empty_data", None),
    (16, '{"data":[{"spend":true}]}', "bad_spend", None),
]


@pytest.fixture(scope="module")
def payloads(spark):
    fetched = dt.datetime(2026, 5, 20, 15, 0, tzinfo=dt.timezone.utc)
    rows = [(i, "meta_ad", f"c{i % 3}", fetched + dt.timedelta(minutes=i), 200, body) for i, body, _, _ in BODIES]
    return spark.createDataFrame(rows, struct_schema(SPEND_PAYLOAD_COLUMNS))


def test_live_zero_spend_wins_over_fallback(spark):
    fetched = dt.datetime(2026, 5, 1, 15, 0, tzinfo=dt.timezone.utc)
    payloads = spark.createDataFrame(
        [(1, "voice", "v1", fetched, 200, '{"data":[{"spend":"0"}]}'),
         (2, "meta_ad", "m1", fetched, 200, '{"data":[{"spend":"10.5"}]}'),
         (3, "meta_ad", "m2", fetched, 200, '{"data":[{"spend":"4.5"}]}'),
         (4, "meta_ad", "m2", fetched + dt.timedelta(days=30), 200, '{"data":[{"spend":"99"}]}')],
        struct_schema(SPEND_PAYLOAD_COLUMNS),
    )
    fallback = spark.createDataFrame(
        [("voice", Decimal("300.00"), dt.date(2026, 1, 15)), ("print", Decimal("75.00"), dt.date(2025, 12, 1))],
        "source string, spend decimal(18,2), updated date",
    )
    got = {r.source: (r.spend, r.updated, r.is_live)
           for r in spend.resolve_spend(payloads, fallback, dt.date(2026, 5, 20)).collect()}
    assert got == {
        "voice": (Decimal("0.00"), dt.date(2026, 5, 20), True),
        "meta_ad": (Decimal("15.00"), dt.date(2026, 5, 20), True),
        "print": (Decimal("75.00"), dt.date(2025, 12, 1), False),
    }


def test_scan_rejects_missing_and_mistyped_columns(spark, tmp_path, sf001):
    raw = spark.read.parquet(f"{sf001}/lead_report.parquet")
    missing = tmp_path / "missing"
    raw.drop("odoo_won").write.parquet(str(missing))
    with pytest.raises(SchemaMismatch):
        scan_leads(spark, str(missing))
    mistyped = tmp_path / "mistyped"
    raw.withColumn("odoo_probability", F.lit("high")).write.parquet(str(mistyped))
    with pytest.raises(SchemaMismatch):
        scan_leads(spark, str(mistyped))


def test_scan_keeps_values_and_accepts_wall_clock_utc(spark, tmp_path, sf001):
    raw = spark.read.parquet(f"{sf001}/lead_report.parquet")
    ntz = tmp_path / "ntz"
    raw.withColumn(
        "first_contact_at", F.to_timestamp_ntz(F.date_format("first_contact_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    ).write.parquet(str(ntz))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        a = scan_leads(spark, f"{sf001}/lead_report.parquet").select("lead_id", F.unix_micros("first_contact_at")).collect()
        b = scan_leads(spark, str(ntz)).select("lead_id", F.unix_micros("first_contact_at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(a) == sorted(b)
    assert conform(raw, [("lead_id", raw.schema["lead_id"].dataType)]).count() == raw.count()
