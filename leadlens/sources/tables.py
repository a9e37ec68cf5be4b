"""Typed readers for the lead-funnel tables.

Each table has a declared schema. Readers check the stored schema against it
and fail on a missing or mistyped column instead of silently producing nulls,
then select and cast to the declared types so every job starts from the same
typed rows. Only the footer is read to check; the scan itself stays lazy and
keeps column pruning and filter pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("lead_id", T.LongType()),
    ("first_contact_at", T.TimestampType()),
    ("last_activity_at", T.TimestampType()),
    ("customer_name", T.StringType()),
    ("customer_phone", T.StringType()),
    ("customer_email", T.StringType()),
    ("contact_key", T.StringType()),
    ("source", T.StringType()),
    ("disposition", T.StringType()),
    ("was_handed_off", T.BooleanType()),
    ("ai_handled", T.BooleanType()),
    ("conversation_count", T.IntegerType()),
    ("outbound_call_count", T.IntegerType()),
    ("odoo_lead_id", T.StringType()),
    ("odoo_stage", T.StringType()),
    ("odoo_probability", T.DoubleType()),
    ("odoo_won", T.BooleanType()),
    ("odoo_salesperson", T.StringType()),
]

CHANGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("change_id", T.LongType()),
    ("lead_id", T.LongType()),
    ("op", T.StringType()),
    ("changed_at", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
    ("disposition", T.StringType()),
    ("was_handed_off", T.BooleanType()),
    ("odoo_stage", T.StringType()),
    ("odoo_probability", T.DoubleType()),
    ("odoo_won", T.BooleanType()),
    ("odoo_salesperson", T.StringType()),
    ("conversation_count", T.IntegerType()),
    ("outbound_call_count", T.IntegerType()),
    ("last_activity_at", T.TimestampType()),
]

SPEND_PAYLOAD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("fetch_id", T.LongType()),
    ("source", T.StringType()),
    ("campaign_id", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("http_status", T.IntegerType()),
    ("body", T.StringType()),
]

SPEND_FALLBACK_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source", T.StringType()),
    ("spend", T.DecimalType(18, 2)),
    ("updated", T.DateType()),
    ("note", T.StringType()),
]

SNAPSHOT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("snapshot_id", T.LongType()),
    ("committed_at", T.TimestampType()),
    ("path", T.StringType()),
    ("body", T.StringType()),
]

TABLE_COLUMNS = {
    "lead_report": LEAD_COLUMNS,
    "lead_changes": CHANGE_COLUMNS,
    "spend_payloads": SPEND_PAYLOAD_COLUMNS,
    "spend_fallback": SPEND_FALLBACK_COLUMNS,
    "report_snapshots": SNAPSHOT_COLUMNS,
}


def struct_schema(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


LEAD_SCHEMA = struct_schema(LEAD_COLUMNS)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


_WIDENING = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.DecimalType),
    T.DecimalType: (T.DecimalType, T.IntegerType, T.LongType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if type(stored) is type(declared):
        return True
    return isinstance(stored, _WIDENING.get(type(declared), ()))


def _conform(col: str, stored: T.DataType, declared: T.DataType):
    if isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType):
        # A wall clock holding UTC: turn it into the instant without the session zone.
        micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(col))
        return F.timestamp_micros(micros).alias(col)
    if type(stored) is type(declared) and stored == declared:
        return F.col(col)
    return F.col(col).cast(declared).alias(col)


def conform(df: DataFrame, columns: list[tuple[str, T.DataType]], table: str = "table") -> DataFrame:
    """Select the declared columns in order, failing on missing or mistyped ones."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [n for n, _ in columns if n not in stored]
    if missing:
        raise SchemaMismatch(f"{table}: missing declared columns {missing}")
    wrong = [
        f"{n} is {stored[n].simpleString()}, declared {t.simpleString()}"
        for n, t in columns
        if not _compatible(stored[n], t)
    ]
    if wrong:
        raise SchemaMismatch(f"{table}: incompatible column types: {'; '.join(wrong)}")
    return df.select(*[_conform(n, stored[n], t) for n, t in columns])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the lead-funnel tables from a folder of Parquet tables."""
    raw = spark.read.parquet(table_path(tables_dir, name))
    return conform(raw, TABLE_COLUMNS[name], name)


def scan_leads(spark: SparkSession, location: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read the raw lead table with its declared 18-column schema.

    Values are unchanged: no trimming, case change, null filling or dropping.
    Instants are TIMESTAMP values, so they do not shift with the session zone.
    Any format Spark reads works (`parquet`, `orc`, `json`, `jdbc` with its
    partitioning options); a missing or mistyped column raises SchemaMismatch.
    """
    reader = spark.read.format(fmt).options(**options)
    raw = reader.load() if fmt == "jdbc" else reader.load(location)
    return conform(raw, LEAD_COLUMNS, "lead_report")


def read_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_leads(spark, table_path(tables_dir, "lead_report"))
