"""Run a query's reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from leadlens.functions import reference_sql

TABLES = ("lead_report", "lead_changes", "spend_payloads", "spend_fallback", "report_snapshots")


def duckdb_rows(tables_dir: str, name: str, **params) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(reference_sql.render(name, **params))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def _key(row: tuple):
    return tuple((v is None, repr(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_key)


def diff(spark_cols, spark_rows, ref_cols, ref_rows, limit: int = 5) -> str | None:
    """None when equal as multisets of rows (columns by name and order)."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: spark {list(spark_cols)} vs reference {list(ref_cols)}"
    a, b = normalized(spark_rows), normalized(ref_rows)
    if a == b:
        return None
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; only in reference: {only_b}"
