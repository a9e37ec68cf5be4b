"""Behaviour that only shows when a table has many partitions or part files."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlens.operators.details import number_rows
from leadlens.streaming import jobs as stream_jobs


def test_numbering_keeps_every_row(spark):
    """Wide rows over many partitions get exactly 1..n, in order."""
    rows = spark.range(60_000).select("id", F.xxhash64("id").alias("rank"), F.repeat(F.lit("x"), 300).alias("wide"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        numbered = number_rows(rows.repartition(13), [F.col("rank").asc(), F.col("id").asc()]).select("position", "rank").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    numbered.sort()
    assert [r.position for r in numbered] == list(range(1, 60_001))
    assert [r.rank for r in numbered] == sorted(r.rank for r in numbered)


def test_streams_read_tables_of_part_files(spark, sf001, tmp_path):
    for table in ("lead_report", "spend_payloads"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (stream_jobs.streaming_daily_counts, stream_jobs.spend_latest_stream):
        single, parts = (sorted(map(tuple, job(spark, folder).collect()), key=str) for folder in (sf001, str(tmp_path)))
        assert single and single == parts
