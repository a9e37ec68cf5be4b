"""Structured Streaming versions of the lead, spend and change-feed jobs.

Each stream reads new Parquet files of a table as they land in a folder,
keeps its running result in Spark's checkpointed state store, and writes
through foreachBatch in a way that is safe to replay: a batch re-run after a
crash rewrites exactly what it wrote before. Stopping and restarting with
the same checkpoint therefore neither loses nor repeats input.

None of the aggregates uses a watermark on purpose: rows that arrive long
after their day must still count, so state is kept per key. The keys are
bounded (days x sources, campaigns, leads), and a RocksDB state store keeps
large state off the JVM heap on a cluster.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens import config as C
from leadlens.functions import columns as X
from leadlens.operators.changes import WINNER_FIELDS
from leadlens.operators.cleaning import exclude_test_records
from leadlens.operators.details import detail_columns
from leadlens.sources.runs import new_run, newest_run, remove_run
from leadlens.sources.spend import payload_columns
from leadlens.sources.tables import TABLE_COLUMNS, conform, struct_schema


def read_table_stream(spark: SparkSession, folder: str, table: str, file_pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table from a folder, in arrival order.

    `file_pattern` selects the table's files, or folders of part files, when
    the folder holds other tables too (default: `<table>*.parquet`). Files that
    are there already are checked against the declared schema, as batch reads are.
    """
    files = f"{folder}/{file_pattern or f'{table}*.parquet'}"
    stored = read_output(spark, files, None)
    if stored is not None:
        conform(stored, TABLE_COLUMNS[table], table)
    reader = spark.readStream.schema(struct_schema(TABLE_COLUMNS[table]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(files)


def daily_counts(leads: DataFrame, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Running leads and hand-offs per (local day, source label) of clean leads."""
    clean = exclude_test_records(leads).withColumn("day", X.local_day("first_contact_at", tz))
    return (
        clean.filter(F.col("day").isNotNull())
        .groupBy("day", X.source_label().alias("source"))
        .agg(F.count("*").alias("leads"), X.count_where(F.col("was_handed_off")).alias("handed_off"))
    )


def latest_spend(payloads: DataFrame) -> DataFrame:
    """Each campaign's latest valid lifetime spend, by (fetched_at, fetch_id)."""
    parsed = payloads.select("fetch_id", "source", "campaign_id", "fetched_at", payload_columns()["spend"].alias("spend"))
    latest = (
        parsed.filter(F.col("spend").isNotNull())
        .groupBy("campaign_id")
        .agg(F.max(F.struct("fetched_at", "fetch_id", "source", "spend")).alias("w"))
    )
    return latest.select(
        "campaign_id", F.col("w.source").alias("source"), F.col("w.fetch_id").alias("fetch_id"),
        F.col("w.fetched_at").alias("fetched_at"), F.col("w.spend").alias("spend"),
    )


def change_winners(changes: DataFrame) -> DataFrame:
    """Per lead, the winning change seen so far (max over (changed_at, change_id))."""
    return changes.groupBy("lead_id").agg(F.max(F.struct(*WINNER_FIELDS)).alias("w"))


def quick_handoffs(leads: DataFrame, changes: DataFrame, within: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Every change that hands a clean lead to a closer within a time after first contact, both ends included.

    Joins two streams. Either side can come first and as late as it likes, so both
    are kept as state, reduced to the rows and columns that can still matter.
    """
    clean = exclude_test_records(leads).filter(F.col("first_contact_at").isNotNull())
    contacts = clean.select("lead_id", detail_columns()["ref"].alias("ref"), X.source_label().alias("source"), "first_contact_at")
    handed_off = changes.filter((F.col("op") == "upsert") & F.col("was_handed_off")).select(
        F.col("lead_id").alias("changed_lead"), "change_id", F.col("changed_at").alias("handed_off_at"), X.closer_label().alias("closer")
    )
    until = F.col("first_contact_at") + F.make_dt_interval(secs=F.lit(int(within.total_seconds())))
    in_time = (F.col("handed_off_at") >= F.col("first_contact_at")) & (F.col("handed_off_at") <= until)
    return contacts.join(handed_off, (F.col("lead_id") == F.col("changed_lead")) & in_time).drop("changed_lead")


def first_alerts(found: DataFrame) -> DataFrame:
    """One alert per lead: its earliest quick hand-off, of several at one instant the one with the greatest change id.

    A minimum, so hand-offs that were delivered or written twice add nothing.
    """
    alert = F.struct("handed_off_at", (-F.col("change_id")).alias("order"), *[c for c in ALERT_COLUMNS if c not in ("lead_id", "handed_off_at")])
    return found.groupBy("lead_id").agg(F.min(alert).alias("a")).select("lead_id", "a.*").select(*ALERT_COLUMNS)


ALERT_COLUMNS = ("lead_id", "ref", "source", "first_contact_at", "change_id", "handed_off_at", "closer")


#: Results of its own that a running stream leaves in place, for readers that have opened one.
KEPT_RESULTS = 3


def _as_runs(path: str):
    """Write every batch's result as a run below `path`; the stream's own older runs are removed after newer ones."""
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(new_run(path))
        batch.write.parquet(written[-1])
        while len(written) > KEPT_RESULTS:
            remove_run(batch.sparkSession, written.pop(0))
    return write


def _per_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each batch owns its folder: replaying batch N rewrites folder N only.
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))
    return write


def start_complete(result: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                   name: str | None = None) -> StreamingQuery:
    """Maintain the whole (bounded) result below `output`: every batch writes a run, and newest_run names the one to read."""
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(_as_runs(output))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_change_upsert(changes: DataFrame, winners_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-lead winning changes; each batch writes the leads it updated."""
    return start_batches(change_winners(changes), "update", winners_path, checkpoint, available_now)


def start_batches(rows: DataFrame, mode: str, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write what each batch adds or updates to a folder of the batch's own below `path`."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(_per_batch(path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_output(spark: SparkSession, path: str, empty: DataFrame | None) -> DataFrame | None:
    """A stream's files, or `empty` (same columns) when there are none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return empty


def read_result(spark: SparkSession, output: str, empty: DataFrame) -> DataFrame:
    """The result that start_complete maintains, or `empty` (same columns) when no batch has run yet."""
    try:
        return spark.read.schema(empty.schema).parquet(newest_run(spark, output))
    except FileNotFoundError:
        return empty


def no_rows(spark: SparkSession, table: str) -> DataFrame:
    """An empty frame of one table's declared columns."""
    return spark.createDataFrame([], struct_schema(TABLE_COLUMNS[table]))


def read_winners(spark: SparkSession, winners_path: str, compacted_path: str | None = None) -> DataFrame:
    """Winning change per lead across every batch written so far.

    A lead updated in several batches appears in each; the max picks the
    latest winner again, so the table does not depend on batch boundaries.
    With a compacted copy (compact_winners), only the batches written after
    it are read besides it: the batch number is a partition column, so the
    older batch folders are pruned, not scanned.
    """
    batches = read_output(
        spark, winners_path, change_winners(no_rows(spark, "lead_changes")).withColumn("batch", F.lit(-1))
    )
    if compacted_path is None:
        rows = batches.select("lead_id", "w")
    else:
        compacted = spark.read.parquet(compacted_path)
        through = compacted.agg(F.max("through_batch")).first()[0]
        recent = batches if through is None else batches.filter(F.col("batch") > F.lit(through))
        rows = compacted.select("lead_id", "w").unionByName(recent.select("lead_id", "w"))
    return rows.groupBy("lead_id").agg(F.max("w").alias("w"))


def compact_winners(spark: SparkSession, winners_path: str, compacted_path: str) -> None:
    """Fold every batch written so far into one row per lead at `compacted_path`.

    The compacted copy records the last batch it folds in, so readers add
    only later batches. The stream keeps writing its own folders untouched;
    run this periodically (into a new folder each time) to keep reads short.
    """
    batches = spark.read.parquet(winners_path)
    through = batches.agg(F.max("batch")).first()[0]
    (
        batches.filter(F.col("batch") <= F.lit(through))
        .groupBy("lead_id").agg(F.max("w").alias("w"))
        .withColumn("through_batch", F.lit(through))
        .write.mode("overwrite").parquet(compacted_path)
    )
