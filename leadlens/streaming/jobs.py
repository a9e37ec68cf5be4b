"""Runnable streaming jobs over a folder of tables.

Each job streams a table's files from `tables_dir`, processes everything
available (availableNow trigger), and returns the maintained result. The
checkpoint and output go to the given folders, or to a new run folder under
spark.checkpoint.dir. Running again with the same checkpoint and output
after new files land processes only the new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadlens import config as C
from leadlens.functions.session import run_folder
from leadlens.operators.changes import merge_winners
from leadlens.sources.runs import results_path, store
from leadlens.sources.tables import read_leads
from leadlens.streaming import streams


def _folders(spark: SparkSession, purpose: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    if output and checkpoint:
        return output, checkpoint
    run = run_folder(spark, purpose)
    return output or os.path.join(run, "output"), checkpoint or os.path.join(run, "checkpoint")


def _finish(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def streaming_daily_counts(spark: SparkSession, tables_dir: str, output: str | None = None,
                           checkpoint: str | None = None, tz: str = C.REPORT_ZONE,
                           file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running leads and hand-offs per (local day, source) as lead files arrive."""
    output, checkpoint = _folders(spark, "streaming_daily_counts", output, checkpoint)
    leads = streams.read_table_stream(spark, tables_dir, "lead_report", file_pattern, max_files_per_trigger)
    _finish(streams.start_complete(streams.daily_counts(leads, tz), output, checkpoint))
    empty = streams.daily_counts(streams.no_rows(spark, "lead_report"), tz)
    return streams.read_result(spark, output, empty)


def spend_latest_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                        checkpoint: str | None = None, file_pattern: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each campaign's latest valid lifetime spend as payload files arrive."""
    output, checkpoint = _folders(spark, "spend_latest_stream", output, checkpoint)
    payloads = streams.read_table_stream(spark, tables_dir, "spend_payloads", file_pattern, max_files_per_trigger)
    _finish(streams.start_complete(streams.latest_spend(payloads), output, checkpoint))
    empty = streams.latest_spend(streams.no_rows(spark, "spend_payloads"))
    return streams.read_result(spark, output, empty)


def lead_changes_stream_upsert(spark: SparkSession, tables_dir: str, output: str | None = None,
                               checkpoint: str | None = None, file_pattern: str | None = None,
                               max_files_per_trigger: int | None = None,
                               leads_dir: str | None = None, current_dir: str | None = None,
                               compacted: str | None = None) -> DataFrame:
    """Current lead table kept up to date from the change feed as it arrives.

    The stream maintains each lead's winning change; the current table is
    the lead table (from `leads_dir`, default `tables_dir`) with those
    winners applied, exactly as the batch merge does. It is written as a new
    run below `current_dir` (default: the folder of this job's results), which
    readers find by newest_run.
    `compacted` names a copy made by streams.compact_winners, so only the
    batches written since it are read.
    """
    output, checkpoint = _folders(spark, "lead_changes_stream_upsert", output, checkpoint)
    changes = streams.read_table_stream(spark, tables_dir, "lead_changes", file_pattern, max_files_per_trigger)
    _finish(streams.start_change_upsert(changes, output, checkpoint))
    winners = streams.read_winners(spark, output, compacted)
    current = merge_winners(read_leads(spark, leads_dir or tables_dir), winners)
    return store(current, current_dir or results_path(spark, "lead_changes_stream_upsert"))


def handoff_alerts_stream(spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """An alert for every clean lead handed to a closer within 24 hours of first contact, as leads and changes arrive."""
    output, checkpoint = _folders(spark, "handoff_alerts_stream", output, checkpoint)
    leads, changes = (
        streams.read_table_stream(spark, tables_dir, table, max_files_per_trigger=max_files_per_trigger) for table in ("lead_report", "lead_changes")
    )
    _finish(streams.start_batches(streams.quick_handoffs(leads, changes), "append", output, checkpoint))
    none = streams.quick_handoffs(streams.no_rows(spark, "lead_report"), streams.no_rows(spark, "lead_changes"))
    return streams.first_alerts(streams.read_output(spark, output, none))
