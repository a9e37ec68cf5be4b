"""Streams reach the batch result, also when stopped and restarted midway.

The input table is split by the test into several files that land in a
folder in two rounds; the stream is stopped after the first round and
restarted on the same checkpoint, and must then equal the batch job.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from leadlens.plans import jobs
from leadlens.sources.tables import SchemaMismatch
from leadlens.streaming import jobs as stream_jobs
from leadlens.streaming import streams


def _split(src: str, folder: str, table: str, parts: int, sort_by: str | None = None) -> list[tuple]:
    """Pieces of a table, each with the file name it lands under."""
    t = pq.read_table(src)
    if sort_by:
        t = t.sort_by(sort_by)
    n = t.num_rows
    return [
        (os.path.join(folder, f"{table}-{i:03d}.parquet"), t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts))
        for i in range(parts)
    ]


def _land(pieces: list[tuple]) -> None:
    for path, piece in pieces:
        pq.write_table(piece, path)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="leadlens-stream-")


def test_daily_counts_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    paths = _split(os.path.join(sf001, "lead_report.parquet"), landing, "lead_report", 6, sort_by="lead_id")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _land(paths[:3])
    stream_jobs.streaming_daily_counts(spark, landing, output=out, checkpoint=ck, max_files_per_trigger=1)
    _land(paths[3:])
    final = stream_jobs.streaming_daily_counts(spark, landing, output=out, checkpoint=ck, max_files_per_trigger=1)
    batch = jobs.daily_kpis_by_source(spark, sf001).select("day", "source", "leads", "handed_off")
    assert _rows(final) == _rows(batch)


def test_stopped_batch_leaves_the_last_counts(spark, sf001, scratch):
    landing, out, ck = (os.path.join(scratch, name) for name in ("in", "out", "ck"))
    os.makedirs(landing)
    paths = _split(os.path.join(sf001, "lead_report.parquet"), landing, "lead_report", 6)
    _land(paths)
    expected = _rows(stream_jobs.streaming_daily_counts(spark, landing, output=out, checkpoint=ck, max_files_per_trigger=1))
    assert len(os.listdir(out)) == streams.KEPT_RESULTS
    os.makedirs(os.path.join(out, "run-99999999999999999999-midway"))  # as a write that was stopped leaves it
    assert _rows(streams.read_result(spark, out, stream_jobs.streaming_daily_counts(spark, sf001).limit(0))) == expected


def test_files_without_a_declared_column_are_refused(spark, sf001, scratch):
    pq.write_table(pq.read_table(os.path.join(sf001, "lead_report.parquet")).drop(["source"]), os.path.join(scratch, "lead_report.parquet"))
    with pytest.raises(SchemaMismatch, match="source"):
        stream_jobs.streaming_daily_counts(spark, scratch)


def test_change_upsert_restart_in_arrival_order(spark, sf001, scratch):
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    paths = _split(os.path.join(sf001, "lead_changes.parquet"), landing, "lead_changes", 5, sort_by="ingested_at")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _land(paths[:2])
    stream_jobs.lead_changes_stream_upsert(spark, landing, output=out, checkpoint=ck, leads_dir=sf001)
    _land(paths[2:])
    current = os.path.join(scratch, "current")
    final = stream_jobs.lead_changes_stream_upsert(spark, landing, output=out, checkpoint=ck,
                                                   max_files_per_trigger=1, leads_dir=sf001, current_dir=current)
    assert _rows(final) == _rows(jobs.lead_changes_merge(spark, sf001))


@pytest.mark.parametrize("leads_first", [True, False])
def test_alerts_restart_with_either_table_first(spark, sf01, scratch, leads_first):
    landing, out, ck = (os.path.join(scratch, name) for name in ("in", "out", "ck"))
    os.makedirs(landing)
    leads = _split(os.path.join(sf01, "lead_report.parquet"), landing, "lead_report", 2)
    changes = _split(os.path.join(sf01, "lead_changes.parquet"), landing, "lead_changes", 3)
    _land(leads[:1] if leads_first else changes)
    stream_jobs.handoff_alerts_stream(spark, landing, output=out, checkpoint=ck)
    _land([*leads, *changes][1:] if leads_first else leads)
    _land([(os.path.join(landing, "lead_changes-again.parquet"), changes[0][1])])  # delivered twice
    final = stream_jobs.handoff_alerts_stream(spark, landing, output=out, checkpoint=ck, max_files_per_trigger=2)
    assert _rows(final) == _rows(stream_jobs.handoff_alerts_stream(spark, sf01)) and final.count() > 0


def test_spend_latest_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    paths = _split(os.path.join(sf001, "spend_payloads.parquet"), landing, "spend_payloads", 4)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _land(paths[2:])
    stream_jobs.spend_latest_stream(spark, landing, output=out, checkpoint=ck)
    _land(paths[:2])
    final = stream_jobs.spend_latest_stream(spark, landing, output=out, checkpoint=ck)
    expected = stream_jobs.spend_latest_stream(spark, sf001)
    assert _rows(final) == _rows(expected)


def test_compacted_winners_read_like_all_batches(spark, sf001, scratch):
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    pieces = _split(os.path.join(sf001, "lead_changes.parquet"), landing, "lead_changes", 6, sort_by="ingested_at")
    out, ck, compacted = os.path.join(scratch, "out"), os.path.join(scratch, "ck"), os.path.join(scratch, "compacted")
    _land(pieces[:3])
    stream_jobs.lead_changes_stream_upsert(spark, landing, output=out, checkpoint=ck, max_files_per_trigger=1,
                                           leads_dir=sf001)
    streams.compact_winners(spark, out, compacted)
    _land(pieces[3:])
    final = stream_jobs.lead_changes_stream_upsert(spark, landing, output=out, checkpoint=ck, max_files_per_trigger=1,
                                                   leads_dir=sf001, compacted=compacted)
    assert _rows(streams.read_winners(spark, out, compacted)) == _rows(streams.read_winners(spark, out))
    assert _rows(final) == _rows(jobs.lead_changes_merge(spark, sf001))


def test_streams_without_input_files(spark, sf001, scratch):
    landing = os.path.join(scratch, "empty")
    os.makedirs(landing)
    current = stream_jobs.lead_changes_stream_upsert(spark, landing, leads_dir=sf001)
    assert _rows(current) == _rows(jobs.scan_leads(spark, sf001))
    assert stream_jobs.streaming_daily_counts(spark, landing).count() == 0
    assert stream_jobs.spend_latest_stream(spark, landing).count() == 0
