"""Streams fed in several files and restarted part-way end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.conftest import normalized, sf_dir
from volatix.plans import history, maintenance, snapshot
from volatix.sources import buckets
from volatix.streaming import jobs

PARTS = 4


def _feed_folder(source_dir: str, table: str, order: str) -> tuple[str, list[tuple[str, object]]]:
    """A data folder holding ``table`` as PARTS files in arrival order, written later one by one."""
    data = pq.read_table(f"{source_dir}/{table}.parquet")
    data = data.take(pc.sort_indices(data, [(order, "ascending")]))
    step = -(-data.num_rows // PARTS)
    chunks = [data.slice(i * step, step) for i in range(PARTS)]
    folder = tempfile.mkdtemp(prefix="volatix-feed-")
    os.makedirs(f"{folder}/{table}.parquet")
    return folder, [(f"{folder}/{table}.parquet/part-{i:05d}.parquet", c) for i, c in enumerate(chunks)]


def _rows(df, cols):
    return normalized([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


HISTORY_STREAMS = [
    ("stream_ingest_history", history.ingest_price_history),
    ("stream_history_dedupe", history.dedupe_price_history),
    ("stream_history_profile", history.history_profile),
    ("stream_daily_close", history.daily_close_history),
    ("stream_rolling_volatility", history.rolling_price_stddev),
]


@pytest.mark.parametrize("name,batch_job", HISTORY_STREAMS)
def test_history_stream_restart_equals_batch(spark, name, batch_job, out_dir):
    source = sf_dir("sf0.001")
    folder, parts = _feed_folder(source, "coin_history", "seq")
    stream_job = getattr(jobs, name)
    for path, chunk in parts[:2]:
        pq.write_table(chunk, path)
    stream_job(spark, folder, out_dir=out_dir, max_files=1)
    for path, chunk in parts[2:]:
        pq.write_table(chunk, path)
    got = stream_job(spark, folder, out_dir=out_dir, max_files=1)
    again = stream_job(spark, folder, out_dir=out_dir, max_files=1)
    kwargs = {"out_dir": tempfile.mkdtemp(prefix="volatix-batch-")} if name == "stream_ingest_history" else {}
    want = batch_job(spark, source, **kwargs)
    cols = [c for c in want.columns]
    assert _rows(got, cols) == _rows(want, cols)
    assert _rows(again, cols) == _rows(want, cols)


def test_daily_stats_on_time_leaves_out_late_rows(spark, out_dir):
    source = sf_dir("sf0.001")
    folder, parts = _feed_folder(source, "coin_history", "seq")
    for path, chunk in parts:
        pq.write_table(chunk, path)
    got = jobs.stream_daily_stats_on_time(spark, folder, out_dir=out_dir, max_files=1)
    from tests.conftest import duck_rows

    cols, want = duck_rows(source, jobs.STREAM_DAILY_STATS_ON_TIME_SQL)
    assert _rows(got, cols) == normalized(want)


@pytest.mark.parametrize(
    "name,batch_job,cols",
    [
        ("stream_volatility_labels", snapshot.volatility_labels, None),
        ("stream_snapshot_upsert", snapshot.latest_snapshot_per_asset, maintenance.CURRENT_SNAPSHOT_COLUMNS),
    ],
)
def test_snapshot_stream_restart_equals_batch(spark, name, batch_job, cols, out_dir):
    source = sf_dir("sf0.01")
    # Captures arrive in any order: feed them newest first.
    folder, parts = _feed_folder(source, "coin_snapshot", "captured_at")
    parts = list(reversed(parts))
    stream_job = getattr(jobs, name)
    pq.write_table(parts[0][1], parts[0][0])
    stream_job(spark, folder, out_dir=out_dir, max_files=1)
    for path, chunk in parts[1:]:
        pq.write_table(chunk, path)
    got = stream_job(spark, folder, out_dir=out_dir, max_files=1)
    want = batch_job(spark, source)
    cols = cols or want.columns
    assert _rows(got, cols) == _rows(want, cols)


def test_merge_and_upsert_reruns_change_nothing(spark, out_dir):
    source = sf_dir("sf0.01")
    first = maintenance.merge_history_increment(spark, source, out_dir=f"{out_dir}/h")
    second = maintenance.merge_history_increment(spark, source, out_dir=f"{out_dir}/h")
    want = history.dedupe_price_history(spark, source)
    cols = want.columns
    assert _rows(first, cols) == _rows(want, cols) == _rows(second, cols)
    cur = maintenance.upsert_snapshot_current(spark, source, out_dir=f"{out_dir}/s")
    cur2 = maintenance.upsert_snapshot_current(spark, source, out_dir=f"{out_dir}/s")
    latest = snapshot.latest_snapshot_per_asset(spark, source)
    cc = maintenance.CURRENT_SNAPSHOT_COLUMNS
    assert _rows(cur, cc) == _rows(latest, cc) == _rows(cur2, cc)


def stop(*_):
    raise InterruptedError


def test_interrupted_merge_is_rerun_cleanly(spark, out_dir, monkeypatch):
    """A merge whose files were written but never logged is ignored, and the next attempt writes its own."""
    source = sf_dir("sf0.001")
    table = maintenance.history_store(spark, f"{out_dir}/h/history")
    hist = history.read_history(spark, source)
    monkeypatch.setattr(buckets.Log, "add", stop)
    with pytest.raises(InterruptedError):
        table.merge(maintenance.history_versions(hist.limit(10)), maintenance.merge_history_versions, "stopped")
    monkeypatch.undo()
    assert table.read().count() == 0
    got = maintenance.merge_history_increment(spark, source, out_dir=f"{out_dir}/h")
    want = history.dedupe_price_history(spark, source)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_streamed_statistics_are_merged_from_what_was_stored(spark, out_dir, monkeypatch):
    merged, merge = [], buckets.BucketedTable.merge
    monkeypatch.setattr(buckets.BucketedTable, "merge", lambda table, rows, *rest, **more: merged.append(rows.inputFiles()) or merge(table, rows, *rest, **more))
    assert jobs.stream_daily_stats_on_time(spark, sf_dir("sf0.001"), out_dir).count() > 0
    assert merged and all(files and all("/changes/" in file for file in files) for files in merged)
