"""Streaming ingest: batch-grouping independence, restarts and replayed batches.

Pages are the made-up fixture pages plus a late copy of yesterday's page that
is preferred (fetched later), written to a landing folder in two steps.
"""

from __future__ import annotations

import datetime as dt
import os

from boardwatch.operators import models as M
from boardwatch.operators.pairs import day_pairs
from boardwatch.operators.snapshot import build_snapshot
from boardwatch.schemas import RANK_PAGES
from boardwatch.streaming.fetch_monitor import FetchMonitor
from boardwatch.streaming.snapshot_stream import SnapshotStream
from tests import fixtures as fx


def _pages(spark):
    rows = fx.rank_pages_rows()
    late = list(rows[0])
    late[0], late[4] = 9, dt.datetime(2024, 9, 6, 3, 0, 0)  # arrives days later, same content
    late[5] = [tuple(e[:7]) + (e[7] + 1,) + tuple(e[8:]) for e in late[5]]  # and one more exp each
    return spark.createDataFrame(rows + [tuple(late)], RANK_PAGES)


def _land(df, path, ids):
    df.where(df.fetch_id.isin(ids)).coalesce(1).write.mode("append").parquet(path)


def test_stream_restart_equals_batch(spark, scratch_dir):
    pages = _pages(spark)
    landing = os.path.join(scratch_dir, "landing")
    ckpt = os.path.join(scratch_dir, "checkpoint")
    stream = SnapshotStream(spark, os.path.join(scratch_dir, "tables"), fx.SETTINGS)
    _land(pages, landing, [2, 3])
    stream.run(landing, ckpt)
    # Stop, land the rest (yesterday's page and its late copy), restart from the checkpoint.
    _land(pages, landing, [1, 4])
    _land(pages, landing, [9])
    SnapshotStream(spark, os.path.join(scratch_dir, "tables"), fx.SETTINGS).run(landing, ckpt)
    want = build_snapshot(pages)
    assert sorted(stream.snapshot().collect()) == sorted(want.collect())
    # A replayed batch changes nothing.
    stream.process_batch(pages.where(pages.fetch_id == 2), 99)
    assert sorted(stream.snapshot().collect()) == sorted(want.collect())
    counts = {(r.date.isoformat(), r["class"]): r.characters for r in stream.class_counts().collect()}
    assert counts[(fx.TODAY, "히어로")] == 5 and counts[(fx.YESTERDAY, "아델")] == 3
    alerts = {(r.character_name, r.status_change) for r in stream.alerts().collect()}
    pairs = day_pairs(want)
    expected = {(r["class"], r.status_change) for r in
                M.band_transitions(pairs.withColumn("class", pairs.character_name), fx.SETTINGS, crossing=True).collect()
                if r.status_change != "stay here"}
    assert alerts == expected == {("a", "go Arteria!"), ("c", "go Carcion!"), ("d", "go Tallahart!"), ("h", "go Arteria!")}


def test_fetch_monitor_windows(spark, scratch_dir):
    base = dt.datetime(2024, 8, 10, 0, 0, 0)
    rows = [
        (1, "w", "2024-08-10", 1, 1, base + dt.timedelta(minutes=1), 200, 100, 10),
        (2, "w", "2024-08-10", 2, 1, base + dt.timedelta(minutes=9, seconds=59), None, 30000, None),
        (3, "w", "2024-08-10", 2, 2, base + dt.timedelta(minutes=10), 503, 50, 5),
        (4, "v", "2024-08-10", 1, 1, base + dt.timedelta(minutes=10), 200, 70, 5),
        (5, "w", "2024-08-14", 1, 1, base + dt.timedelta(days=4), 200, 60, 5),
        # Made before all others, lands days later.
        (6, "w", "2024-08-10", 3, 1, base + dt.timedelta(minutes=2), 200, 80, 5),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, world_name string, target_date string, page_no int, attempt int, "
                                     "requested_at timestamp, http_status int, elapsed_ms int, body_bytes bigint")
    landing = os.path.join(scratch_dir, "landing")
    df.where("request_id <= 2").write.parquet(landing)
    df.where("request_id between 3 and 5").write.mode("append").parquet(landing)
    mon = FetchMonitor(spark, os.path.join(scratch_dir, "tables"))
    mon.run(landing, os.path.join(scratch_dir, "checkpoint"))
    df.where("request_id = 6").write.mode("append").parquet(landing)
    mon.run(landing, os.path.join(scratch_dir, "checkpoint"))
    got = {(r.window_start.strftime("%d %H:%M"), r.world_name): (r.requests, r.failures, r.slowest_ms) for r in mon.result().collect()}
    assert got == {("10 00:00", "w"): (3, 1, 30000), ("10 00:10", "w"): (1, 1, 50), ("10 00:10", "v"): (1, 0, 70),
                   ("14 00:00", "w"): (1, 0, 60)}


def test_alert_is_retracted_when_a_preferred_copy_changes_the_level(spark, scratch_dir):
    # Made-up pages: 'z' enters Arteria on 09-01, then a preferred later copy of
    # the 09-01 page shows it still at 279, so the alert must go away.
    at = dt.datetime(2024, 9, 2, 1, 0, 0)
    def page(fid, day, level, when):
        return (fid, day, "w", 1, when, [(day, 1, "z", "w", "전사", "히어로", level, 10, 0, None)], None)
    rows = [page(1, fx.YESTERDAY, 279, at), page(2, fx.TODAY, 280, at),
            page(3, fx.TODAY, 279, at + dt.timedelta(days=3))]
    pages = spark.createDataFrame(rows, RANK_PAGES)
    stream = SnapshotStream(spark, os.path.join(scratch_dir, "tables"), fx.SETTINGS)
    stream.process_batch(pages.where("fetch_id <= 2"), 0)
    assert [r.character_name for r in stream.alerts().collect()] == ["z"]
    stream.process_batch(pages.where("fetch_id = 3"), 1)
    assert stream.alerts().count() == 0


def test_unreadable_dates_are_set_aside_and_merges_keep_the_snapshot(spark, scratch_dir):
    # Made-up page with a date that no calendar has.
    at = dt.datetime(2024, 9, 2, 1, 0, 0)
    entries = [("2024-13-45", 1, "bad", "w", "전사", "히어로", 280, 1, 0, None), (fx.TODAY, 2, "good", "w", "전사", "히어로", 280, 1, 0, None)]
    pages = _pages(spark).union(spark.createDataFrame([(20, fx.TODAY, "w", 1, at, entries, None)], RANK_PAGES))
    want = sorted(build_snapshot(pages).collect())
    assert "bad" not in {r.character_name for r in want}
    stream = SnapshotStream(spark, os.path.join(scratch_dir, "tables"), fx.SETTINGS, compact_every=2)
    for batch, ids in enumerate([[1, 20], [2, 3], [4, 9], [1], [2]]):
        stream.process_batch(pages.where(pages.fetch_id.isin(ids)), batch)
    assert sorted(stream.snapshot().collect()) == want
    assert [(r.character_name, r.reason) for r in spark.read.parquet(stream.quarantine_path).collect()] == [("bad", "unreadable_date")]
    # A merge that was stopped half-way is not read.
    os.remove(os.path.join(stream.merged_path, "upto=3", "_SUCCESS"))
    assert sorted(stream.snapshot().collect()) == want
    stream.process_batch(pages.where("fetch_id = 1"), 3)
    assert sorted(stream.snapshot().collect()) == want


def test_snapshot_is_read_without_merging_batches(spark, scratch_dir):
    pages = _pages(spark)
    stream = SnapshotStream(spark, os.path.join(scratch_dir, "tables"), fx.SETTINGS)
    stream.process_batch(pages.where("fetch_id <= 4"), 0)
    stream.process_batch(pages.where("fetch_id = 9"), 1)
    found = stream.snapshot()
    assert sorted(found.collect()) == sorted(build_snapshot(pages).collect())
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
