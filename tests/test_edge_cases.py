"""Hand-worked rows for cases that ordinary days lack: tiny gains, emptied dates, long-stale entries, quoted names."""

from __future__ import annotations

import datetime as dt
from boardwatch.operators.snapshot import build_snapshot, build_snapshot_range
from tests.test_publishing import _inputs

DAY = dt.date(2024, 9, 1)


def test_range_ingest_keeps_entries_that_are_days_stale(spark):
    entry = (str(DAY), 1, "a", "w", "c", "", 260, 5, 0, None)
    pages = spark.createDataFrame(
        [(1, "2024-09-04", "w", 1, dt.datetime(2024, 9, 4), [entry], None)],
        "fetch_id long, file_date string, world_name string, page_no int, fetched_at timestamp, ranking array<struct<date: string, "
        "ranking: long, character_name: string, world_name: string, class_name: string, sub_class_name: string, character_level: long, "
        "character_exp: long, character_popularity: long, character_guildname: string>>, error struct<name: string, message: string>")
    assert build_snapshot_range(pages, None, DAY, DAY).collect() == build_snapshot(pages).collect() != []
