"""Sinks and pipelines: JDBC append and replace, search documents, backfill reruns,
and the page archive read back into the snapshot."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from boardwatch.operators.snapshot import build_snapshot, deduplicate, good_entries
from boardwatch.plans import archive as AR
from boardwatch.plans import cli, jobs
from tests import fixtures as fx
from tests.conftest import data_dir

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _inputs(spark):
    return build_snapshot(fx.rank_pages(spark)), fx.curve(spark)


def test_archive_round_trip(spark, scratch_dir):
    # Made-up files: a merged one of two days whose second page wins by position, and a truncated one.
    entry = {"date": fx.TODAY, "ranking": 1, "character_name": "a", "world_name": "w", "class_name": "전사",
             "sub_class_name": "히어로", "character_level": 270, "character_exp": 5}
    body = json.dumps([{"ranking": [entry]}, {"ranking": [entry | {"character_level": 275}]}], ensure_ascii=False)
    saved = dt.datetime(2024, 9, 2, 1, 0, 0, 123457)
    files = spark.createDataFrame([(f"ranking_{fx.YESTERDAY}_{fx.TODAY}_w_1.json", saved, body),
                                   (f"ranking_{fx.TODAY}_w_1.json", saved.replace(microsecond=123456), body[:-9])],
                                  "file_name string, saved_at timestamp, body string")
    pages = fx.rank_pages(spark)
    path = os.path.join(scratch_dir, "archive")
    AR.write_archive(AR.all_pages(pages, files), path)
    back = AR.read_archive(spark, path)
    index = {(r.source, r.page_index, r.n_entries, r.has_ranking) for r in AR.page_index(back).collect()}
    merged = f"file:ranking_{fx.YESTERDAY}_{fx.TODAY}_w_1.json"
    assert index == {("fetch:1", 0, 14, True), ("fetch:2", 0, 14, True), ("fetch:3", 0, 0, False), ("fetch:4", 0, 0, True),
                     (merged, 0, 1, True), (merged, 1, 1, True)}
    again = deduplicate(good_entries(AR.archive_entries(back))).collect()
    assert sorted(again, key=str) == sorted(build_snapshot(pages, files).collect(), key=str)
    assert [r.character_level for r in again if r.character_name == "a" and str(r.date) == fx.TODAY] == [275]


def test_daily_command_needs_a_database():
    with pytest.raises(SystemExit):
        cli.main(["daily", "--tables", "anywhere"])


def test_range_ingest_equals_full_ingest(spark, scratch_dir):
    from boardwatch.operators.snapshot import build_snapshot_range, read_snapshot, write_snapshot
    from boardwatch.plans.inputs import Inputs
    from tests.conftest import data_dir

    i = Inputs(spark, data_dir("sf0.01"), materialize=False)
    full = i.built_snapshot.where("date between date'2024-08-30' and date'2024-09-02'")
    part = build_snapshot_range(i.rank_pages, i.snapshot_files, "2024-08-30", "2024-09-02")
    assert sorted(part.collect()) == sorted(full.collect())
    path = os.path.join(scratch_dir, "snapshot")
    write_snapshot(part, path)
    write_snapshot(build_snapshot_range(i.rank_pages, i.snapshot_files, "2024-09-01", "2024-09-01"), path)
    assert read_snapshot(spark, path).count() == full.count()
    assert read_snapshot(spark, path, "2024-09-01", "2024-09-01").count() == full.where("date = date'2024-09-01'").count()


def test_merged_archive_is_compressed_in_bounded_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(AR, "PAGES_PER_FILE", 100)
    path = os.path.join(scratch_dir, "pages")
    pages = jobs.snapshot_merge(spark, data_dir("sf0.001"), path)
    files = [name for name in os.listdir(path) if name.startswith("part-")]
    assert all(name.endswith(".json.gz") for name in files) and len(files) >= pages.count() / 100


def test_each_period_and_world_is_compressed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "weeks")
    jobs.period_merge(spark, data_dir("sf0.001"), out_dir=path)
    files = [name for _, _, names in os.walk(path) for name in names if name.startswith("part-")]
    assert files and all(name.endswith(".json.gz") for name in files)


def test_periods_are_ranked_from_a_compressed_archive(spark, scratch_dir):
    path = os.path.join(scratch_dir, "pages")
    assert not jobs.period_class_distribution(spark, data_dir("sf0.001"), out_dir=path).isEmpty()
    assert all(name.endswith(".json.gz") for name in os.listdir(path) if name.startswith("part-"))
