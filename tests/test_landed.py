"""Stored tables that take in new landed files equal those built from all files at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boardwatch.operators.pairs import day_pairs
from boardwatch.operators.snapshot import quarantined_entries
from boardwatch.plans.inputs import Inputs
from boardwatch.sources import tables
from tests.conftest import data_dir


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def landing(spark, scratch_dir):
    """An empty folder of landed tables, and a function that lands the pages of some arrival days in it."""
    source = data_dir("sf0.001")
    tables.snapshot_files(spark, source).limit(0).write.parquet(tables.table_path(scratch_dir, "snapshot_files"))

    def land(condition, name="rank_pages", mode="append"):
        tables.read_table(spark, source, name).where(condition).coalesce(1).write.mode(mode).parquet(tables.table_path(scratch_dir, name))

    return scratch_dir, land


def stored_dates(i):
    return dict(i.landed.snapshot_folders)


def check(spark, folder):
    i = Inputs(spark, folder)
    assert rows(i.ingest()) == rows(i.built_snapshot) != []
    assert rows(i.pairs) == rows(day_pairs(i.built_snapshot))
    assert i.landed.quarantine().count() == quarantined_entries(i.entries).count()
    return i


def test_new_files_cost_only_their_dates(spark, landing):
    folder, land = landing
    land("file_date < '2024-08-20'")
    before = stored_dates(check(spark, folder))
    land("file_date = '2024-08-20'")  # the next day
    i = check(spark, folder)
    after = stored_dates(i)
    entries = i.rank_pages.where("file_date = '2024-08-20'").select(F.explode("ranking.date").alias("date"))
    held = {r["date"] for r in entries.where("try_cast(date AS date) IS NOT NULL").distinct().collect()}
    assert {date for date in after if after[date] != before.get(date)} == held and len(held) < len(after) / 2
    land("true", "snapshot_files")  # late files of earlier dates
    assert stored_dates(check(spark, folder)) != after
    assert stored_dates(Inputs(spark, folder)) == stored_dates(Inputs(spark, folder))  # nothing new, nothing written


def test_changed_files_build_the_tables_anew(spark, landing):
    folder, land = landing
    land("file_date < '2024-08-14'")
    check(spark, folder)
    land("file_date between '2024-08-12' and '2024-08-13'", mode="overwrite")
    check(spark, folder)


def test_no_rows(spark, landing):
    folder, land = landing
    land("false")
    i = Inputs(spark, folder)
    assert i.ingest().count() == i.pairs.count() == 0
