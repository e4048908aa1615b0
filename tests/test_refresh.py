"""The stored snapshot and stored character periods, brought up to date in parts, equal building them at once."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from boardwatch.operators import periods as PD
from boardwatch.plans import jobs
from boardwatch.plans.inputs import Inputs
from boardwatch.schemas import RANK_PAGES, SNAPSHOT_FILES
from tests.conftest import data_dir

UTC = dt.timezone.utc


def page(fetch_id, file_date, at, entries):
    """A made-up page: entries are (date, position, name, level, guild)."""
    return (fetch_id, file_date, "w", 1, at, [(d, pos, name, "w", "전사", "히어로", level, 10, 0, guild) for d, pos, name, level, guild in entries], None)


def batches():
    first, second, third = (dt.datetime(2024, 9, day, hour, tzinfo=UTC) for day, hour in ((1, 23), (2, 0), (4, 12)))
    return [
        page(1, "2024-09-01", first, [("2024-09-01", 1, "a", 280, None), ("2024-09-01", 2, "b", 281, "g"), ("2024-08-31", 3, "c", 282, "g")]),
        page(2, "2024-09-02", second, [("2024-09-02", 1, "a", 280, None), ("2024-09-01", 9, "b", 299, "stale copy, not preferred")]),
        page(3, "2024-09-01", third, [("2024-09-01", 1, "a", 280, None), ("2024-09-01", 2, "b", 282, "g"), ("2024-09-01", 3, "d", 283, "")]),
        page(4, "2024-09-02", third, [("2024-09-02", 1, "a", 280, None)]),
    ]


def test_periods_merge_in_any_order(spark):
    snapshot = Inputs(spark, data_dir("sf0.001")).snapshot.where(F.col("date").between("2024-08-18", "2024-08-27")).persist()
    expected = sorted(map(str, PD.character_history(PD.merge_history(None, snapshot)).collect()))
    dates = sorted(r.date for r in snapshot.select("date").distinct().collect())
    random.Random(5).shuffle(dates)
    # One date comes in twice, first with other guilds.
    stored = PD.merge_history(None, snapshot.where(F.col("date") == dates[4]).withColumn("character_guildname", F.lit("old")))
    for part in (dates[:3], dates[3:8], dates[2:5], dates[8:]):
        stored = PD.merge_history(stored, snapshot.where(F.col("date").isin(part)))
    assert sorted(map(str, PD.character_history(stored).collect())) == expected
    snapshot.unpersist()


def test_gain_forecast_beats_the_last_value_and_reads_no_later_day(spark):
    gains = Inputs(spark, data_dir("sf0.01")).gains_plain.persist()
    last = gains.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=7)
    known = {r["class"]: r.value for r in gains.where(F.col("date") <= cut).groupBy("class", "date").agg(F.avg("increase_exp").alias("mean"))
             .groupBy("class").agg(F.max_by("mean", "date").alias("value")).collect()}
    rows = PD.class_gain_forecast(gains).collect()
    assert sum(abs(r.predicted_avg - r.actual_avg) for r in rows) <= 0.9 * sum(abs(known[r["class"]] - r.actual_avg) for r in rows)
    changed = gains.withColumn("increase_exp", F.when(F.col("date") > F.lit(cut), 7).otherwise(F.col("increase_exp")))
    assert {(r.date, r["class"], r.predicted_avg) for r in PD.class_gain_forecast(changed).collect()} == {(r.date, r["class"], r.predicted_avg) for r in rows}
    gains.unpersist()


def test_stored_character_tables_take_in_dates_late_and_twice(spark, scratch_dir):
    folder = data_dir("sf0.001")
    dates = sorted(r.date for r in Inputs(spark, folder).snapshot.select("date").distinct().collect())
    for job in (jobs.latest_character_state, jobs.character_history):
        kept = os.path.join(scratch_dir, job.__name__)
        for part in (dates[10:], dates[:12]):
            merged = job(spark, folder, kept, part)
        assert sorted(map(str, merged.collect())) == sorted(map(str, job(spark, folder).collect()))
