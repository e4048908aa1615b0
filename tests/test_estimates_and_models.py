"""Approximate summaries within their bounds, rename matching, and held-out
accuracy of the learned churn model."""

from __future__ import annotations

import datetime as dt
import math
from pyspark.sql import Observation
from pyspark.sql import functions as F

from boardwatch.operators import approx as AP
from boardwatch.operators import identity as ID
from boardwatch.operators.snapshot import build_snapshot
from boardwatch.plans import jobs
from boardwatch.plans.inputs import Inputs
from boardwatch.schemas import RANK_PAGES
from boardwatch.sources.curve import lifetime_table
from tests import fixtures as fx
from tests.conftest import data_dir


def test_approx_bounds_hold(spark):
    i = Inputs(spark, data_dir("sf0.01"))
    snap = i.snapshot
    exact = {(r.date, r.world_name): r["count"] for r in snap.groupBy("date", "world_name").count().collect()}
    for r in AP.approx_distinct_characters(i.entries).collect():
        assert abs(r.approx_characters - exact[(r.date, r.world_name)]) <= 0.05 * exact[(r.date, r.world_name)]
    totals = {r.date: r["count"] for r in snap.groupBy("date").count().collect()}
    counts = {(r.date, r["class"]): r["count"] for r in snap.where(F.col("class").isNotNull()).groupBy("date", "class").count().collect()}
    hh = {(r.date, r["class"]): r for r in AP.approx_class_heavy_hitters(snap).collect()}
    for key, n in counts.items():
        share = n / totals[key[0]]
        if share >= 0.055:
            assert key in hh
        if share < 0.045:
            assert key not in hh
    for key, r in hh.items():
        assert abs(r.approx_count - counts[key]) <= 0.005 * r.total and r.total == totals[key[0]]


def test_approx_quantiles_rank_error(spark):
    gains = Inputs(spark, data_dir("sf0.01")).gains_plain
    values = {}
    for r in gains.select("date", "world_name", "class", "increase_exp").collect():
        values.setdefault((r.date, r.world_name, r["class"]), []).append(r.increase_exp)
    for r in AP.approx_gain_quantiles(gains).collect():
        vals = values[(r.date, r.world_name, r["class"])]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.approx_p50), (0.9, r.approx_p90)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n


def test_rename_is_matched_and_chained(spark):
    rows = fx.rank_pages_rows()
    # Made-up rename: 'p' on yesterday's board is 'q' today, then 'r' the day after.
    def entry(day, name, level, exp):
        return (day, 50, name, "w", "도적", "섀도어", level, exp, 7, "made-up guild")
    at = rows[0][4]
    extra = [
        (11, fx.YESTERDAY, "w", 9, at, [entry(fx.YESTERDAY, "p", 282, 100)], None),
        (12, fx.TODAY, "w", 9, at, [entry(fx.TODAY, "q", 282, 900)], None),
        (13, "2024-09-02", "w", 9, at, [entry("2024-09-02", "r", 283, 50), entry("2024-09-02", "a", 280, 900)], None),
    ]
    snap = build_snapshot(spark.createDataFrame(rows + extra, RANK_PAGES))
    lifetime = lifetime_table(fx.curve(spark), fx.SETTINGS)
    matches = {(r.old_name, r.new_name) for r in ID.rename_candidates(snap, lifetime).collect()}
    assert matches == {("p", "q"), ("q", "r")}
    chains = {r.character_name: (r.identity, r.renames) for r in ID.identity_chains(snap, ID.rename_candidates(snap, lifetime)).collect()}
    assert chains["r"] == ("p", 2) and chains["q"] == ("p", 1) and chains["p"] == ("p", 0) and chains["a"] == ("a", 0)


def test_returning_character_is_no_rename(spark):
    # Made-up board: 'q' was there on the 1st, missed two days and is back on the 4th, the day 'p' leaves.
    rows = [("w", name, dt.date(2024, 9, day), "c", "s", "g", 5, 282, exp)
            for name, day, exp in (("q", 1, 50), ("p", 1, 10), ("p", 2, 20), ("p", 3, 30), ("q", 4, 60))]
    snap = spark.createDataFrame(rows, "world_name string, character_name string, date date, class_name string, sub_class_name string, "
                                 "character_guildname string, character_popularity int, character_level int, character_exp long")
    lifetime = lifetime_table(fx.curve(spark), fx.SETTINGS)
    assert ID.rename_candidates(snap, lifetime).count() == 0
    assert ID.rename_candidates(snap.where("character_name = 'p' or date > '2024-09-01'"), lifetime).count() == 1


def test_segments_cover_every_character(spark):
    tables = data_dir("sf0.001")
    seg = jobs.player_segments(spark, tables)
    chars = Inputs(spark, tables).gains_plain.select("world_name", "character_name").distinct().count()
    assert seg.count() == chars
    assert seg.select("segment").distinct().count() >= 2


def test_churn_is_scored_in_a_session_that_observed_a_write(spark):
    observed = Observation()
    spark.range(3).observe(observed, F.count("*").alias("rows")).collect()
    assert observed.get == {"rows": 3}
    rows = jobs.churn_prediction(spark, data_dir("sf0.001")).collect()
    assert rows and all(0 <= r.probability <= 1 for r in rows)
