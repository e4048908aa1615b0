"""Results published board by board, corrected after late pages, and compared over spans of days. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

from boardwatch.operators import periods as PD
from boardwatch.operators.pairs import day_pairs
from boardwatch.operators.snapshot import build_snapshot, good_entries
from boardwatch.schemas import PAGE_FETCHES, RANK_PAGES
from boardwatch.sources.curve import lifetime_table
from boardwatch.sources.pages import raw_entries
from tests import fixtures as fx

UTC = dt.timezone.utc


def day(n: int) -> dt.date:
    return dt.date(2024, 9, n)


def page(fetch_id, date, at, levels, world="w", family="전사"):
    """A page of one date: levels maps each name to its level, or to (level, sub-class)."""
    rows = [(str(date), k + 1, name, world, family, *(("히어로", v) if isinstance(v, int) else v[::-1]), 10, 0, None)
            for k, (name, v) in enumerate(levels.items())]
    return (fetch_id, str(date), world, 1, at, rows, None)


def test_gaps_share_their_gain_evenly(spark):
    rows = [page(1, day(1), None, {"a": 260, "b": 259}), page(2, day(4), None, {"a": 261, "b": 260}), page(3, day(5), None, {"a": 261})]
    found = PD.gap_filled_daily_gain(build_snapshot(spark.createDataFrame(rows, RANK_PAGES)), lifetime_table(fx.curve(spark)))
    # Level 260 takes 1,000 exp; a level below the curve has no total.
    got = sorted((r.date.day, r.character_name, r.observed, r.gap_days, round(r.gain, 6), round(r.lifetime_exp, 6)) for r in found.collect())
    assert got == [(2, "a", False, 3, 333.333333, 343.333333), (3, "a", False, 3, 333.333333, 676.666667),
                   (4, "a", True, 3, 333.333333, 1010.0), (5, "a", True, 1, 0.0, 1010.0)]


def test_class_changes_are_compared_with_keepers(spark):
    trace = [("w", "x", day(d), "old" if d < 4 else "new") for d in (1, 2, 3, 5, 6)] + [("v", "k", day(d), "old") for d in (2, 6)]
    trace += [("w", "y", day(3), "new"), ("w", "y", day(4), "old"), ("w", "x", day(4), None)]
    gains = [("w", "x", day(2), 10), ("w", "x", day(3), 20), ("w", "x", day(5), 1000), ("w", "x", day(6), 50), ("w", "x", day(7), None),
             ("v", "k", day(2), 4), ("v", "k", day(6), 6), ("w", "y", day(3), 7), ("w", "y", day(6), 7)]
    found = PD.class_change_effect(spark.createDataFrame(trace, "world_name string, character_name string, date date, class string"),
                                   spark.createDataFrame(gains, "world_name string, character_name string, date date, increase_exp long"))
    # Nobody kept the class that 'y' left, so this change can't be compared.
    assert [tuple(r) for r in found.collect()] == [("old", "new", 1, 15.0, 50.0, 33.0)]
