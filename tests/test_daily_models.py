"""The daily models on the hand-made fixture, against hand-worked results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boardwatch.operators import models as M
from boardwatch.operators.pairs import day_pairs
from boardwatch.operators.snapshot import build_snapshot
from boardwatch.sources.curve import lifetime_table
from tests import fixtures as fx

TODAY = dt.date(2024, 9, 1)


@pytest.fixture(scope="module")
def inputs(spark):
    snapshot = build_snapshot(fx.rank_pages(spark)).cache()
    curve = fx.curve(spark)
    pairs = day_pairs(snapshot).cache()
    return snapshot, curve, pairs


def _today(df):
    return df.where(F.col("date") == F.lit(TODAY))


def test_counts(inputs):
    snapshot, curve, pairs = inputs
    assert _today(snapshot).count() == 14
    assert _today(pairs).count() == 13
    assert _today(M.exp_gain(pairs, curve)).count() == 12
    forecast = M.level_up_forecast(M.gains_for_forecast(pairs, curve), curve, fx.SETTINGS)
    assert _today(forecast).count() == 11


def test_gain_rank_and_forecast(inputs):
    snapshot, curve, pairs = inputs
    gains = {r.character_name: (r.increase_exp, r.exp_rank) for r in _today(M.exp_gain(pairs, curve)).collect()}
    assert gains == {
        "a": (500, 4), "b": (500, 4), "c": (1900, 2), "d": (3100, 1), "e": (0, 10), "f": (0, 10),
        "g": (500, 4), "h": (200, 8), "i": (-300, 12), "j": (1200, 3), "k": (100, 9), "o": (499, 7),
    }
    forecast = M.level_up_forecast(M.gains_for_forecast(pairs, curve), curve, fx.SETTINGS)
    got = {r.character_name: (r.need_exp_level_up, r.need_day_level_up) for r in _today(forecast).collect()}
    assert got == {
        "a": (2600, "5.0"), "b": (1500, "3.0"), "c": (2000, "1.0"), "d": (1000, "Congratulation!"),
        "e": (2400, "we need you T^T"), "f": (-200, "we need you T^T"), "g": (1250, "3.0"),
        "h": (2900, "15.0"), "i": (3000, "-10.0"), "j": (1200, "Congratulation!"), "o": (2101, "4.0"),
    }


def test_class_distribution(inputs):
    snapshot, _, _ = inputs
    rows = {r["class"]: r for r in _today(M.class_distribution(snapshot)).collect()}
    cols = ("Tallahart", "Carcion", "Arteria", "Dowonkyung", "sum", "rank")
    got = {c: tuple(r[k] for k in cols) for c, r in rows.items()}
    assert got == {
        "히어로": (1, 1, 2, 1, 5, 1),
        "나이트로드": (2, None, None, None, None, 2),
        "아크메이지(불,독)": (None, 1, None, None, None, 2),
        "아델": (None, None, 3, None, None, 2),
        "해적": (None, None, None, 1, None, 2),
        "비숍": (None, None, None, None, None, 2),
        None: (None, None, None, 1, None, 2),
    }
    assert rows[None]["key_value"] is None
    assert rows["히어로"]["key_value"] == "2024-09-01-히어로"
    filled = {r["class"]: (r["sum"], r["rank"]) for r in _today(M.class_distribution(snapshot, fill_zero=True)).collect()}
    assert filled["히어로"] == (5, 1) and filled["아델"] == (3, 2) and filled["비숍"] == (0, 7)


def test_class_gain_ranking(inputs):
    _, curve, pairs = inputs
    gains = M.gains_for_forecast(pairs, curve)
    got = {
        (r["class"], r.status): (r["count"], int(r.increase_exp_sum), r.increase_exp_max, r.increase_exp_avg, r.hunting_rank)
        for r in _today(M.class_gain_ranking(gains, fx.SETTINGS)).collect()
    }
    assert got == {
        ("히어로", "Arteria"): (2, 1000, 500, 500.0, 1),
        ("아델", "Arteria"): (1, 500, 500, 500.0, 1),
        ("히어로", "Carcion"): (1, 1900, 1900, 1900.0, 1),
        ("히어로", "Tallahart"): (1, 3100, 3100, 3100.0, 1),
        ("비숍", "274"): (1, 1200, 1200, 1200.0, 1),
    }


def test_class_trace_and_transitions(inputs):
    snapshot, _, pairs = inputs
    trace = {r.character_name: r["class"] for r in _today(M.class_trace(snapshot, fx.SETTINGS)).collect()}
    assert len(trace) == 11 and trace["n"] == "" and trace["o"] is None and "f" not in trace
    moves = {(r["class"], r.status_change): r["count"] for r in _today(M.band_transitions(pairs, fx.SETTINGS)).collect()}
    assert moves == {
        ("히어로", "go Arteria!"): 1, ("히어로", "go Carcion!"): 1, ("히어로", "go Tallahart!"): 1,
        ("히어로", "stay here"): 2, ("아델", "stay here"): 3, ("나이트로드", "stay here"): 2,
        ("비숍", "stay here"): 1, ("아크메이지(불,독)", "stay here"): 1, (None, "stay here"): 1,
    }
    crossing = {(r["class"], r.status_change) for r in
                _today(M.band_transitions(pairs, fx.SETTINGS, crossing=True)).collect()}
    assert ("아델", "go Arteria!") in crossing


def test_exact_gain_corrects_multi_level_jump(spark, inputs):
    _, curve, pairs = inputs
    lifetime = lifetime_table(curve, fx.SETTINGS)
    exact = {r.character_name: r.increase_exp for r in _today(M.exp_gain_exact(pairs, lifetime)).collect()}
    default = {r.character_name: r.increase_exp for r in _today(M.exp_gain(pairs, curve)).collect()}
    assert exact["h"] == 3100
    for name in ("a", "b", "c", "d", "e", "f", "g", "i", "j", "o"):
        assert exact[name] == default[name]
    # 299 -> 300 reaches the top level: the whole last level counts.
    assert exact["k"] == 100 and exact["l"] == 0


def test_display_orders(inputs):
    _, curve, pairs = inputs
    shown = M.for_display("day_pairs", _today(pairs)).collect()
    assert [r.level_up_amount for r in shown][:2] == [2, 1] and shown[-1].level_up_amount == 0
    forecast = M.level_up_forecast(M.gains_for_forecast(pairs, curve), curve, fx.SETTINGS)
    rows = [(r.character_level, r.need_day_level_up) for r in M.for_display("level_up_forecast", _today(forecast)).collect()]
    assert rows[0] == (290, "Congratulation!")
    at_280 = [t for lvl, t in rows if lvl == 280]
    assert at_280 == ["15.0", "3.0", "5.0", "we need you T^T"]
    gains = [r.increase_exp for r in M.for_display("exp_gain", _today(M.exp_gain(pairs, curve))).collect()]
    assert gains == sorted(gains, reverse=True)
