"""Small hand-made inputs for the daily models.

All names and values are made up for the tests.  Yesterday is 2024-08-31 and
today 2024-09-01; the curve is need_exp = (level - 250) * 100 for levels
260-299 and the gain threshold is 500.
"""

from __future__ import annotations

import datetime as dt

from boardwatch.config import Settings
from boardwatch.schemas import RANK_PAGES

YESTERDAY = "2024-08-31"
TODAY = "2024-09-01"
SETTINGS = Settings(min_gain=500)

# name: (family, yesterday sub-class, today sub-class, yesterday (level, exp), today (level, exp))
CHARACTERS = {
    "a": ("전사", "히어로", "히어로", (279, 2800), (280, 400)),
    "b": ("전사", "히어로", "히어로", (280, 1000), (280, 1500)),
    "c": ("전사", "히어로", "히어로", (284, 3000), (285, 1500)),
    "d": ("전사", "히어로", "히어로", (289, 3800), (290, 3000)),
    "e": ("전사", "히어로", "히어로", (275, 100), (275, 100)),
    "f": ("아델", "", "", (280, 3200), (280, 3200)),
    "g": ("아델", "", "", (281, 1350), (281, 1850)),
    "h": ("아델", "", "", (278, 2700), (280, 100)),
    "i": ("마법사", "비숍", "아크메이지(불,독)", (286, 900), (286, 600)),
    "j": ("마법사", "비숍", "비숍", (274, 0), (274, 1200)),
    "k": ("도적", "나이트로드", "나이트로드", (299, 4800), (300, 0)),
    "l": ("도적", "나이트로드", "나이트로드", (300, 0), (300, 0)),
    "m": ("궁수", "신궁", None, (277, 10), None),
    "n": ("해적", None, "", None, (276, 0)),
    "o": ("전사", None, None, (276, 0), (276, 499)),
}


def _entries(day: str, which: int):
    out = []
    for pos, (name, (family, sub_y, sub_t, y, t)) in enumerate(sorted(CHARACTERS.items())):
        state = y if which == 0 else t
        if state is None:
            continue
        sub = sub_y if which == 0 else sub_t
        out.append((day, pos + 1, name, "w", family, sub, state[0], state[1], 0, None))
    return out


def rank_pages_rows():
    """Two landed pages, one per day, plus an error body and an empty page."""
    at = dt.datetime(2024, 9, 2, 1, 0, 0)
    return [
        (1, YESTERDAY, "w", 1, at, _entries(YESTERDAY, 0), None),
        (2, TODAY, "w", 1, at, _entries(TODAY, 1), None),
        (3, TODAY, "w", 2, at, None, ("RATE_LIMITED", "made-up error body")),
        (4, TODAY, "w", 2, at, [], None),
    ]


def rank_pages(spark):
    return spark.createDataFrame(rank_pages_rows(), RANK_PAGES)


def curve(spark):
    from boardwatch.sources.curve import curve_relation

    return curve_relation(spark, [(lvl, (lvl - 250) * 100) for lvl in range(260, 300)])
