"""Near duplicates by signatures, against comparing all pairs of small made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from boardwatch.llm import minhash
from tests.llm.conftest import words


def set_of(text):
    own = (text or "").encode().lower().split()
    return frozenset(tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))) if own else frozenset()


@pytest.mark.parametrize("tile", [200_000, 300])
def test_groups_equal_comparing_all_pairs(spark, docs, texts, monkeypatch, tile):
    monkeypatch.setattr(minhash, "TILE_SHINGLES", tile)
    own, pick, passage = dict(texts), random.Random(3), words(99, 60)
    for chain in range(4):  # chains of edits, whose ends are no longer alike
        text = words(200 + chain, 100)
        for step in range(14):
            text = text[:step * 7] + [f"new{chain}x{step}"] + text[step * 7 + 1:]
            own[1001 + 100 * chain + (step * 5) % 14] = " ".join(text)
    for i in range(30):  # texts around one common passage, and edited copies of it
        own[2000 + i] = " ".join(passage + words(300 + i, 2 * i))
        own[2100 + i] = " ".join("changed" if pick.random() < 0.03 else word for word in passage)
    table = spark.createDataFrame([(k, t, 1, 2, 3) for k, t in own.items()], "doc_id long, text string, size int, set_id int, first int")
    rows = minhash.near_duplicates(table.union(table.where("doc_id % 2 = 0"))).collect()

    sets = {k: set_of(t) for k, t in own.items()}
    group = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {(k, len(s), group[k], group[k] == k) for k, s in sets.items()}
    assert len(rows) == len(own) + sum(k % 2 == 0 for k in own)


def test_minima_agree_as_often_as_sets_are_similar():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 4000, np.uint64)
    both = minhash.signatures(np.concatenate((hashes[:3000], hashes[1000:])), np.array([0, 3000]))
    assert abs((both[0] == both[1]).mean() - 0.5) < 0.15


def test_nothing_and_missing_names(spark, docs):
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
    assert minhash.near_duplicates(spark.createDataFrame([(None, "a b c d e"), (3, None)], "doc_id int, text string")).collect() == [(3, 0, 3, True)]
