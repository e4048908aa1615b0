"""Phrases mined in shards, against counting everything by hand in small made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from boardwatch.llm import collocations
from tests.llm.conftest import words


def expected(rows, support, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            own = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i:i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        scored = []
        for phrase, a in found.items():
            score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            inside = any(len(p) > len(phrase) and 100 * b >= 80 * a and any(p[i:i + len(phrase)] == phrase for i in range(len(p))) for p, b in found.items())
            if not inside:
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("support, top, bits", [(30, 2000, 1 << 28), (7, 40, 1 << 28), (7, 40, 1 << 10)])
def test_phrases_equal_counting_by_hand(spark, texts, monkeypatch, support, top, bits):
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    phrases = ["New York City", "by the\tway", "é漢 😀 x", "one two, one two", "a a a a a a"]
    rows = [(text, "en") for text in texts.values()]
    rows += [(f"{phrases[i % 5]} {' '.join(words(i, 12))}! {phrases[i % 3]}\n{phrases[i % 4]}  {phrases[i % 2]}", [None, "en", "de"][i % 3]) for i in range(300)]
    table = spark.createDataFrame([(*r, 1, 2, "p") for r in rows], "text string, lang string, n int, words int, phrase string").repartition(13)
    found = collocations.find_collocations(table, support, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, support, top)


def test_no_texts_have_no_phrases(spark, docs):
    assert collocations.find_collocations(docs.limit(0)).count() == 0
    assert collocations.find_collocations(docs.where("text IS NULL")).count() == 0
