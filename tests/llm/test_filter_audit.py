"""Steps of five filters in all orders, against applying them one after the other to small made-up documents."""

from __future__ import annotations

import random
import re
from itertools import permutations

from boardwatch.llm.filter_audit import adjacent_swaps, audit_filters
from tests.llm.conftest import words


def failures(doc_id, text, smallest):
    own = [w for w in re.split("[ \t-\r]+", text) if w]
    return {"A": len(own) < 200, "B": 100 * len(set(own)) < 50 * len(own), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and smallest[text] < doc_id}


def test_swaps_pass_through_every_order():
    order, seen = list("abcde"), {"abcde"}
    for swap in adjacent_swaps(5):
        order[swap:swap + 2] = order[swap + 1], order[swap]
        seen.add("".join(order))
    assert len(seen) == 120 and len([*adjacent_swaps(5)]) == 119 and not [*adjacent_swaps(1)]


def test_every_order_equals_filtering_step_by_step(spark):
    pick = random.Random(4)
    texts = [None, "", " \n", "Short & LOUD", "é漢😀" * 70] + [
        " ".join((words(i, 210) if i % 3 else words(i, 40) * 6) + ["LOUD" * 40] * (i % 2) + ["a|b"] * (i % 5 == 0)) for i in range(12)]
    rows = [(i, pick.choice(texts), pick.choice(["en", "de", None]), 0, "x") for i in range(150)]
    rows += [rows[7], rows[7], (None, texts[6], "en", 0, "x"), (None, texts[6], "en", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part int, digest string").repartition(5)
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 170, 2)] + [(4, 1, 1), (None, 1, 1)]
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    smallest, good, toxic = {}, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    expected = {}
    for part in ("en", "de", ""):
        fails = [(doc_id, failures(doc_id, text or "", smallest)) for doc_id, text, lang, *_ in rows if (lang or "") == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = fails
            for step, name in enumerate(order, 1):
                gone = [d for d, f in left if f[name]]
                left = [(d, f) for d, f in left if not f[name]]
                removed_in_all[name] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(f[name] for _, f in fails) - len(gone), sum(f[name] and sum(f.values()) == 1 for _, f in fails),
                    sum(d in good and d is not None for d in gone), sum(d in toxic and d is not None for d in gone), name]
        for key, row in expected.items():
            if key[0] == part:
                row[-1] = removed_in_all[row[-1]]
    assert {tuple(r[:3]): list(r[3:]) for r in found} == expected and len(found) == 3 * 600


def test_no_documents_give_no_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audit_filters(docs, labels).count() == 600
