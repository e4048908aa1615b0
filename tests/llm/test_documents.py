"""Line and near-duplicate removal, benchmark leaks and scores, against brute force on small tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from boardwatch.llm import decontamination, line_dedup, shingle_join
from boardwatch.llm.decontamination import ItemIndex, find_leaks, question_and_answer, words_of
from boardwatch.llm.grams import narrow, shingles
from boardwatch.llm.ngram_scoring import score_documents
from tests.llm.conftest import words


def lower(text: str) -> str:
    return text.encode().lower().decode()


def test_shared_lines_go_except_in_the_last_document(docs, texts):
    holders = defaultdict(set)
    def keyed(text):
        return [(line, lower(line).strip(" \t\n\v\f\r")) for line in (text or "").split("\n")]
    for doc_id, text in texts.items():
        for _, key in keyed(text):
            holders[key].add(doc_id)
    dropped = 0
    rows = line_dedup.drop_repeated_lines(docs).select("row.*", "n_lines", "n_dropped").collect()
    assert len(rows) == len(texts)
    for row in rows:
        lines = keyed(texts[row["doc_id"]])
        kept = [line for line, key in lines if not (len(key) >= 40 and len(holders[key]) >= 5 and max(holders[key]) != row["doc_id"])]
        assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert row["row"] == "r" and bytes(row["digest"]) == b"d"
        dropped += row["n_dropped"]
    assert dropped == 7
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_full_line_filter_changes_no_result(docs, monkeypatch):
    expected = {r["doc_id"]: sorted(map(bytes, r["digests"])) for r in line_dedup.repeated_lines(docs).collect()}
    monkeypatch.setattr(line_dedup, "SLICE_BITS", 8)
    assert {r["doc_id"]: sorted(map(bytes, r["digests"])) for r in line_dedup.repeated_lines(docs).collect()} == expected


def sets_of(texts: dict) -> dict[int, set]:
    found = {}
    for doc_id, text in texts.items():
        own = lower(text or "").encode().split()
        found[doc_id] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    return found


def groups_of(sets: dict[int, set]) -> dict[int, int]:
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("tile", [200_000, 300])
def test_near_duplicates_equal_brute_force(spark, docs, texts, monkeypatch, tile):
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", tile)
    # Chains of edits, whose ends are no longer alike, and texts built around one common passage.
    own, passage = dict(texts), words(99, 40)
    for chain in range(3):
        text = words(200 + chain, 80)
        for step in range(12):
            text = text[:step * 6] + [f"new{chain}x{step}"] + text[step * 6 + 1:]
            own[1001 + 100 * chain + (step * 7) % 12] = " ".join(text)
    for i in range(12):
        own[2000 + i] = " ".join(passage + words(300 + i, 4 * i))
    table = spark.createDataFrame([(k, t, 1, 2, 3) for k, t in own.items()], "doc_id long, text string, id int, a int, component int")
    sets = sets_of(own)
    rows = shingle_join.near_duplicates(table.union(table.where("doc_id % 2 = 0"))).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {k: len(s) for k, s in sets.items()}
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups_of(sets)
    assert len(rows) == len(own)


@pytest.mark.parametrize("above", [0, 70_000])
def test_shingles_are_distinct_and_in_order(above):
    # Short and empty texts, repeated runs, and more texts than 16 bits can number.
    some = ["", "a b", " ", "a b c d e a b c d e a b c d e", "A B C D E", "x", *[" ".join(words(k, 5 + k)) for k in range(20)]] + ["y"] * above
    owner, hashed = shingles(some, 5)
    found = list(zip(owner.tolist(), hashed.tolist()))
    assert found == sorted(set(found))
    assert Counter(owner.tolist()) == {k: len(own) for k, own in sets_of(dict(enumerate(some))).items() if own}
    assert narrow(owner).dtype == (np.uint32 if above else np.uint8)
    assert narrow(owner[:0]).dtype == np.uint8 and narrow(np.array([0, 65_535])).dtype == np.uint16


def test_near_duplicates_of_nothing(docs):
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0


def test_planted_items_are_found(spark, docs, texts):
    items = {i: " ".join(words(500 + i, 20 + i)) for i in range(12)}
    planted = {4000 + i: f"{' '.join(words(700 + i, 50 * i))} {items[i].upper()}. {' '.join(words(800 + i, 30))}" for i in range(8)}
    half = {5000: " ".join(items[9].split()[:14]) + " " + " ".join(words(900, 60))}
    table = spark.createDataFrame([*(texts | planted | half).items()], "doc_id long, text string")
    bench = spark.createDataFrame([*items.items(), (0, items[0]), (77, None), (78, ""), (79, " ! ")], "item_id long, text string")
    found = find_leaks(table, question_and_answer(bench)).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(4000 + i, i) for i in range(8)]
    assert find_leaks(docs.limit(0), question_and_answer(bench)).count() == 0
    assert find_leaks(docs, question_and_answer(bench.limit(0))).count() == 0


def test_leaks_do_not_depend_on_the_number_of_indices(spark, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(words(i % 4, 8) + words(500 + i, 6 + i))) for i in range(12)], "item_id long, text string")
    table = spark.createDataFrame([(i, " ".join(words(i % 4, 8) + words(500 + i, 6 + i)[:4 + i] + words(900 + i, 40))) for i in range(12)], "doc_id long, text string")
    whole = {(r["doc_id"], r["item_id"]): (r["score"], r["overlap"]) for r in find_leaks(table, question_and_answer(items)).collect()}
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 8)
    split = {(r["doc_id"], r["item_id"]): (r["score"], r["overlap"]) for r in find_leaks(table, question_and_answer(items)).collect()}
    assert whole and split.keys() == whole.keys()
    assert all(split[k] == pytest.approx(whole[k]) for k in whole)


def test_block_max_search_equals_scoring_every_item():
    items = [(i, " ".join(words(i % 150, 12)), " ".join(words(i + 5000, 6))) for i in range(400)]
    index = ItemIndex(items)
    for seed in range(60):
        terms = sorted({*index.terms(words_of(" ".join(words(seed, 12)[:9] + words(seed + 60, 12)))).tolist()} - {0})
        scores = Counter()
        for term in terms:
            for number, weight in zip(index.items[term], index.weights[term]):
                scores[number] += weight
        for threshold in (0.2, 0.5):
            expected = {n: s for n, s in scores.items() if s >= threshold}
            assert dict(index.above(terms, threshold)) == pytest.approx(expected)


def test_scores_equal_counting_by_hand(docs, texts):
    own = {k: lower(t or "").encode().split() for k, t in texts.items()}
    def grams(tokens):
        return Counter([()] * len(tokens) + [(w,) for w in tokens] + [*zip(tokens, tokens[1:])] + [*zip(tokens, tokens[1:], tokens[2:])])
    every = sum(map(grams, own.values()), Counter())
    rows = score_documents(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens = own[row["doc_id"]]
        others = every - grams(tokens)
        total = 0.0
        for i in range(len(tokens)):
            gram, factor = tuple(tokens[max(0, i - 2):i + 1]), 1.0
            while len(gram) > 1 and not others[gram]:
                gram, factor = gram[1:], 0.4 * factor
            total += math.log(factor * max(others[gram], 0.5) / max(others[gram[:-1]], 1))
        assert row["n_words"] == len(tokens) and row["log_score"] == pytest.approx(total)
        assert row["mean_log_score"] == (pytest.approx(total / len(tokens)) if tokens else None)
    assert score_documents(docs.limit(0)).count() == 0


