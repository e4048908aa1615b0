"""Exact search against brute force, language identification on held-out texts, and the whole pipeline."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from boardwatch.llm import nearest_vectors as nearest
from boardwatch.llm.language_id import fit_languages, identify_languages
from tests.llm.conftest import odd_texts, words


def test_neighbours_equal_brute_force(spark, monkeypatch):
    pick = random.Random(3)
    rows = [(i, [pick.choice([-0.5, 0.25, 0.1, 1.0]) for _ in range(4)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 1.0, 1.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4), (304, [1.0] * 3), (305, [])]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], "vec_id long, embedding array<float>, id int, score int").repartition(5)
    whole = {r["id"]: r["vector"] for r in nearest.whole_numbers(table, "vec_id", "embedding", 1024).collect()}
    assert len(whole) == 302
    expected = {}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    for tile_bytes in (32 << 20, 200):
        monkeypatch.setattr(nearest, "TILE_BYTES", tile_bytes)
        found = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
        assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == expected
        assert len(found) == len(expected)
    assert nearest.nearest_vectors(table.limit(0), table).count() == nearest.nearest_vectors(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("n", [11, 25, 40, 41])
def test_few_vectors_in_one_partition_give_all_neighbours(spark, n):
    rows = [(i, [float(i % 7), float(-i % 5)]) for i in range(n)]
    table = spark.createDataFrame([*rows, rows[0], rows[0]], "vec_id long, embedding array<float>").coalesce(1)
    found = nearest.nearest_vectors(table, table.where("vec_id in (0, 3)").distinct(), scale=1).collect()
    expected = set()
    for q in (0, 3):
        others = [r for r in [*rows, rows[0], rows[0]] if r[0] != q]
        best = sorted((-sum(a * b for a, b in zip(rows[q][1], v)), i) for i, v in others)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert len(found) == 20 and {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found} == expected


LETTERS = {"en": ["the", "ing", "wh"], "de": ["sch", "ung", "ei"], "fr": ["eau", "ou", "é"], "es": ["ción", "os", "ñ"], "xx": ["zz", "qa", "vu"]}


def labelled(seed: int, n: int) -> list[tuple]:
    pick = random.Random(seed)
    langs = [pick.choice([*LETTERS]) for _ in range(n)]
    return [(seed * 1000 + i, " ".join("".join(pick.choices([*LETTERS[lang], "an", "er", "on"], k=4)) for _ in range(25)), lang) for i, lang in enumerate(langs)]


def test_languages_of_held_out_texts(spark, docs, texts):
    schema = "doc_id long, text string, lang string"
    model = fit_languages(spark.createDataFrame([*labelled(1, 200), (5, None, "en"), (6, "", "de"), (7, "no label", None)], schema))
    new = {i: (text, lang) for i, text, lang in labelled(2, 200)}
    found = identify_languages(spark.createDataFrame([(i, *v) for i, v in new.items()], schema), model).collect()
    assert sum(r["lang_pred"] == new[r["doc_id"]][1] for r in found) >= 190
    odd = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert len(odd) == len(texts)
    for doc_id, row in odd.items():
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[doc_id] or ""))
        assert 0 <= row["score"] <= 1
    untrained = fit_languages(docs)
    assert {r["lang_pred"] for r in identify_languages(docs, untrained).collect()} == {"und"}


def test_pipeline_keeps_clean_documents(spark, scratch_dir):
    item = " ".join(words(900, 30))
    rows = [(i, text, "en" if i % 2 else None, "s", 1, "x") for i, text in enumerate(odd_texts())]
    rows += [(100, f"{item} {' '.join(words(901, 30))}", "en", "s", 1, "x"), (101, " ".join(words(902, 50)), "en", "s", 1, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, language string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    # Gone: three without letters, copies and edits of the sixth text, the text with the item.
    assert kept == {3, 4, 5, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 101}


def test_unlabelled_documents_with_letters_are_kept(spark, docs, texts):
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {k for k, t in texts.items() if any(c.isalpha() for c in t or "")}
