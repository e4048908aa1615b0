"""Small made-up documents with odd rows: nulls, blanks, very long texts, repeats and columns of clashing names."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["the", "an", "er", "ing", "on", "re", "he", "tion", "ou", "st"]


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    base = words(1, 60)
    edited = base[:30] + ["Other"] + base[31:]
    shared = "This line is shared by many of the documents here."
    texts: list[str | None] = [None, "", "  \n\t ", "one", "One two", " ".join(base), " ".join(base).upper(), " ".join(edited),
                               " ".join(base[:40]), "é漢😀 ▁ \x00 \x1c x", " ".join(words(2, 30_000))]
    texts += [f"{' '.join(words(10 + i, 40))}\n  {shared.upper() if i % 2 else shared}\t\n{' '.join(words(50 + i, 9))}" for i in range(7)]
    texts += [texts[-1], shared[:30]]
    return texts


@pytest.fixture(scope="session")
def docs(spark):
    schema = "doc_id long, text string, lang string, id int, row string, digest binary, score double, a int, b int, gone int"
    rows = [(i * 3, text, None, 1, "r", b"d", None, None, 2, 3) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def texts(docs):
    """doc_id to text."""
    return {r["doc_id"]: r["text"] for r in docs.collect()}
