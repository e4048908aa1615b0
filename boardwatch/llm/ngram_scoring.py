"""Stupid-backoff language-model scores of all documents by each other's n-grams.

Texts are dealt into blocks. Each block's distinct n-grams go, with their counts,
to the part of the count table that their hash belongs to; every part adds up its
n-grams and tells the blocks that hold them their counts elsewhere. There they are
joined to the n-grams of each text and summed for each document. Hashes travel in
ascending order as differences, which takes about two thirds of their size, and
texts compressed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.grams import longer, word_hashes
from boardwatch.llm.texts import map_texts

#: Longest n-grams counted.
ORDER = 3
#: Texts are held in groups of about this many bytes, however many there are.
GROUP_BYTES = 8 << 20
#: Factor for each step back to a shorter n-gram.
BACKOFF = 0.4


def ngrams(texts: list[str], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For n from 0 to `order`, the hash of the n words that end at each word (0 where the text has fewer before it)."""
    words, counts = word_hashes(texts)
    of_text = np.repeat(np.arange(len(texts)), counts)
    found = [np.ones(len(words), np.uint64), words | np.uint64(2)]
    for n in range(2, order + 1):
        grams = np.zeros(len(words), np.uint64)
        if len(words) >= n:
            same = of_text[n - 1:] == of_text[:len(of_text) - n + 1]
            grams[n - 1:] = np.where(same, longer(found[n - 1][n - 2:-1], words[n - 1:]) | np.uint64(2), np.uint64(0))
        found.append(grams)
    return found, of_text


def _distinct(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in ascending order and their counts; 0 is left out."""
    hashes = np.sort(np.concatenate(grams))
    hashes = hashes[np.searchsorted(hashes, np.uint64(1)):]
    starts = np.flatnonzero(_changes(hashes))
    return hashes[starts], np.diff(starts, append=len(hashes))


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first always does."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def _pack(numbers: np.ndarray) -> list[bytes]:
    """Whole numbers as eight compressed strings, one for each place of their bytes."""
    return [pa.compress(place.tobytes(), codec="zstd", asbytes=True) for place in numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T]


def _unpack(packed: list[bytes], size: int) -> np.ndarray:
    places = np.empty((size, 8), np.uint8)
    for i, place in enumerate(packed):
        places[:, i] = np.frombuffer(pa.decompress(place, size, codec="zstd", asbytes=True), np.uint8)
    return places.view("<u8").ravel()


def _pack_texts(ids: list[int], texts: list[str]) -> dict[str, list]:
    encoded = [text.encode() for text in texts]
    return {"doc_id": ids, "n_bytes": [len(text) for text in encoded],
            "packed": [pa.compress(text, codec="zstd", asbytes=True) for text in encoded]}


def _texts_of(table: pa.Table) -> list[str]:
    return [pa.decompress(packed, size, codec="zstd", asbytes=True).decode() if size else ""
            for packed, size in zip(table["packed"].to_pylist(), table["n_bytes"].to_pylist())]


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every whole text by the n-grams of all other documents.

    Returns doc_id, n_words, log_score (the sum over all words of the log of
    their stupid-backoff score) and mean_log_score (per word). An n-gram's score
    is its count over that of its first n-1 words, both without the document's
    own; if it occurs nowhere else, the next shorter one is taken times 0.4. A
    word that occurs nowhere else counts as if seen half a time. Texts are
    lower-cased (A-Z) and split at white space. Null, empty and blank texts have
    no words, log_score 0 and a null mean. Each repeated row counts as a document
    of its own. Other columns play no part.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // GROUP_BYTES))
    texts = (map_texts(docs, lambda: _pack_texts, "doc_id bigint, n_bytes bigint, packed binary")
             .withColumn("block", F.pmod(F.xxhash64("doc_id", "n_bytes"), F.lit(parts)).cast("int")))

    def ask(table: pa.Table) -> pa.Table:
        hashes, counts = _distinct(ngrams(_texts_of(table), order)[0])
        starts = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
        full = np.flatnonzero(np.diff(starts))
        slices = [slice(starts[p], starts[p + 1]) for p in full]
        return pa.table({
            "part": pa.array(full, pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(full), pa.int32()),
            "size": pa.array(np.diff(starts)[full], pa.int32()),
            "grams": pa.array([_pack(np.diff(hashes[s], prepend=np.uint64(0))) for s in slices], pa.list_(pa.binary())),
            "counts": pa.array([_pack(counts[s]) for s in slices], pa.list_(pa.binary()))})

    def add_up(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_pylist()
        hashes = np.concatenate([np.cumsum(_unpack(g, n), dtype=np.uint64) for g, n in zip(table["grams"].to_pylist(), sizes)])
        counts = np.concatenate([_unpack(c, n) for c, n in zip(table["counts"].to_pylist(), sizes)])
        in_order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(_changes(hashes[in_order]))
        totals = np.empty_like(counts)
        totals[in_order] = np.repeat(np.add.reduceat(counts[in_order], starts), np.diff(starts, append=len(hashes)))
        return pa.table({"block": table["block"], "part": table["part"], "size": table["size"],
                         "elsewhere": pa.array(map(_pack, np.split(totals - counts, np.cumsum(sizes)[:-1])), pa.list_(pa.binary()))})

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        texts = _texts_of(own)
        grams, of_text = ngrams(texts, order)
        hashes, in_block = _distinct(grams)
        totals = in_block + np.concatenate([np.zeros(0), *map(_unpack, answers["elsewhere"].to_pylist(), answers["size"].to_pylist())])
        others = []
        for of_order in grams:
            # Equal n-grams stay in the order of their texts.
            in_order = np.argsort(of_order, kind="stable")
            ascending = of_order[in_order]
            starts = np.flatnonzero(_changes(ascending) | _changes(of_text[in_order]))
            in_text = np.diff(starts, append=len(ascending))
            counts = np.zeros(len(of_order))
            # Less the document's own. Where there is no n-gram, the count is not used.
            counts[in_order] = np.repeat(totals[np.searchsorted(hashes, ascending[starts])] - in_text, in_text)
            others.append(np.maximum(counts, 0))
        logs = np.log(np.maximum(others[1], 0.5) / np.maximum(others[0], 1)) if len(of_text) else np.zeros(0)
        for n in range(2, order + 1):
            before = np.concatenate(([0.0], others[n - 1][:-1])) if len(of_text) else np.zeros(0)
            seen = (grams[n] > 0) & (others[n] > 0)
            shorter = np.where(grams[n] > 0, np.log(BACKOFF), 0.0) + logs
            logs = np.where(seen, np.log(np.maximum(others[n], 1) / np.maximum(before, 1)), shorter)
        words = np.bincount(of_text, minlength=len(texts))
        sums = np.bincount(of_text, weights=logs, minlength=len(texts))
        return pa.table({"doc_id": own["doc_id"], "n_words": pa.array(words, pa.int64()), "log_score": pa.array(sums, pa.float64()),
                         "mean_log_score": pa.array(sums / np.maximum(words, 1), pa.float64(), mask=words == 0)})

    totals = (texts.groupBy("block").applyInArrow(ask, "part int, block int, size int, grams array<binary>, counts array<binary>")
              .groupBy("part").applyInArrow(add_up, "block int, part int, size int, elsewhere array<binary>"))
    return (texts.groupBy("block").cogroup(totals.groupBy("block"))
            .applyInArrow(score, "doc_id long, n_words long, log_score double, mean_log_score double"))
