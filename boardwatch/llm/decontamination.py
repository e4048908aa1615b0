"""Finding benchmark items in training texts, by BM25 and word overlap.

The items are indexed by word pair, in blocks that know their highest weight.
Every passage of every text is a query: block-max WAND skips the items whose
blocks cannot reach the threshold and returns all others. Pairs are far rarer in
other texts than words, so that most passages are skipped at once. An item counts as leaked
where the passage holds both its question and its answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import repeat
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.checkpoints import checkpointed
from boardwatch.llm.licences import WORD_BYTES

#: Items in one index; more items take more indices, and a pass over the texts for each.
ITEMS_PER_INDEX = 20_000
#: Postings in one block.
BLOCK = 64
#: Least BM25 score of a passage, as a share of what the item scores against itself.
THRESHOLD = 0.5
#: Least share of the word pairs of question and answer that the passage must hold.
OVERLAP = 0.7
K1, B = 1.2, 0.75


def words_of(text: str) -> list[bytes]:
    """Words of ASCII letters and digits and any other characters, A-Z lower-cased."""
    return text.encode().translate(WORD_BYTES).split()


def _pairs(words: list[bytes]) -> set:
    return set(zip(words, words[1:])) or set(words)


class ItemStatistics(NamedTuple):
    """Number of items, their mean and greatest length in words, and in how many of them each word pair stands."""

    count: int
    mean: float
    longest: int
    seen_in: dict[bytes, int]


class ItemIndex:
    """Inverted index of (item_id, question, answer), with weights as shares of each item's own score.

    Where the items are part of more, `among` has the statistics of all, so
    that results don't depend on how they are split.
    """

    def __init__(self, items: list[tuple[int, str, str]], among: ItemStatistics | None = None) -> None:
        items = [item for item in items if len(words_of(item[1] + " " + item[2])) > 1]
        texts = [words_of(question + " " + answer) for _, question, answer in items]
        self.ids = [item[0] for item in items]
        self.parts = [[_pairs(w) for text in item[1:] if (w := words_of(text))] for item in items]
        total = among.count if among else len(texts)
        self.longest = among.longest if among else max(map(len, texts), default=1)
        mean = among.mean if among else sum(map(len, texts)) / max(1, len(texts))
        self.numbers: dict[bytes, int] = {}
        for words in texts:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        counts = [Counter(self._pair_keys(self._word_numbers(words)).tolist()) for words in texts]
        seen_in = Counter(pair for own in counts for pair in own)
        if among:
            seen_in = {key: among.seen_in[b" ".join(pair)] for words in texts
                       for key, pair in zip(self._pair_keys(self._word_numbers(words)).tolist(), zip(words, words[1:]))}
        found: dict[int, list[tuple[int, float]]] = {pair: [] for pair in sorted(seen_in)}
        for number, own in enumerate(counts):
            weights = {pair: log(1 + (total - seen_in[pair] + 0.5) / (seen_in[pair] + 0.5)) * n * (K1 + 1)
                       / (n + K1 * (1 - B + B * len(texts[number]) / mean)) for pair, n in own.items()}
            for pair, weight in weights.items():
                found[pair].append((number, weight / sum(weights.values())))
        self.keys = np.array([*found, np.iinfo(np.int64).max])
        self.items = [[]] + [[n for n, _ in postings] for postings in found.values()]
        self.weights = [[]] + [[w for _, w in postings] for postings in found.values()]
        self.blocks = [[max(w[i:i + BLOCK]) for i in range(0, len(w), BLOCK)] for w in self.weights]
        self.bounds = np.array([max(b, default=0.0) for b in self.blocks])

    def _word_numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))

    def _pair_keys(self, numbers: np.ndarray) -> np.ndarray:
        return numbers[:-1] * (len(self.numbers) + 1) + numbers[1:]

    def terms(self, words: list[bytes]) -> np.ndarray:
        """The term that starts at each word but the last; 0 where no item has the pair."""
        keys = self._pair_keys(self._word_numbers(words))
        places = np.searchsorted(self.keys, keys)
        return np.where(self.keys[places] == keys, places + 1, 0)

    def above(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least `threshold` for the distinct `terms`, by block-max WAND."""
        found, end = [], len(self.ids)
        cursors = [[self.items[t][0], 0, t] for t in terms]  # item, place in the postings, term

        def forward(cursor: list, item: int) -> None:
            postings = self.items[cursor[2]]
            cursor[1] = bisect_left(postings, item, cursor[1])
            cursor[0] = postings[cursor[1]] if cursor[1] < len(postings) else end

        while True:
            cursors.sort()
            bound, pivot = 0.0, end
            for cursor in cursors:
                bound += self.bounds[cursor[2]]
                if bound >= threshold:
                    pivot = cursor[0]
                    break
            if pivot == end:
                return found
            ahead = [c for c in cursors if c[0] <= pivot]
            block_bound, next_item = 0.0, min([c[0] for c in cursors if c[0] > pivot], default=end)
            for _, place, term in ahead:
                postings = self.items[term]
                block = bisect_left(postings, pivot, place) // BLOCK
                if block < len(self.blocks[term]):
                    block_bound += self.blocks[term][block]
                    last = min(len(postings), (block + 1) * BLOCK) - 1
                    next_item = min(next_item, postings[last] + 1)
            if block_bound < threshold:
                for cursor in ahead:
                    forward(cursor, max(next_item, pivot + 1))
                continue
            score = 0.0
            for cursor in ahead:
                forward(cursor, pivot)
                if cursor[0] == pivot:
                    score += self.weights[cursor[2]][cursor[1]]
                    forward(cursor, pivot + 1)
            if score >= threshold:
                found.append((pivot, score))

    def leaks(self, text: str, threshold: float, overlap: float) -> dict[int, tuple[float, float]]:
        """Leaked items of a text: the best passage's score and smallest overlap.

        Passages are twice as long as the longest item and start at every
        multiple of its length, so each run of an item's length lies in one.
        """
        words = words_of(text)
        found = self.terms(words)
        sums = np.concatenate(([0.0], np.cumsum(self.bounds[found])))
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(words))
        best: dict[int, tuple[float, float]] = {}
        # Pairs that repeat count more than once here, so no passage is missed.
        likely = sums[np.maximum(ends - 1, 0)] - sums[starts] >= threshold - 1e-9
        for start, end in zip(starts[likely], ends[likely]):
            terms = np.unique(found[start:end - 1])
            terms = terms[terms > 0]
            if self.bounds[terms].sum() < threshold - 1e-9:
                continue
            for number, score in self.above(terms.tolist(), threshold):
                passage = _pairs(words[start:end]) | set(words[start:end])
                held = min(len(part & passage) / len(part) for part in self.parts[number])
                if held >= overlap:
                    item = self.ids[number]
                    best[item] = max(best.get(item, (0.0, 0.0)), (score, held))
        return best


def _pairs_of_items(items: DataFrame) -> DataFrame:
    """The part, number of words and distinct word pairs of each item with more than one word."""
    def run(batches):
        for batch in batches:
            rows = [(part, len(words), list({b" ".join(pair) for pair in zip(words, words[1:])}))
                    for part, text in zip(*(c.to_pylist() for c in batch.columns)) if len(words := words_of(text)) > 1]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.list_(pa.binary())))],
                                                 ["part", "n_words", "pairs"])

    return items.select("part", F.concat_ws(" ", "question", "answer")).mapInArrow(run, "part int, n_words long, pairs array<binary>")


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items of (item_id, text) with the first half of the words as question, the rest as answer."""
    words = F.split(F.coalesce("text", F.lit("")), r"\s+")
    half = F.ceil(F.size(words) / 2).cast("int")
    return benchmark.select("item_id", F.array_join(F.slice(words, 1, half), " ").alias("question"),
                            F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """Benchmark items (item_id, question, answer) that whole texts hold.

    Returns doc_id, item_id, score (share of the item's own BM25 score) and
    overlap (the smaller share of word pairs found of question and answer), one
    row for each document and item. A null or empty text or item holds nothing;
    an item with an empty answer is found by its
    question, one of a single word is not looked for. Rows repeated in
    either table give one row. Other columns play no part.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("question", F.lit("")).alias("question"),
                         F.coalesce("answer", F.lit("")).alias("answer")).where(F.col("item_id").isNotNull()).distinct()
    parts = max(1, -(-items.count() // (ITEMS_PER_INDEX // 2)))
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)).cast("int"))
    if parts > 1:
        pairs = _pairs_of_items(items)
        count, mean, longest = pairs.agg(F.count("*"), F.avg("n_words"), F.max("n_words")).first()
        held = pairs.select("part", F.explode("pairs").alias("pair"))
        seen_in = held.groupBy("pair").agg(F.count("*").alias("n_items")).transform(checkpointed)
    found = []
    for part in range(parts):
        own = items.where(F.col("part") == part).select("item_id", "question", "answer").orderBy("item_id", "question", "answer")
        among = ItemStatistics(count, mean or 1.0, longest or 1, {
            bytes(r["pair"]): r["n_items"] for r in held.where(F.col("part") == part).select("pair").distinct().join(seen_in, "pair").collect()
        }) if parts > 1 else None
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in own.collect()], among))

        def search(batches, index=index):
            for batch in batches:
                rows = [(doc_id, item, *values) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                        for item, values in index.value.leaks(text, threshold, overlap).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "item_id", "score", "overlap"])

        # Written before the next index is made, so that only one is held at a time.
        found.append(texts.mapInArrow(search, "doc_id long, item_id long, score double, overlap double").transform(checkpointed))
        index.destroy()
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max("overlap").alias("overlap"))
