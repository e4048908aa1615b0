"""What each of several document filters removes, in every order they can be applied in.

Documents are reduced to how many of each part fail which filters. From these
counts each part gets a decision diagram: a level for each filter, a branch for
passing and one for failing it, and the number of documents below every node.
Swapping two adjacent levels leads from one order of the filters to the next.
In each order the steps are read off along the path on which all filters pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Names of the filters, in the order of the bits that mark a failure.
FILTERS = "ABCDE"
#: What is counted of a set of documents: all, those of good quality, toxic ones.
COUNTS = ("documents", "good", "toxic")
SPACE = r"[\x20\x09-\x0D]+"


class Diagram:
    """A count-weighted decision diagram over sets of failed filters; equal branches are stored once.

    A node is a number; `branches` gives its passing and failing branch, and
    `weights` the counts of all documents below it.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int) -> None:
        self.numbers: dict[tuple, int] = {}
        self.branches: list[tuple[int, int] | None] = []
        self.weights: list[tuple[int, ...]] = []
        level = [self._node(counts.get(failed, (0,) * len(COUNTS))) for failed in range(1 << filters)]
        for _ in range(filters):
            half = len(level) // 2  # the highest bit that is left; the lowest decides at the root
            level = [self._join(level[i], level[half + i]) for i in range(half)]
        self.root = level[0]

    def _node(self, weight: tuple[int, ...], branches: tuple[int, int] | None = None) -> int:
        number = self.numbers.setdefault((weight, branches), len(self.weights))
        if number == len(self.weights):
            self.weights.append(weight)
            self.branches.append(branches)
        return number

    def _join(self, passing: int, failing: int) -> int:
        return self._node(tuple(map(sum, zip(self.weights[passing], self.weights[failing]))), (passing, failing))

    def swap(self, level: int) -> None:
        """Swap the filters of a level and the next one; levels count from 0, at the root."""
        done: dict[int, int] = {}

        def swapped(node: int, above: int) -> int:
            if node not in done:
                passing, failing = self.branches[node]
                if above:
                    done[node] = self._join(swapped(passing, above - 1), swapped(failing, above - 1))
                else:
                    (both, second), (first, none) = self.branches[passing], self.branches[failing]
                    done[node] = self._join(self._join(both, first), self._join(second, none))
            return done[node]

        self.root = swapped(self.root, level)

    def steps(self) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """For each level, the counts kept and removed there by documents that pass all filters before it."""
        node = self.root
        while self.branches[node]:
            node, removed = self.branches[node]
            yield self.weights[node], self.weights[removed]


def adjacent_swaps(size: int) -> Iterator[int]:
    """Positions to swap with the next one, one after the other, to pass through all orders of `size` things."""
    if size > 1:
        leftwards = True
        for of_others in [*adjacent_swaps(size - 1), None]:
            yield from reversed(range(size - 1)) if leftwards else range(size - 1)
            if of_others is not None:
                yield of_others + leftwards
            leftwards = not leftwards


def audit_part(counts: dict[int, tuple[int, ...]], filters: str = FILTERS) -> pd.DataFrame:
    """Every step of every order, from the counts of documents by the set of filters they fail (as bits)."""
    diagram, order = Diagram(counts, len(filters)), list(filters)
    rows = []
    for swap in [None, *adjacent_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
            order[swap:swap + 2] = order[swap + 1], order[swap]
        rows += [("".join(order), step, name, kept[0], *removed) for step, (name, (kept, removed)) in enumerate(zip(order, diagram.steps()), 1)]
    table = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "good_lost", "toxic_lost"])
    of_filter = table.groupby("filter")["removed"]
    # As the first step a filter removes all that fail it, as the last one only those that fail no other.
    first, last = (table[table["step"] == step].groupby("filter")["removed"].first() for step in (1, len(filters)))
    return table.assign(redundant=table["filter"].map(first) - table["removed"], unique_fails=table["filter"].map(last), shapley=of_filter.transform("sum"))


def text_failures(text) -> list:
    """Failure of each filter but the last: few words, few different ones, many capitals, markup characters."""
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]")]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the filters that they fail: part, failed (bits), documents, good and toxic.

    Equal texts fail the same filters, so they are counted together, and only
    the one with the smallest doc_id does not fail as a copy.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum(F.when(failure, 1 << i).otherwise(0) for i, failure in enumerate(text_failures(text)))
    judged = labels.groupBy(F.col("doc_id").alias("of_doc")).agg(*[F.max((F.col(c) == 1).cast("int")).alias(n) for c, n in (("quality", "is_good"), ("toxic", "is_toxic"))])
    own = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), bits.alias("failed"))
    kind = ["digest", "part", "failed", "is_good", "is_toxic"]
    rows = own.join(judged, F.col("doc_id") == F.col("of_doc"), "left").fillna(0, ["is_good", "is_toxic"]).groupBy("doc_id", *kind).count()
    alike = (rows.groupBy(*kind, F.isnull("doc_id").alias("nameless"))
             .agg(F.sum("count").alias("all"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "count"))).alias("first")))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("nameless"), F.col("all")).when(F.col("first.doc_id") == smallest, F.col("first.count")).otherwise(0)
    copy_bit = 1 << len(FILTERS) - 1
    split = alike.withColumn("originals", originals).select("*", F.explode(F.array(
        F.struct(F.col("failed").alias("bits"), F.col("originals").alias("n")),
        F.struct((F.col("failed") + copy_bit).alias("bits"), (F.col("all") - F.col("originals")).alias("n")))).alias("of"))
    return split.groupBy("part", F.col("of.bits").alias("failed")).agg(
        F.sum("of.n").alias("documents"), F.sum(F.col("of.n") * F.col("is_good")).alias("good"), F.sum(F.col("of.n") * F.col("is_toxic")).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effects of five filters on each part of `docs` (its lang; null: an empty string), in all 120 orders.

    A text fails A with fewer than 200 words, B if less than half of its words
    are different ones, C if over 3% of its characters are A-Z, D with any of
    #$%&*|, and E if a smaller doc_id has the same text. A null text is empty.

    One row per part, filter_order and step. Of the part's documents: kept after
    the step; removed by it, good_lost and toxic_lost among these by `labels`;
    redundant, which fail its filter but went before; unique_fails, which fail no
    other filter; shapley, those that the filter removes in all orders together.

    Rows of one doc_id count each, and none is a copy of another; a null doc_id
    is no copy and has none. A document with several labels is good or toxic if
    one says so. Without documents there is no row.
    """
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audited(part: pd.DataFrame) -> pd.DataFrame:
        counts = {int(row.failed): tuple(int(getattr(row, name)) for name in COUNTS) for row in part.itertuples()}
        return audit_part(counts).assign(part=part["part"].iloc[0])[columns]

    return count_failures(docs, labels).groupBy("part").applyInPandas(
        audited, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in columns[3:]))
