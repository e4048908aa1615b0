"""Secret scans with a trigram index, in DataFrame functions only.

Each rule is a regular expression. From its fixed parts follows which trigrams
a text must hold to match; their postings are intersected, and only texts that
are left are searched with the expression. Rules without such trigrams search
every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the group that must be at least so long."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The rules whose matches are counted by kind.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Further kinds, which only appear among all spans.
MORE_RULES = (
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)


#: Matches whose places are added up together.
BLOCK_MATCHES = 128


def trigram_queries(pattern: str) -> list[frozenset[str]]:
    """Trigrams (lower-cased) that a match must hold: all of one of the returned sets.

    An empty set means that a text without any given trigram can match.
    """
    parser = re._parser
    ways = [("",)]  # per way through the pattern: the finished runs of fixed characters and the open one

    def walk(items, ways):
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                ways = [(*w[:-1], w[-1] + chr(value).lower()) for w in ways]
            elif name == "SUBPATTERN":
                ways = walk(value[3], ways)
            elif name == "BRANCH":
                ways = [w for branch in value[1] for w in walk(branch, ways)]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                ways = ways + walk(value[2], ways)
            elif name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
                ways = [(*w[:-1], w[-1] + chr(v).lower()) for w in ways for _, v in value]
            else:
                ways = [(*w, "") for w in ways]
        return list(dict.fromkeys(ways))

    sets = {frozenset(run[i:i + 3] for run in way for i in range(len(run) - 2)) for way in walk(parser.parse(pattern), ways)}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: trigram and doc_id, for lower-cased texts."""
    wanted = F.array(*map(F.lit, trigrams))
    held = F.flatten(F.transform(F.array(F.lower("text")), lambda low: F.filter(wanted, lambda t: F.contains(low, t))))
    return docs.where(F.col("text").isNotNull()).select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents that can match: doc_id and `kinds`, the rules whose trigram queries they meet."""
    queries = [(rule.kind, number, trigram, len(query)) for rule in rules
               for number, query in enumerate(trigram_queries(rule.pattern)) for trigram in sorted(query)]
    spark = docs.sparkSession
    asked = F.broadcast(spark.createDataFrame(queries, "kind string, way int, trigram string, needed int"))
    postings = trigram_postings(docs, sorted({q[2] for q in queries}))
    return (postings.join(asked, "trigram").groupBy("doc_id", "kind", "way", "needed").agg(F.count_distinct("trigram").alias("held"))
            .where(F.col("held") == F.col("needed")).groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def bound(value: Column, of: Callable[[Column], Column]) -> Column:
    """`of(value)`, with the value computed once however often it is used inside functions over arrays."""
    return F.transform(F.array(value), of)[0]


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule as an array of (start, rule_order, kind, end, good), in code points, end exclusive.

    The text between the matches gives their places. These are added up in
    blocks, since each addition copies the array that it extends.
    """
    pattern = F.lit(rule.pattern)
    matches, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, rule.pattern, -1)
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    none = F.expr("cast(array() as array<struct<start: int, rule_order: int, kind: string, end: int, good: boolean>>)")

    def from_offset(offset: Column) -> Callable[[Column, Column], Column]:
        def add(found: Column, part: Column) -> Column:
            start = F.coalesce(F.try_element_at(found, F.lit(-1))["end"], offset) + F.length(part["before"])
            return F.concat(found, F.array(F.struct(
                start.alias("start"), F.lit(order).alias("rule_order"), F.lit(rule.kind).alias("kind"),
                (start + F.length(part["match"])).alias("end"), (F.length(part["tested"]) >= rule.least).alias("good"))))
        return add

    def in_blocks(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_MATCHES)), lambda at: F.slice(parts, at, F.lit(BLOCK_MATCHES)))

    def offsets(blocks: Column) -> Column:
        widths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda sum_, part: sum_ + F.length(part["before"]) + F.length(part["match"])))
        return F.aggregate(widths, F.array(F.lit(0)), lambda ends, width: F.concat(ends, F.array(F.element_at(ends, -1) + width)))

    def placed(blocks: Column) -> Column:
        return bound(offsets(blocks), lambda starts: F.flatten(F.transform(
            blocks, lambda block, i: F.aggregate(block, none, from_offset(starts[i])))))

    parts = bound(matches, lambda own: F.arrays_zip(F.slice(between, 1, F.size(own)).alias("before"), own.alias("match"), tested.alias("tested")))
    found = F.filter(bound(bound(parts, in_blocks), placed), lambda s: s["good"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Returns doc_id; n_assign, n_access, n_hex; base_sha256, the digest of these
    kinds' spans; spans, those of all kinds. A span is kind:start:end, by start
    and then in the order of the rules, comma-joined. A null text counts as an
    empty one; a doc_id that is null or repeated is scanned row by row. Other
    columns play no part.
    """
    rules = BASE_RULES + MORE_RULES
    scanned_fully = {rule.kind for rule in rules if frozenset() in trigram_queries(rule.pattern)}
    texts = docs.select("doc_id", "text")
    likely = candidates(texts, tuple(r for r in rules if r.kind not in scanned_fully)).withColumnRenamed("doc_id", "in_doc")
    rows = (texts.join(likely.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("in_doc")), "left")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "kinds"))
    searched = [spans_of(F.col("text"), rule, i) if rule.kind in scanned_fully else
                F.when(F.array_contains("kinds", rule.kind), spans_of(F.col("text"), rule, i)) for i, rule in enumerate(rules)]
    none = F.expr("cast(array() as array<struct<start: int, rule_order: int, kind: string, end: int, good: boolean>>)")
    found = rows.select("doc_id", F.array_sort(F.concat(*[F.coalesce(s, none) for s in searched])).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["rule_order"] < len(BASE_RULES))
    return found.select("doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
