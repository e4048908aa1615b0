"""Phrases whose words belong together, mined in shards.

A phrase that occurs `support` times in all occurs at least support / SHARDS
times in one of the shards. So each shard is mined completely at this lower
support, the phrases found in any shard are united, and a second pass over the
texts counts exactly these, everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.checkpoints import checkpointed
from boardwatch.llm.grams import longer
from boardwatch.llm.texts import in_pieces, text_groups

#: Words in a phrase at most.
LONGEST = 4
#: Shards that the texts are dealt to, by partition.
SHARDS = 10
#: The filter of phrases found in any shard: slices, each built by one task, and the bits of all of
#: them at most (32 MB). With more phrases than that, more that are rare are counted too; no result changes.
FILTER_SLICES, FILTER_BITS = 64, 1 << 28
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Bytes that name a phrase within its slice.
NAME_BYTES = 5

_BREAK = b"\xff"  # is in no UTF-8 text
_CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _BREAK)


def words_of(texts: list[bytes]) -> list[bytes]:
    """Words of all texts, lower-cased (A-Z), with a break between pieces: no phrase goes over the marks .,;:!? or a line's end."""
    return _BREAK.join(texts).translate(_CHARACTERS).replace(_BREAK, b" " + _BREAK + b" ").split()


def phrases(words: list[bytes], lang: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from one word on, the hashes of all phrases, language included, and their first words' positions."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    inside = hashes != np.uint64(xxhash.xxh3_64_intdigest(_BREAK))
    runs, whole = longer(np.full(len(words), xxhash.xxh3_64_intdigest(lang.encode()), np.uint64), hashes), inside
    found = []
    for size in range(1, LONGEST + 1):
        if size > 1:
            runs, whole = longer(runs[:-1], hashes[size - 1:]), whole[:-1] & inside[size - 1:]
        found.append((runs[whole], np.flatnonzero(whole)))
    return found


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of each language of a batch (lang, text)."""
    langs = batch.column("lang")
    for lang in pc.unique(langs).to_pylist():
        yield lang, batch.column("text").filter(pc.equal(langs, lang)).to_pylist()


def _names(packed: pa.ChunkedArray | pa.Array) -> np.ndarray:
    joined = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, NAME_BYTES)
    names = np.zeros((len(joined), 8), np.uint8)
    names[:, :NAME_BYTES] = joined
    return names.view("<u8").ravel()


def _pack(names: np.ndarray) -> bytes:
    return names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES].tobytes()


def _slice(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 6)).astype(np.int64) % FILTER_SLICES


def _places(names: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(names * np.uint64(probe) >> np.uint64(20)) % np.uint64(bits) for probe in PROBES]


def mine_shards(texts: DataFrame, support: int) -> DataFrame:
    """Phrases of two words and more that are frequent enough in a shard: slice, and their packed names."""
    least = -(-support // SHARDS)
    parts = text_groups(texts, 64_000_000)

    def deal_out(batches):
        shard = TaskContext.get().partitionId() % SHARDS
        for batch in in_pieces(batches, lambda b: b.column("text")):
            found = [hashes for lang, own in by_language(batch) for hashes, _ in phrases(words_of(own), lang)[1:]]
            hashes, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), 0)
            # A phrase is sent as often as it occurs, up to the support it needs.
            hashes = np.repeat(hashes, np.minimum(counts, least))
            part = _slice(hashes) * parts + (hashes >> np.uint64(8 * NAME_BYTES)).astype(np.int64) % parts
            order = np.argsort(part, kind="stable")
            names, starts = np.unique(part[order], return_index=True)
            packed = [_pack(hashes[order[a:b]]) for a, b in zip(starts, [*starts[1:], len(order)])]
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard] * len(names), pa.int32()), "part": pa.array(names, pa.int64()),
                                              "names": pa.array(packed, pa.binary())})

    def mine(table: pa.Table) -> pa.Table:
        names = np.sort(_names(table["names"]))
        frequent = np.unique(names[least - 1:][names[least - 1:] == names[:len(names) - least + 1]])
        return pa.table({"slice": pa.array([table["part"][0].as_py() // parts], pa.int32()), "names": pa.array([_pack(frequent)], pa.binary())})

    return (texts.mapInArrow(deal_out, "shard int, part long, names binary")
            .groupBy("shard", "part").applyInArrow(mine, "slice int, names binary"))


def phrase_filter(mined: DataFrame) -> list[np.ndarray]:
    """A Bloom filter of the phrases mined in all shards, slice by slice; its size follows their number up to a bound."""
    mined = mined.transform(checkpointed)
    found = (mined.agg(F.sum(F.octet_length("names"))).first()[0] or 0) // NAME_BYTES
    bits = min(FILTER_BITS, max(1 << 16, 16 * found)) // FILTER_SLICES // 8 * 8

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, part = np.zeros(bits, bool), None
        for batch in batches:
            part = batch.column("slice")[0].as_py()
            for place in _places(_names(batch.column("names")), bits):
                marked[place] = True
        yield pa.RecordBatch.from_pydict({"slice": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(marked).tobytes()])})

    slices = [np.zeros(bits // 8, np.uint8)] * FILTER_SLICES
    for row in mined.groupBy("slice").applyInArrow(build, "slice int, bits binary").toLocalIterator():
        slices[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return slices


def _in_filter(slices: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Which of the ascending hashes may be in the filter."""
    names = hashes & np.uint64((1 << 8 * NAME_BYTES) - 1)
    ends = np.searchsorted(_slice(hashes), np.arange(FILTER_SLICES + 1))
    met = np.zeros(len(hashes), bool)
    for bits, start, end in zip(slices, ends, ends[1:]):
        if end > start:
            met[start:end] = np.logical_and.reduce([bits[p >> np.uint64(3)] >> (7 - (p & np.uint64(7))).astype(np.uint8) & 1
                                                    for p in _places(names[start:end], 8 * len(bits))])
    return met


def count_phrases(docs: DataFrame, support: int) -> DataFrame:
    """How often (n) all words, and all phrases of up to four words with at least `support` occurrences, stand in the texts of a language.

    Columns lang, phrase (words joined by spaces), words and n.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    slices = docs.sparkSession.sparkContext.broadcast(phrase_filter(mine_shards(texts, support)))

    def count(batches):
        for batch in in_pieces(batches, lambda b: b.column("text")):
            for lang, own in by_language(batch):
                words = words_of(own)
                for size, (hashes, positions) in enumerate(phrases(words, lang), 1):
                    hashes, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                    if size > 1:
                        met = _in_filter(slices.value, hashes)
                        first, counts = first[met], counts[met]
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(first), pa.string()), "words": pa.array(np.full(len(first), size, np.int32)),
                        "phrase": pa.array([b" ".join(words[i:i + size]) for i in positions[first]], pa.binary()), "n": counts})

    return (texts.mapInArrow(count, "lang string, words int, phrase binary, n long")
            .groupBy("lang", "words", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
            .where((F.col("words") == 1) | (F.col("n") >= support)))


def find_collocations(docs: DataFrame, support: int = 30, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language (null: und) whose parts occur together most, of 2 to 4 words and with `support` occurrences.

    A phrase of a occurrences, cut in two parts of l and r, scores
    2,000,000 * a / (l + r), rounded down; its lowest-scoring cut counts, the
    first of these. A phrase that lies within a longer one with at least 80% of
    its occurrences is left out. Phrases don't cross the marks .,;:!? or a line's
    end. Returns lang, rank (by score, a, then phrase), phrase, a, l, r, n (all
    words of the language) and score. Null texts are empty; each repeated row
    counts. Other columns play no part.
    """
    counted = count_phrases(docs, support).transform(checkpointed)
    totals = counted.where("words = 1").groupBy(F.col("lang").alias("of_lang")).agg(F.sum("n").alias("all_words"))
    frequent = counted.where(F.col("n") >= support)
    found = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))

    def part(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    cuts = found.select("lang", "phrase", "a", "parts", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        counts = frequent.select(F.col("lang").alias("in_lang"), F.col("phrase").alias("part"), F.col("n").alias(n))
        cuts = cuts.join(counts, (F.col("lang") == F.col("in_lang")) & (F.col(side) == F.col("part"))).drop("in_lang", "part", side)
    # Decimals, since the product may not fit 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    lengths = F.filter(F.sequence(F.lit(2), F.lit(LONGEST - 1)), lambda size: size < F.col("words"))
    inner = (found.where("words > 2").select("lang", "a", "parts", "words", F.explode(lengths).alias("size"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
             .select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "a"))
    longer_ones = inner.groupBy(F.col("lang").alias("in_lang"), F.col("phrase").alias("part")).agg(F.max("a").alias("longer"))
    free = (scored.join(longer_ones, (F.col("lang") == F.col("in_lang")) & (F.col("phrase") == F.col("part")), "left")
            .where("longer IS NULL OR CAST(100 AS DECIMAL(20, 0)) * longer < CAST(80 AS DECIMAL(20, 0)) * a"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (free.select("*", place.alias("rank")).where(F.col("rank") <= top).join(totals, F.col("lang") == F.col("of_lang"))
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score"))
