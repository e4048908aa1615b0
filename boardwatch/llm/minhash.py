"""Near duplicates by MinHash: documents whose sets of four-word shingles have a Jaccard similarity of at least 0.8.

1. Each distinct set gets a signature: its minima under many universal hash
   functions. Two sets agree in a minimum as often as they are similar.
2. The signature is cut into bands. Sets that agree in a whole band are
   candidates; two sets at the least similarity miss all bands in three of a
   million cases.
3. Candidates are compared by their signatures, and those that agree in enough
   minima by their full sets. First each set meets only the smallest ones of its
   bands; then those that are still apart meet the others, in tiles.
4. The links are joined to components by alternating large and small stars.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.checkpoints import checkpointed
from boardwatch.llm.components import connected_components
from boardwatch.llm.grams import shingles
from boardwatch.llm.texts import in_pieces
from boardwatch.llm.tiles import in_tiles

#: Words in a shingle.
WORDS = 4
#: Bands of a signature, and minima in each.
BANDS, MINIMA = 32, 5
#: Minima in which two signatures must agree. Sets at the least similarity agree in 128 on average, with a deviation of 5.
LEAST_AGREEING = 96
#: Shingles of the sets in one tile, of either kind.
TILE_SHINGLES = 200_000
_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 1 << 63, BANDS * MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 64, BANDS * MINIMA, np.uint64)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Upper halves of the minima of each set; its hashes lie from its start to the next one."""
    return np.stack([np.minimum.reduceat(hashes * factor + shift, starts) >> np.uint64(32)
                     for factor, shift in zip(FACTORS, SHIFTS)], axis=1)


def band_names(signed: np.ndarray) -> np.ndarray:
    """For each signature the 64-bit names of its bands; only equal bands at the same place share one."""
    names = (signed.reshape(-1, BANDS, MINIMA) * FACTORS[:MINIMA]).sum(axis=2, dtype=np.uint64) + SHIFTS[:BANDS]
    return (names ^ names >> np.uint64(32)) * FACTORS[0]


def shingle_sets(docs: DataFrame, full: bool) -> DataFrame:
    """doc_id, set_id and n_shingles of every row of `docs` (doc_id, text), and the names of its bands.

    With `full`, the shingles come instead (grams), and the last byte of each
    minimum (marks). set_id is a 64-bit hash of the set, null for an empty one.
    """
    def listed(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values.view(np.int64)))

    def of_batches(batches):
        for batch in in_pieces(batches, lambda b: b.column("text")):
            owner, hashes = shingles([t or "" for t in batch.column("text").to_pylist()], WORDS)
            sizes = np.bincount(owner, minlength=batch.num_rows)
            ends, filled = np.cumsum(sizes), sizes > 0
            names = [xxhash.xxh3_64_intdigest(hashes[end - size:end].tobytes()) for end, size in zip(ends, sizes)]
            made = {"doc_id": batch.column("doc_id").cast(pa.int64()), "n_shingles": sizes,
                    "set_id": pa.array(np.array(names, np.uint64).view(np.int64), mask=~filled)}
            signed = signatures(hashes, (ends - sizes)[filled]) if len(hashes) else np.zeros((0, BANDS * MINIMA), np.uint64)
            if full:
                marks = np.zeros((len(sizes), BANDS * MINIMA), np.uint8)
                marks[filled] = signed.astype(np.uint8)
                made |= {"marks": pa.array([row.tobytes() for row in marks], pa.binary()), "grams": listed(hashes, ends)}
            else:
                made["bands"] = listed(band_names(signed).ravel(), BANDS * np.cumsum(filled))
            yield pa.RecordBatch.from_pydict(made)

    return docs.mapInArrow(of_batches, "doc_id long, n_shingles long, set_id long, "
                           + ("marks binary, grams array<bigint>" if full else "bands array<bigint>"))


def links_in_tile(table: pa.Table) -> pa.Table:
    """Links between the sets that ask and the others of a tile (member, asks, label, marks, grams).

    Sets with one label are linked already. Of the links found, those that join
    no two labels are left out.
    """
    marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, BANDS * MINIMA)
    members, labels = table["member"].to_numpy(), table["label"].to_numpy().copy()
    asks = table["asks"].to_numpy()
    others = np.flatnonzero(~asks)
    grams = table["grams"]

    def full(row: int) -> np.ndarray:
        return grams[int(row)].values.to_numpy()

    found = []
    for row in np.flatnonzero(asks):
        close = others[(marks[others] == marks[row]).sum(axis=1) >= LEAST_AGREEING]
        own = full(row)
        for other in close:
            if labels[other] != labels[row]:
                set_of_other = full(other)
                common = len(np.intersect1d(own, set_of_other, assume_unique=True))
                if 100 * common >= 80 * (len(own) + len(set_of_other) - common):
                    found.append((members[row], members[other]))
                    labels[labels == labels[other]] = labels[row]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _compare(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within groups (pivot, member, asks, label, size) between those that ask and all others."""
    return (in_tiles(groups, 5 / 4, TILE_SHINGLES).join(sets, F.col("member") == F.col("set_id"))
            .select("pivot", "level", "ask_tile", "member_tile", "member", "asks", "label", "marks", "grams")
            .groupBy("pivot", "level", "ask_tile", "member_tile").applyInArrow(links_in_tile, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near duplicates: doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept.

    Texts are lower-cased (A-Z) and split at ASCII white space; a document's set
    holds its distinct runs of four words, or all words as one run if it has
    fewer. Two documents link when 100 * common >= 80 * all shingles of both.
    The one whose doc_id names the group is kept. Null, empty and blank texts
    have no shingles and no links. Each repeated row is a document of its own; a
    null doc_id is left out. Shingles and sets are compared by 64-bit hashes.
    Other columns play no part.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    every = shingle_sets(texts, full=False).transform(checkpointed)
    sets = (every.where(F.col("set_id").isNotNull()).groupBy("set_id")
            .agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")).transform(checkpointed))

    met = sets.select("set_id", "size", F.explode("bands").alias("band"))
    pivots = (met.groupBy(F.col("band").alias("of_band")).agg(F.min(F.struct("set_id", "size")).alias("least"), F.max("set_id").alias("last"))
              .where("least.set_id < last"))
    groups = (met.join(pivots, F.col("band") == F.col("of_band"))
              .select(F.col("least.set_id").alias("pivot"), F.col("least.size").alias("pivot_size"), F.col("set_id").alias("member"), "size")
              .distinct().transform(checkpointed))

    # The full sets are needed only of those that met another.
    named = (sets.join(groups.select("member").distinct(), F.col("set_id") == F.col("member"), "left_semi").select(F.col("first").alias("of_doc")))
    full = (shingle_sets(texts.join(named.hint("shuffle_hash"), F.col("doc_id") == F.col("of_doc"), "left_semi"), full=True)
            .select("set_id", "marks", "grams").transform(checkpointed))

    def ask_pivots(pairs: DataFrame) -> DataFrame:
        """Links between pivots and the members they are paired with."""
        pivots = pairs.select("pivot", F.col("pivot").alias("member"), F.lit(True).alias("asks"), F.col("pivot").alias("label"), F.col("pivot_size").alias("size"))
        return _compare(pivots.distinct().union(pairs.select("pivot", "member", F.lit(False), "member", "size")), full).transform(checkpointed)

    def labels_by(links: DataFrame) -> DataFrame:
        return connected_components(links).transform(checkpointed)

    # Each set asks one pivot; where that leaves it apart, all of its pivots; where it still is apart, all sets that it met.
    nearest = groups.groupBy("member").agg(F.min(F.struct("pivot", "pivot_size", "size")).alias("to")).select("to.*", "member")
    labels = labels_by(ask_pivots(nearest))
    of_pivot = labels.select(F.col("id").alias("of"), F.col("component").alias("pivot_label"))
    apart = (groups.join(labels, F.col("member") == F.col("id"), "left").join(of_pivot, F.col("pivot") == F.col("of"), "left")
             .where(F.coalesce("component", "member") != F.coalesce("pivot_label", "pivot")).select(groups.columns))
    labels = labels_by(ask_pivots(apart).union(labels.select("id", "component")))

    labelled = (groups.join(labels, F.col("member") == F.col("id"), "left")
                .select("pivot", "member", F.coalesce("component", "member").alias("label"), "size"))
    mixed = (labelled.groupBy("pivot", "label").count().groupBy(F.col("pivot").alias("in_pivot"))
             .agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1"))
    last = labelled.join(mixed, F.col("pivot") == F.col("in_pivot"))
    second = _compare(last.select("pivot", "member", (F.col("label") != F.col("main")).alias("asks"), "label", "size"), full)

    found = connected_components(second.union(labels.select("id", "component")))
    linked = found.join(sets.select("set_id", "first"), F.col("id") == F.col("set_id")).select("set_id", "component", "first")
    smallest = linked.groupBy(F.col("component").alias("of_component")).agg(F.min("first").alias("smallest"))
    linked = linked.join(smallest, F.col("component") == F.col("of_component")).select(F.col("set_id").alias("linked"), "smallest")
    alone = sets.select(F.col("set_id").alias("alone"), "first")
    component = F.coalesce("smallest", "first", "doc_id")
    return (every.join(alone.join(linked, F.col("alone") == F.col("linked"), "left"), F.col("set_id") == F.col("alone"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
