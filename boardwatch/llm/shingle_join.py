"""Near duplicates: documents whose sets of word shingles have a Jaccard similarity of at least 0.75.

1. Every shingle's documents are counted, shingles dealt out by hash. A document
   keeps only the shingles it shares; with less than 75% of them shared it can
   have no partner and is done.
2. The kept sets are put in one global order, rare shingles first. Similar sets
   have a shingle in common among the first of each (prefix filter), so each
   document only needs comparing with those that meet it there.
3. A prefix tree of the ordered sets is walked for each set asked for: sets that
   begin alike share the count of their common part, and a subtree is left as
   soon as it holds more foreign shingles than a similar set can have.

Documents that meet are first compared with the smallest of them, which links
most copies in one step; then only those still apart are compared. Both steps
compare in tiles of bounded size, and only sets of similar sizes.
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
from boardwatch.llm.grams import batches_of, narrow, shingles
from boardwatch.llm.texts import text_groups
from boardwatch.llm.tiles import in_tiles

#: Words in a shingle.
WORDS = 5
#: Shingles of the sets in one prefix tree, and of the sets that are looked for in it, on average.
TILE_SHINGLES = 200_000


def _rows(parts: np.ndarray, **columns: np.ndarray) -> dict[str, list]:
    """Cut equally long columns into one packed row for each part."""
    parts = narrow(parts)
    order = np.argsort(parts, kind="stable")
    names, starts = np.unique(parts[order], return_index=True)
    ends = [*starts[1:], len(order)]
    return {"part": pa.array(names, pa.int32())} | {
        name: pa.array([values[order[a:b]].tobytes() for a, b in zip(starts, ends)], pa.binary()) for name, values in columns.items()}


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(packed.as_buffer(), kind) for packed in table[name]])


def _short(hashes: np.ndarray) -> np.ndarray:
    """The lower 48 bits as six bytes each; with the part they belong to, they name a shingle."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def _long(table: pa.Table, name: str, of: str) -> np.ndarray:
    """64-bit names from six bytes and the part in column `of`."""
    sizes = pc.binary_length(table[name]).to_numpy() // 6
    names = np.zeros((sizes.sum(), 8), np.uint8)
    names[:, :6] = _joined(table, name, np.uint8).reshape(-1, 6)
    names[:, 6:] = np.repeat(table[of].to_numpy().astype("<u2"), sizes).view(np.uint8).reshape(-1, 2)
    return names.view("<u8").ravel()


def shared_sets(docs: DataFrame) -> DataFrame:
    """One row per document with words: doc_id, n_shingles, digest, prefix and grams.

    grams holds the shingles that other documents have too, the rarest first,
    where they are at least 75% of all (else it is empty); the first `prefix` of
    them are those that any similar document must meet. digest names the set
    where it is shared as a whole.
    """
    parts = text_groups(docs)
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def deal_out(batches):
        for batch in batches:
            ids, all_texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for some in batches_of(all_texts):
                owner, hashed = shingles(all_texts[some], WORDS)
                yield pa.RecordBatch.from_pydict(_rows((hashed >> np.uint64(40)) % np.uint64(parts), docs=ids[some][owner], grams=_short(hashed)))

    def count(table: pa.Table) -> pa.Table:
        owner, hashed = _joined(table, "docs", np.int64), _long(table, "grams", "part")
        order = np.lexsort((owner, hashed))
        owner, hashed = owner[order], hashed[order]
        new_gram = np.concatenate(([True], hashed[1:] != hashed[:-1]))
        new = new_gram.copy()
        new[1:] |= owner[1:] != owner[:-1]
        owner, hashed, new_gram = owner[new], hashed[new], new_gram[new]
        del order, new
        of_gram = np.cumsum(new_gram) - 1
        found_in = np.bincount(of_gram)[of_gram]
        shared = found_in > 1
        own, counts = np.unique(owner, return_counts=True)
        # An entry that is found in 0 documents only adds to the number of shingles.
        every = np.concatenate((own, owner[shared]))
        order = np.argsort(every, kind="stable")  # equal ids side by side take little room
        every = every[order]
        answers = _rows((every.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts), docs=every,
                        grams=_short(np.concatenate((counts.astype(np.uint64), hashed[shared]))[order]),
                        found_in=np.concatenate((np.zeros(len(own), np.uint32), found_in[shared].astype(np.uint32)))[order])
        return pa.table(answers | {"gram_part": pa.array([table["part"][0].as_py()] * len(answers["part"]), pa.int32())})

    def gather(table: pa.Table) -> pa.Table:
        owner, grams, found_in = _joined(table, "docs", np.int64), _long(table, "grams", "gram_part"), _joined(table, "found_in", np.uint32)
        order = np.lexsort((grams, found_in, owner))
        owner, grams, found_in = owner[order], grams[order], found_in[order]
        del order
        new = np.concatenate(([True], owner[1:] != owner[:-1]))
        ids, of_doc = owner[new], np.cumsum(new) - 1
        sizes = np.bincount(of_doc[found_in == 0], weights=(grams[found_in == 0] & np.uint64(2**48 - 1)).astype(float)).astype(np.int64)
        shared = np.bincount(of_doc[found_in > 0], minlength=len(ids))
        near = 100 * shared >= 75 * sizes
        kept = grams[(found_in > 0) & near[of_doc]].view(np.int64)
        ends = np.cumsum(np.where(near, shared, 0))
        digests = [xxhash.xxh3_128_digest(np.sort(kept[end - size:end]).tobytes()) if whole else None
                   for end, size, whole in zip(ends, sizes, near & (shared == sizes))]
        return pa.table({
            "doc_id": ids, "n_shingles": sizes, "digest": pa.array(digests, pa.binary()),
            # A similar set shares at least 75% of all; the shingles that no other document has come first of all.
            "prefix": pa.array(np.where(near, shared - -(-75 * sizes // 100) + 1, 0), pa.int32()),
            "grams": pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(kept))})

    return (texts.mapInArrow(deal_out, "part int, docs binary, grams binary")
            .groupBy("part").applyInArrow(count, "part int, docs binary, grams binary, found_in binary, gram_part int")
            .groupBy("part").applyInArrow(gather, "doc_id long, n_shingles long, digest binary, prefix int, grams array<bigint>"))


def similar(size: int, other: int, common: int) -> bool:
    return 100 * common >= 75 * (size + other - common)


def links_in_tile(table: pa.Table) -> pa.Table:
    """Links between the sets that ask and the others of a tile (member, asks, label, n_shingles, grams).

    Sets with one label are linked already. Of the links found, those that join
    no two labels are left out.
    """
    def rows_of(part: pa.Table) -> list[tuple]:
        # Through NumPy: Arrow would make an object of its own for each shingle first.
        grams = [of_set.tolist() for of_set in part["grams"].to_numpy()]
        return sorted(zip(grams, *(part[c].to_pylist() for c in ("member", "label", "n_shingles"))), key=lambda r: r[0])

    rows = rows_of(table.filter(pc.invert(table["asks"])))
    # The tree: for each set in order, how many shingles it shares with the one before, from the root on.
    common = [0]
    for (above, *_), (grams, *_) in zip(rows, rows[1:]):
        depth, most = 0, min(len(above), len(grams))
        while depth < most and above[depth] == grams[depth]:
            depth += 1
        common.append(depth)
    roots: dict[int, int] = {}

    def root(label: int) -> int:
        while (up := roots.get(label, label)) != label:
            label = up
        return label

    found = []
    for asked, member, label, size in rows_of(table.filter(table["asks"])):
        own = set(asked)
        foreign = [0]  # shingles on the path that the asked set lacks, by depth
        cut = None
        for (grams, other, other_label, other_size), depth in zip(rows, common):
            if len(foreign) > depth + 1:
                del foreign[depth + 1:]
            if cut is not None and depth >= cut:
                continue
            cut = None
            if 4 * min(size, other_size) < 3 * max(size, other_size) or root(label) == root(other_label):
                continue
            lacking = foreign[-1]
            for at in range(len(foreign) - 1, len(grams)):
                lacking += grams[at] not in own
                foreign.append(lacking)
                if 3 * lacking > size:
                    cut = at + 1
                    break
            else:
                if similar(size, other_size, len(grams) - lacking):
                    found.append((member, other))
                    roots[max(root(label), root(other_label))] = min(root(label), root(other_label))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _compare(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within groups (pivot, member, asks, label) between those that ask and all others."""
    sized = groups.join(sets.select("doc_id", F.col("n_shingles").alias("size")), F.col("member") == F.col("doc_id")).drop("doc_id")
    return (in_tiles(sized, 4 / 3, TILE_SHINGLES).join(sets.select("doc_id", "n_shingles", "grams"), F.col("member") == F.col("doc_id"))
            .groupBy("pivot", "level", "ask_tile", "member_tile").applyInArrow(links_in_tile, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near duplicates: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Texts are lower-cased (A-Z) and split at ASCII white space; a document's set
    holds its distinct runs of five words, or all words as one run if it has
    fewer. Two documents link when 100 * common >= 75 * all shingles of both.
    Null, empty and blank texts have no shingles and no links. Rows of one doc_id
    count as one document with the shingles of all; a null doc_id is left out.
    Shingles are compared by hashes of 48 bits and more. Other columns play no part.
    """
    sets = shared_sets(docs).transform(checkpointed)
    copies = sets.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "name")
    alike = sets.select("doc_id", "digest").join(copies, F.col("digest") == F.col("name")).select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a <> b")
    near = sets.where("prefix > 0").join(alike.select("a"), F.col("doc_id") == F.col("a"), "left_anti")

    met = near.select("doc_id", F.explode(F.slice("grams", F.lit(1), F.col("prefix"))).alias("gram"))
    smallest = met.groupBy("gram").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last").withColumnRenamed("gram", "of_gram")
    groups = met.join(smallest, F.col("gram") == F.col("of_gram")).select("pivot", F.col("doc_id").alias("member")).distinct().transform(checkpointed)

    first = _compare(groups.select("pivot", "member", (F.col("pivot") == F.col("member")).alias("asks"), F.col("member").alias("label")), near).transform(checkpointed)
    labels = first.groupBy(F.greatest("a", "b").alias("of")).agg(F.min(F.least("a", "b")).alias("to"))
    labelled = groups.join(labels, F.col("member") == F.col("of"), "left").select("pivot", "member", F.coalesce("to", "member").alias("label"))
    largest = (labelled.groupBy("pivot", "label").count().groupBy(F.col("pivot").alias("in_pivot"))
               .agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1"))
    apart = labelled.join(largest, F.col("pivot") == F.col("in_pivot")).select("pivot", "member", (F.col("label") != F.col("main")).alias("asks"), "label")
    second = _compare(apart, near)

    found = connected_components(first.union(second).union(alike))
    every = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    counted = sets.select(F.col("doc_id").alias("counted"), "n_shingles")
    return (every.join(counted, F.col("doc_id") == F.col("counted"), "left").join(found, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))
