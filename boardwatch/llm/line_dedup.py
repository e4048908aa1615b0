"""Removal of lines that many documents share, found with two Bloom filters.

One pass enters the hash of every line into a filter of hashes seen once; a
hash met again enters the filter of those seen twice. A second pass sends only
lines of the second filter, the suspected repeats, through a shuffle, where
their documents are counted exactly and the one that keeps the line is chosen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.checkpoints import checkpointed

#: Lines shorter than this stay wherever they are.
LEAST_CHARACTERS = 40
#: Documents that must share a line before it goes.
LEAST_DOCUMENTS = 5
#: The filters are cut by hash into this many slices, each built by one task. Only the seen-twice
#: filter is sent to tasks: SLICES * SLICE_BITS bits (16 MB) at any input size. A fuller filter
#: suspects more lines, which costs time and changes no result.
SLICES, SLICE_BITS = 64, 1 << 21
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def keys_of(text: str, least: int) -> list[str | None]:
    """For each line its key: stripped of ASCII white space, A-Z lower-cased; None if shorter than `least`."""
    lowered = text.encode().lower().decode()
    keys = (line.strip(" \t\n\v\f\r") for line in lowered.split("\n"))
    return [key if len(key) >= least else None for key in keys]


def digest(key: str) -> bytes:
    return xxhash.xxh3_128_digest(key.encode())


def _places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(hashes * np.uint64(probe) >> np.uint64(24)) % np.uint64(bits) for probe in PROBES]


def _slice(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLICES)).astype(np.int32)


def seen_twice(lines: DataFrame) -> list[np.ndarray]:
    """The seen-twice filter of `lines` (slice int, hashes binary, again boolean), slice by slice."""
    def packed_slice(part, marked):
        return pa.RecordBatch.from_pydict({"slice": pa.array([part], pa.int32()), "bits": [np.packbits(marked).tobytes()]})

    def build(batches):
        # Rows come ordered by slice, so a task holds the filters of one slice, however many it is given.
        current = None
        for batch in batches:
            for part, packed, again in zip(*batch.columns):
                if part.as_py() != current:
                    if current is not None:
                        yield packed_slice(current, twice)
                    current = part.as_py()
                    once, twice = np.zeros(8 * SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
                hashes = np.frombuffer(packed.as_buffer(), np.uint64)
                places = _places(hashes, len(once))
                met = hashes if again.as_py() else hashes[once[places[0]] & once[places[1]] & once[places[2]]]
                for place in places:
                    once[place] = True
                for place in _places(met, SLICE_BITS):
                    twice[place] = True
        if current is not None:
            yield packed_slice(current, twice)

    filters = [np.zeros(SLICE_BITS // 8, np.uint8)] * SLICES
    for row in lines.repartition("slice").sortWithinPartitions("slice").mapInArrow(build, "slice int, bits binary").toLocalIterator():
        filters[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return filters


def repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least: int = LEAST_CHARACTERS) -> DataFrame:
    """Lines to drop: doc_id and `digests`, those of its line keys that another document keeps."""
    texts = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def hashes(batches):
        for batch in batches:
            found = [np.frombuffer(b"".join({digest(k)[:8] for k in keys_of(text, least) if k}), np.uint64)
                     for text in batch.column(1).to_pylist()]
            values, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), 0)
            for again, own in ((False, values[counts == 1]), (True, values[counts > 1])):
                parts = _slice(own)
                names = np.unique(parts)
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array(names, pa.int32()), "hashes": pa.array([own[parts == p].tobytes() for p in names], pa.binary()),
                    "again": pa.array([again] * len(names), pa.bool_())})

    filters = docs.sparkSession.sparkContext.broadcast(
        seen_twice(texts.mapInArrow(hashes, "slice int, hashes binary, again boolean")))

    def suspects(batches):
        for batch in batches:
            ids, digests = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = list({digest(k) for k in keys_of(text, least) if k})
                ids += [doc_id] * len(own)
                digests += own
            values = np.frombuffer(b"".join(digests), np.uint64)[::2]
            met = np.zeros(len(values), bool)
            parts = _slice(values)
            for part in np.unique(parts):
                rows, bits = np.flatnonzero(parts == part), filters.value[part]
                met[rows] = np.logical_and.reduce(
                    [bits[p >> np.uint64(3)] >> (7 - (p & np.uint64(7))).astype(np.uint8) & 1 for p in _places(values[rows], SLICE_BITS)])
            keep = pa.array(met)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()).filter(keep), pa.array(digests, pa.binary()).filter(keep)],
                                             ["doc_id", "digest"])

    lines = texts.mapInArrow(suspects, "doc_id long, digest binary").transform(checkpointed)
    shared = (lines.groupBy("digest").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
              .where(F.col("documents") >= least_documents).select("digest", "keeper"))
    return (lines.join(shared, "digest").where(F.col("doc_id") < F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_set("digest").alias("digests")))


def drop_repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least: int = LEAST_CHARACTERS) -> DataFrame:
    """Drop lines that at least `least_documents` documents share, but for the one with the largest doc_id.

    Returns `row` (a struct of all columns of `docs`, text without the dropped
    lines), n_lines (before) and n_dropped. Lines are compared by `keys_of`;
    shorter ones than `least` code points stay. The keeper keeps every copy of
    the line. Rows of one doc_id count as one document and lose the same lines;
    a null doc_id loses none. A null text counts as one empty line and becomes
    an empty text.
    """
    drops = repeated_lines(docs, least_documents, least).withColumnRenamed("doc_id", "in_doc")
    rows = docs.select(F.struct("*").alias("row"))
    joined = (rows.join(drops.hint("shuffle_hash"), F.col("row.doc_id") == F.col("in_doc"), "left")
              .select("row", "digests"))

    def apply(batches):
        for batch in batches:
            row = batch.column(0)
            names = [field.name for field in row.type]
            texts, lines, dropped = [], [], []
            for text, digests in zip(row.field(names.index("text")).to_pylist(), batch.column(1).to_pylist()):
                own = (text or "").split("\n")
                kept = own
                if digests:
                    gone = set(digests)
                    kept = [line for line, key in zip(own, keys_of(text, least)) if not (key and digest(key) in gone)]
                texts.append("\n".join(kept))
                lines.append(len(own))
                dropped.append(len(own) - len(kept))
            columns = [pa.array(texts, f.type) if f.name == "text" else row.field(i) for i, f in enumerate(row.type)]
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(columns, fields=list(row.type)),
                                              pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                                             ["row", "n_lines", "n_dropped"])

    schema = joined.select("row", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    return joined.mapInArrow(apply, schema)
