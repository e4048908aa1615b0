"""Running a function over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text turned into Python objects at a time; a longer text comes alone.
BYTES_HELD = 4_000_000


def text_groups(docs: DataFrame, group_bytes: int = 8_000_000) -> int:
    """How many groups to deal the texts' contents to, so that each stays as small at any input size."""
    return 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes


def in_pieces(batches: Iterator[pa.RecordBatch], texts: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about BYTES_HELD of the column that `texts` returns."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts(batch)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            held = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, held + BYTES_HELD, "right")))
            yield batch.slice(start, end - start)
            start = end


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list[int], list[str]], dict[str, list]]],
              schema: str, keep_rows: bool = False) -> DataFrame:
    """Apply a function to batches of (doc_id, text) and return the columns it gives.

    `make` runs once per task, where the data is, and returns the function, so
    models are loaded on the executors. A null text counts as an empty one.
    Other columns of `docs` are read only with `keep_rows`, which adds the
    column `row`, a struct of all of them.
    """
    rows = docs.select(F.struct("*").alias("row")) if keep_rows else docs.select("doc_id", "text")
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
             "double": pa.float64(), "binary": pa.binary()}
    fields = pa.schema([(name, arrow[kind]) for name, kind in (part.split() for part in schema.split(","))])

    def column(batch: pa.RecordBatch, name: str) -> pa.Array:
        return pc.struct_field(batch.column(0), name) if keep_rows else batch.column(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_batch = make()
        for batch in in_pieces(batches, lambda b: column(b, "text")):
            made = pa.RecordBatch.from_pydict(
                of_batch(column(batch, "doc_id").cast(pa.int64()).to_pylist(), [t or "" for t in column(batch, "text").to_pylist()]), schema=fields)
            yield made.append_column("row", batch.column(0)) if keep_rows else made

    if keep_rows:
        return rows.mapInArrow(run, StructType(StructType.fromDDL(schema).fields + [rows.schema["row"]]))
    return rows.mapInArrow(run, schema)
