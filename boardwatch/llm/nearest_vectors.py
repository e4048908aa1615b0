"""Exact top-k search by inner product: tiles of queries against shards of vectors.

Each task multiplies its vectors with a tile of queries as matrices, keeps the
k best of every query after each batch, and returns only these. The lists of
the tasks are merged in two levels.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.checkpoints import checkpointed

#: Bytes of query vectors sent to the tasks at once; more queries take more passes over the vectors.
TILE_BYTES = 32 << 20
#: Scores held at once while a tile is multiplied.
SCORES_HELD = 2_000_000
#: Task results of one query are first merged in this many groups.
MERGE_GROUPS = 32


def whole_numbers(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """id and vector, each component x as floor(scale * x); rows with missing or non-finite components are left out."""
    fine = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & fine)
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))


def _matrices(batch: pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the batch's vectors, by their number of components."""
    ids, vectors = batch.column(0).to_numpy(), batch.column(1)
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    ends = np.cumsum(sizes)
    found = {}
    for dim in np.unique(sizes):
        rows = np.flatnonzero(sizes == dim)
        found[int(dim)] = ids[rows], values[(ends[rows] - dim)[:, None] + np.arange(dim)]
    return found


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id; ids are (1 or rows) x columns."""
    # ~x sorts as -x does, but has no overflow at the smallest number.
    order = np.lexsort((np.broadcast_to(ids, scores.shape), ~scores))[:, :k] if scores.shape[1] <= 4 * k else None
    if order is None:
        # Everything from the k-th score up, then the exact order among these few.
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        at = [np.flatnonzero(row >= low) for row, low in zip(scores, least)]
        order = np.array([a[np.lexsort((np.broadcast_to(ids, scores.shape)[i, a], ~scores[i, a]))][:k] for i, a in enumerate(at)])
    return np.take_along_axis(scores, order, 1), np.take_along_axis(np.broadcast_to(ids, scores.shape), order, 1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products; by floating point where no sum can reach 2**53."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    return (left.astype(float) @ right.T.astype(float)).astype(np.int64) if most < 2**53 else left @ right.T


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for every query, by query_id and rank.

    Components count as floor(scale * x); products must fit 64 bits. A query is
    never its own neighbour (rows of the same id are left out). Ties go to the
    smaller id; repeated rows of one id appear once each. Vectors that are null
    or hold null or non-finite components take no part, and only vectors of the
    query's length are compared. Fewer than k candidates give fewer rows.
    """
    found = whole_numbers(queries, id_column, vector_column, scale)
    rows = whole_numbers(vectors, id_column, vector_column, scale)
    count, longest = found.agg(F.count("*"), F.max(F.size("vector"))).first()
    tiles = max(1, -(-count * 8 * (longest or 1) // TILE_BYTES))
    parts = [_against_tile(rows, found.where(F.pmod(F.xxhash64("id"), F.lit(tiles)) == tile), k) for tile in range(tiles)]
    return reduce(DataFrame.unionByName, parts)


def _merged(lists: DataFrame, k: int) -> DataFrame:
    """The k best of the tasks' lists for each query, merged in two levels."""
    best_first = [F.desc("score"), F.asc("vec_id")]
    group = Window.partitionBy("query_id", "task_group").orderBy(*best_first)
    whole = Window.partitionBy("query_id").orderBy(*best_first)
    return (lists.withColumn("task_group", F.spark_partition_id() % MERGE_GROUPS)
            .withColumn("place", F.row_number().over(group)).where(F.col("place") <= k)
            .withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _against_tile(rows: DataFrame, tile: DataFrame, k: int) -> DataFrame:
    """Results of one tile of queries, written before the next tile is sent, so that only one is held at a time."""
    queries: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in tile.toArrow().combine_chunks().to_batches():
        queries = _matrices(batch)
    sent = rows.sparkSession.sparkContext.broadcast(queries)

    def search(batches):
        tops: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lowest = np.iinfo(np.int64).min
        for batch in batches:
            for dim, (ids, matrix) in _matrices(batch).items():
                if dim not in sent.value:
                    continue
                query_ids, asked = sent.value[dim]
                step = max(1, SCORES_HELD // len(ids))
                best = []
                for at in range(0, len(query_ids), step):
                    scores = _products(asked[at:at + step], matrix)
                    scores[query_ids[at:at + step, None] == ids[None, :]] = lowest
                    best.append(_best(scores, ids[None, :], k))
                new = tuple(map(np.concatenate, zip(*best)))
                if dim in tops:
                    new = _best(*(np.concatenate(pair, axis=1) for pair in zip(tops[dim], new)), k)
                tops[dim] = new
        for dim, (scores, ids) in tops.items():
            real = scores > lowest
            yield pa.RecordBatch.from_pydict({
                "query_id": np.broadcast_to(sent.value[dim][0][:, None], scores.shape)[real],
                "vec_id": ids[real], "score": scores[real]})

    found = _merged(rows.mapInArrow(search, "query_id long, vec_id long, score long"), k).transform(checkpointed)
    sent.destroy()
    return found
