"""Exact search for the vectors with the highest inner products.

Queries are cut into groups and candidates into ranges, both of bounded size, and each pair of a group and a range is
one piece of work for one task.  Inside a range the candidates lie in blocks with the largest and smallest value of
each component.  From these follows the most that any vector of a block can score with a query, so each query goes
through the blocks from the most promising one on and stops when no other can reach its k-th best score.  The best of
all ranges are then ranked.

Scores are integers and exact.  Vectors that are null or hold a null take no part; vectors are only compared with
others of their length.  Equal scores rank by the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_QUERIES = 4096
RANGE_VECTORS = 16384
BLOCK_VECTORS = 512


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and the vectors as rows."""
    table = table.sort_by("id")
    values = table["vector"].combine_chunks()
    values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
    return table["id"].to_numpy(), values.flatten().to_numpy().reshape(table.num_rows, -1)


def _best(rows: np.ndarray, scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the ``k`` highest of their row; equal scores count by the smaller place."""
    order = np.lexsort((places, -scores, rows))
    firsts = np.searchsorted(rows[order], rows[order])
    return order[np.arange(len(order)) - firsts < k]


def search_range(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The ``k`` best of one range for each query, except itself: rows of queries, places of vectors, scores."""
    largest = max(np.abs(queries).max(initial=0), 1) * max(np.abs(vectors).max(initial=0), 1) * queries.shape[1]
    if largest < 1 << 53:  # doubles then hold every sum exactly, and multiply much faster
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    starts = np.arange(0, len(ids), BLOCK_VECTORS)
    highs, lows = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    most = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    order = np.argsort(-most, axis=1, kind="stable")

    rows, places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries.dtype)
    kth = np.full(len(queries), -np.inf)
    for turn in range(len(starts)):
        block = order[:, turn]
        open_queries = np.flatnonzero(most[np.arange(len(queries)), block] >= kth)
        if not len(open_queries):
            break
        found = [(rows, places, scores)]
        for b in np.unique(block[open_queries]):
            own = open_queries[block[open_queries] == b]
            part = slice(starts[b], starts[b] + BLOCK_VECTORS)
            new = queries[own] @ vectors[part].T
            i, j = np.nonzero((new >= kth[own, None]) & (query_ids[own, None] != ids[None, part]))
            found.append((own[i], j + starts[b], new[i, j]))
        rows, places, scores = (np.concatenate(x) for x in zip(*found))
        keep = _best(rows, scores, places, k)
        rows, places, scores = rows[keep], places[keep], scores[keep]
        full = np.bincount(rows, minlength=len(queries)) >= k
        lowest = np.full(len(queries), np.inf)
        np.minimum.at(lowest, rows, scores)
        kth = np.where(full, lowest, -np.inf)
    return rows, places, scores


def highest_products(
    queries: DataFrame, candidates: DataFrame, k: int, id_column: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates with the highest inner products per query, itself
    excepted; all of them, if there are fewer.  Vectors are arrays of whole numbers."""

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
        return rows.where(~F.exists("vector", F.isnull) & (F.size("vector") > 0)).withColumn("width", F.size("vector"))

    queries, candidates = usable(queries), usable(candidates)
    n_groups = -(-queries.count() // GROUP_QUERIES) or 1
    n_ranges = -(-candidates.count() // RANGE_VECTORS) or 1
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n).cast("bigint"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    left = queries.select("*", part(n_groups).alias("group")).select("*", every(n_ranges).alias("range"))
    right = candidates.select("*", part(n_ranges).alias("range")).select("*", every(n_groups).alias("group"))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = ([], [], [])
        if asked.num_rows and offered.num_rows:
            (query_ids, vectors), (ids, others) = _read(asked), _read(offered)
            rows, places, scores = search_range(query_ids, vectors, ids, others, k)
            found = query_ids[rows], ids[places], scores.astype(np.int64)
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    cell = ["width", "group", "range"]
    best = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
