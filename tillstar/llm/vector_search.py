"""Exact search for the largest inner products by columnar branch and bound.

Vectors are held by dimension, not by row. For a query the products are summed
over one block of dimensions after another. What the remaining dimensions can
still add is at most the product of both remaining lengths (Cauchy-Schwarz), so
after each block every candidate has a lower and an upper bound. Candidates
whose upper bound is below the k-th best lower bound are dropped and the others
are moved together, so later blocks touch few of them. The result is exact.

Queries are cut into blocks of a fixed size. Every block meets every part of the
table once, and each meeting returns k rows a query at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Queries and rows that meet in one task.
QUERY_BLOCK, ROW_BLOCK = 8192, 16384
_DIMS = 16


def _remaining(columns: np.ndarray) -> np.ndarray:
    """Length of every vector over the dimensions from each block on; the last row is 0."""
    blocks = [(columns[at:at + _DIMS] ** 2).sum(0) for at in range(0, len(columns), _DIMS)]
    squares = np.cumsum([np.zeros(columns.shape[1]), *blocks[::-1]], axis=0)[::-1]
    return np.sqrt(squares)


def top_products(query: np.ndarray, query_rest: np.ndarray, columns: np.ndarray, rest: np.ndarray,
                 ids: np.ndarray, skip: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the k best columns for one query, ties to smaller ids.

    ``rest`` and ``query_rest`` come from the lengths of what remains after each
    block. The column whose id is ``skip`` takes no part.
    """
    alive = np.flatnonzero(ids != skip)
    total = np.zeros(len(alive))
    for block, at in enumerate(range(0, len(columns), _DIMS)):
        part = columns[at:at + _DIMS]
        total += query[at:at + _DIMS] @ (part if len(alive) == part.shape[1] else part[:, alive])
        if len(alive) > k:
            # A little slack covers the rounding of the square roots.
            reach = query_rest[block + 1] * rest[block + 1][alive] * (1 + 1e-9) + 1e-6
            floor = np.partition(total - reach, len(alive) - k)[len(alive) - k]
            keep = total + reach >= floor
            alive, total = alive[keep], total[keep]
    order = np.lexsort((ids[alive], -total))[:k]
    return ids[alive][order], total[order]


def _columns(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors as columns of a ``dims`` high array; shorter ones end in zeros."""
    rows = vectors.combine_chunks()
    flat, ends = rows.flatten().to_numpy(zero_copy_only=False), np.asarray(rows.offsets)
    sizes, out = np.diff(ends), np.zeros((dims, len(rows)))
    for n in np.unique(sizes):
        those = np.flatnonzero(sizes == n)
        out[:n, those] = flat[(ends[those] - ends[0])[:, None] + np.arange(n)].T
    return out


def search(table: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
           vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    Components count as ``floor(scale * x)``, so products are whole numbers
    (exact below 2^53). Returns ``(query_id, rank, vec_id, score)``; ties go to
    the smaller id, and a query with fewer candidates gets them all. ``is_query``
    picks the queries; a query's own id is no candidate. Rows whose id or vector
    is null or holds a null, NaN or infinite component take no part. A shorter
    vector counts as ending in zeros. Repeated rows are candidates of their own,
    and an empty table gives no rows.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.filter(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("id"), is_query.alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
    n = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("asks")).first()
    blocks, parts = -(-n["asks"] // QUERY_BLOCK) or 1, -(-n["rows"] // ROW_BLOCK) or 1
    mine, first = F.xxhash64("id"), F.lit(0).cast("bigint")
    left = rows.filter("asks").select("id", "v", F.pmod(mine, F.lit(blocks)).alias("block"),
                                      F.explode(F.sequence(first, F.lit(parts - 1).cast("bigint"))).alias("part"))
    right = rows.select("id", "v", F.explode(F.sequence(first, F.lit(blocks - 1).cast("bigint"))).alias("block"),
                        F.pmod(mine, F.lit(parts)).alias("part"))

    def meet(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and others.num_rows:
            dims = max(pa.compute.max(pa.compute.list_value_length(t.column("v"))).as_py() for t in (queries, others))
            asked, columns = _columns(queries.column("v"), dims), _columns(others.column("v"), dims)
            asked_rest, rest = _remaining(asked), _remaining(columns)
            ids = others.column("id").to_numpy()
            for i, query_id in enumerate(queries.column("id").to_pylist()):
                best, score = top_products(asked[:, i], asked_rest[:, i], columns, rest, ids, query_id, k)
                found.append((np.full(len(best), query_id), best, score.astype(np.int64)))
        return pa.table({name: np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64)
                         for i, name in enumerate(("query_id", "vec_id", "score"))})

    met = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")) \
        .applyInArrow(meet, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
