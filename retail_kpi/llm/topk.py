"""Exact top-k search by inner product over an impact-ordered index.

Vectors are quantised to integers. The index splits each component into the
binary digits of its magnitude. A posting segment holds one digit of all
vectors of a shard, as signed bits; segments are stored by descending impact.
Scores of a block of queries grow segment by segment. After each one, the norm
of what is still unread bounds every score. Reading stops when the bound has
ruled out all but a few vectors, and those are scored again exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESCORE_SHARE = 0.02  # exact scoring takes over once this share of a shard is left


def quantised(vector: Column, scale: float = 64.0) -> Column:
    """``floor(scale * x)`` of each component; null if the vector is null or holds a null or non-finite one."""
    as_double = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(as_double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(as_double, lambda x: F.floor(x * scale).cast("long")))


def _matrix(vectors: list[list[int]], width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    width = max([width, *map(len, vectors)])
    if all(len(v) == width for v in vectors):
        return np.array(vectors, np.int64).reshape(len(vectors), width)
    return np.array([[*v, *[0] * (width - len(v))] for v in vectors], np.int64).reshape(len(vectors), width)


def posting_segments(vectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The digits of all magnitudes, highest first: pairs of impact and packed bits."""
    size = np.abs(vectors)
    top = int(size.max()).bit_length() if size.size else 0
    return [(1 << b, np.packbits(((size >> b) & 1).astype(bool))) for b in range(top - 1, -1, -1)]


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The ``k`` best vectors of one shard for each query, as arrays of query row, vector row and score.

    Ties go to the smaller id. A vector with a query's own id is left out.
    """
    segments, signs = posting_segments(vectors), np.sign(vectors).astype(float)
    weights = queries.astype(float)
    partial = np.zeros((len(queries), len(vectors)))
    unread = vectors.astype(float)
    own = query_ids[:, None] == ids[None, :]
    norms = np.linalg.norm(weights, axis=1)[:, None]
    possible = ~own
    for impact, bits in segments:
        digit = np.unpackbits(bits, count=vectors.size).reshape(vectors.shape) * signs * impact
        partial += weights @ digit.T
        unread -= digit
        slack = norms * np.linalg.norm(unread, axis=1)[None, :] * (1 + 1e-9) + 1e-6
        if len(vectors) > k + 1:
            surely = np.where(own, -np.inf, partial - slack)
            least = np.partition(surely, len(vectors) - k, axis=1)[:, len(vectors) - k]
            possible = (partial + slack >= least[:, None]) & ~own
        if possible.mean() <= RESCORE_SHARE:
            break
    rows, columns, scores = [], [], []
    for row in range(len(queries)):
        at = np.flatnonzero(possible[row])
        exact = vectors[at] @ queries[row]
        best = np.lexsort((ids[at], -exact))[:k]
        rows.append(np.full(len(best), row))
        columns.append(at[best])
        scores.append(exact[best])
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(scores)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors.

    Both inputs have ``vec_id`` and ``vector`` (integers, as from ``quantised``); rows with a null
    in either take no part. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Ties go
    to the smaller ``vec_id``; vectors with the query's own id are left out. Of queries
    with equal ids, the one with the smallest vector is searched.

    Vectors are split into shards and queries into blocks of bounded size. Each pair of
    shard and block is one unit of work, and only its ``k`` best rows per query go on.
    """
    vectors = vectors.select("vec_id", "vector").dropna()
    queries = queries.select("vec_id", "vector").dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_shards = max(1, -(-vectors.count() // shard_rows))
    n_blocks = max(1, -(-queries.count() // block_rows))
    part = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    both = lambda of, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(of)
    sides = (vectors.select("vec_id", "vector", part(n_shards).alias("shard"), both("block", n_blocks), F.lit(False).alias("is_query"))
             .unionByName(queries.select("vec_id", "vector", part(n_blocks).alias("block"), both("shard", n_shards), F.lit(True).alias("is_query"))))

    def search(table: pa.Table) -> pa.Table:
        is_query = np.array(table.column("is_query").to_pylist(), bool)
        ids = table.column("vec_id").to_numpy()
        both_sides = _matrix(table.column("vector").to_pylist())
        query_ids, asked = ids[is_query], both_sides[is_query]
        ids, stored = ids[~is_query], both_sides[~is_query]
        found = [(np.zeros(0, np.int64),) * 3]
        for start in range(0, len(asked) if len(stored) else 0, 256):
            rows, columns, scores = search_shard(ids, stored, query_ids[start:start + 256], asked[start:start + 256], k)
            found.append((query_ids[start + rows], ids[columns], scores))
        query_id, vec_id, score = (np.concatenate(column) for column in zip(*found))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    found = sides.groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
