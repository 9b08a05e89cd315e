"""Mines hard negatives: for an anchor vector, rows of another label that score nearly as high as its positives.

Vectors are integers, so every score is exact. Anchors and candidates meet in tiles of bounded size, which
are multiplied by Strassen's method. Each tile's best rows go into bounded heaps that can be
merged in any order: one heap of positives for an anchor, then one heap of negatives for the score window of each positive.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 32  # sides of this length or less are multiplied directly
EXACT = 2 ** 53  # doubles hold all integers up to here
PART_VALUES = 1 << 22  # numbers in one part of the candidates or anchors
TILE = 512, 4096  # anchors and candidates in one tile

Heap = list[tuple[int, int]]  # negated scores and ids of the best candidates, best first


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` by the fast product of doubles where that is sure to be exact, else in integers."""
    if a.size and b.size and max(-int(a.min()), int(a.max())) * max(-int(b.min()), int(b.max())) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for matrices of 64-bit integers by Strassen's seven products of quarters.

    Odd sides get a row or column of zeros. Sums wrap around at 64 bits, so every product that fits 64 bits is exact even where
    a sum on the way to it doesn't.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    n, k, m = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:n, :k], a[:n, k:], a[n:, :k], a[n:, k:]
    b11, b12, b21, b22 = b[:k, :m], b[:k, m:], b[k:, :m], b[k:, m:]
    p1, p2 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11)
    p3, p4 = multiply(a11, b12 - b22), multiply(a22, b21 - b11)
    p5, p6 = multiply(a11 + a12, b22), multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def merge_heaps(one: Heap, other: Heap, size: int) -> Heap:
    """The best ``size`` entries of two heaps; equal scores go by the smaller id."""
    return heapq.nsmallest(size, heapq.merge(one, other))


def tile_heaps(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, size: int) -> list[Heap]:
    """The best ``size`` allowed candidates of each row of a tile. Columns are in the order of ``ids``."""
    heaps: list[Heap] = [[] for _ in scores]
    left = np.where(allowed, scores, np.iinfo(np.int64).min)
    every = np.arange(len(scores))
    for _ in range(min(size, len(ids))):
        best = left.argmax(axis=1)  # the first of equal ones, so the smallest id
        rows = every[left[every, best] > np.iinfo(np.int64).min]
        for row, score, found in zip(rows.tolist(), left[rows, best[rows]].tolist(), ids[best[rows]].tolist()):
            heaps[row].append((-score, found))
        left[rows, best[rows]] = np.iinfo(np.int64).min
    return heaps


def score_share(scores: np.ndarray, percent: int) -> np.ndarray:
    """``scores * percent / 100``, rounded down, without a product that could exceed 64 bits."""
    hundreds, rest = np.divmod(scores, 100)
    return hundreds * percent + rest * percent // 100


class _Side:
    """The anchors or the candidates of one group: ids, labels and vectors of one width, in the order of the ids."""

    def __init__(self, table: pa.Table, width: int):
        self.table = table.sort_by("vec_id")
        self.ids, self.labels = (self.table.column(name).to_numpy() for name in ("vec_id", "label"))
        lists = self.table.column("vector").combine_chunks()
        lengths = np.array(lists.value_lengths(), np.int64)
        self.vectors = np.zeros((len(lengths), width), np.int64)
        self.vectors[np.arange(width) < lengths[:, None]] = np.array(lists.flatten(), np.int64)


def _tiles(anchors: _Side, rows: np.ndarray, stored: _Side, columns: np.ndarray, tile: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The scores of the given anchors and candidates, tile by tile, with the rows and columns of each tile."""
    for top in range(0, len(rows), tile[0]):
        some = rows[top:top + tile[0]]
        for left in range(0, len(columns), tile[1]):
            others = columns[left:left + tile[1]]
            yield some, others, multiply(anchors.vectors[some], stored.vectors[others].T)


def _merged(heaps: dict[tuple, Heap], keys: Iterable[tuple], found: list[Heap], size: int) -> None:
    for key, heap in zip(keys, found):
        if heap:
            heaps[key] = merge_heaps(heaps[key], heap, size) if key in heaps else heap


def _rows(heaps: dict[tuple, Heap], names: list[str]) -> pa.Table:
    """One row for each entry of the heaps: the parts of its key, the candidate's id and its score."""
    rows = [(*key, found, -score) for key, heap in heaps.items() for score, found in heap]
    return pa.table([pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))], names)


def mine(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 3,
         least_percent: int = 50, most_percent: int = 95, part_values: int = PART_VALUES, tile: tuple[int, int] = TILE) -> DataFrame:
    """The hardest negatives for each anchor and positive.

    Both inputs have ``vec_id``, ``label`` and ``vector`` (integers); rows with a null in any of them take no part. An anchor's positives are the
    ``n_positives`` rows of its label that score highest with it. A positive's negatives are the ``n_negatives`` best
    rows of other labels whose score lies between ``least_percent`` and ``most_percent`` of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``. Equal scores
    go by the smaller id. Rows with the anchor's own id are never its positives or negatives. Of anchors with equal ids, that with the
    smallest label and vector is used; candidates with equal ids all count. Shorter vectors are filled up with zeros.

    One task holds about ``part_values`` numbers of the candidates and as many of the anchors, and scores one ``tile`` at a time.
    """
    columns = ["vec_id", "label", "vector"]
    vectors = vectors.select("vec_id", F.col("label").cast("long"), "vector").dropna()
    anchors = (anchors.select("vec_id", F.col("label").cast("long"), "vector").dropna()
               .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector"))
    n_rows, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_anchors, widest = anchors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, widest)
    n_shards, n_blocks = (max(1, -(-n * max(1, width) // part_values)) for n in (n_rows, n_anchors))
    part = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = vectors.select(*[F.col(name).alias(name) for name in columns], part(n_shards).alias("shard"), every(n_blocks).alias("block"))

    def search(asked: DataFrame, function: Callable[[_Side, _Side], pa.Table], schema: str) -> DataFrame:
        """Apply a function to every pair of a block of anchors and a shard of candidates."""
        asked = asked.select("*", part(n_blocks).alias("block"), every(n_shards).alias("shard"))
        pairs = asked.groupBy("shard", "block").cogroup(stored.groupBy("shard", "block"))
        return pairs.applyInArrow(lambda one, other: function(_Side(one, width), _Side(other, width)), schema)

    def positives_in(asked: _Side, shard: _Side) -> pa.Table:
        heaps: dict[tuple, Heap] = {}
        for label in np.intersect1d(asked.labels, shard.labels):  # rows of other labels aren't multiplied
            for rows, others, scores in _tiles(asked, np.flatnonzero(asked.labels == label), shard, np.flatnonzero(shard.labels == label), tile):
                ids = shard.ids[others]
                _merged(heaps, zip(asked.ids[rows].tolist()), tile_heaps(scores, asked.ids[rows, None] != ids, ids, n_positives), n_positives)
        return _rows(heaps, ["anchor_id", "positive_id", "score"])

    def negatives_in(asked: _Side, shard: _Side) -> pa.Table:
        heaps: dict[tuple, Heap] = {}
        known = asked.table.column("positives").to_pylist()
        for rows, others, scores in _tiles(asked, np.arange(len(asked.ids)), shard, np.arange(len(shard.ids)), tile):
            ids = shard.ids[others]
            usable = (asked.labels[rows, None] != shard.labels[others]) & (asked.ids[rows, None] != ids)
            for nth in range(n_positives):
                having = np.array([i for i, row in enumerate(rows.tolist()) if len(known[row]) > nth], np.int64)
                chosen = [known[row][nth] for row in rows[having].tolist()]
                positive = np.array([p["score"] for p in chosen], np.int64)[:, None]
                some = scores[having]
                allowed = usable[having] & (some >= -score_share(-positive, least_percent)) & (some <= score_share(positive, most_percent))
                keys = [(anchor, p["rank"], p["positive_id"], p["score"]) for anchor, p in zip(asked.ids[rows[having]].tolist(), chosen)]
                _merged(heaps, keys, tile_heaps(some, allowed, ids, n_negatives), n_negatives)
        return _rows(heaps, ["anchor_id", "nth", "positive_id", "positive_score", "negative_id", "score"])

    def best(heaps: DataFrame, key: list[str], found: str, size: int) -> DataFrame:
        """Merge the heaps of all shards."""
        order = Window.partitionBy(*key).orderBy(F.desc("score"), found)
        return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)

    positives = best(search(anchors, positives_in, "anchor_id long, positive_id long, score long"), ["anchor_id"], "positive_id", n_positives)
    known = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("positives"))
    negatives = search(anchors.join(known, "vec_id"), negatives_in,
                       "anchor_id long, nth long, positive_id long, positive_score long, negative_id long, score long")
    return (best(negatives, ["anchor_id", "nth"], "negative_id", n_negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")))
