"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpi.session import work_folder


def _stored(edges: DataFrame) -> DataFrame:
    folder = work_folder(edges.sparkSession, "edges")
    edges.write.parquet(folder)
    return edges.sparkSession.read.schema("a long, b long").parquet(folder)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest one: the larger neighbours, or the smaller ones and itself."""
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if large:
        pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = pairs.where("b > a" if large else "b < a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not large:
        linked = linked.unionByName(lowest.select("a", F.col("low").alias("b")))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as ``a`` and ``component``.

    ``edges`` has ``a`` and ``b``; nodes without an edge to another are not returned. Rounds
    that link neighbours to their smallest node alternate until nothing changes. The
    number of rounds grows with the logarithm of the longest path.
    """
    edges = _stored(edges.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row == state:
            return edges.select("a", F.col("b").alias("component"))
        state = row
        edges = _stored(_star(_star(edges, large=True), large=False))
