"""Exact near-duplicate groups by Jaccard similarity, joined in its metric space.

Two documents link when the Jaccard similarity of their word shingles reaches
a threshold. One minus the similarity is a metric, so distances to pivot
documents bound the distances between others. The join has these steps:

1. Equal shingle sets become one class.
2. A document can only link if most of its shingles occur in other documents.
   Counting that for a fixed part of all shingles rules out most documents, and
   counting it for all shingles of the others rules out most of the rest.
3. Most pairs of texts are at distance 1, where pivots tell nothing apart. So the
   others are first gathered in regions: two sets that link have one of their
   rarest shingles in common.
4. In each region pivots form cells. The triangle inequality tells which
   documents near a border must be compared with the members of other cells.
5. Regions too large for one task are split again and again by their rarest shingles, as
   long as that helps. What is still too large is split by a pivot and joined in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpi.llm.components import connected_components
from retail_kpi.llm.shared import PER_BUCKET, binary_slices, shared_values
from retail_kpi.llm.texts import offsets, release_memory, slices, utf8
from retail_kpi.operators.lookups import sized_broadcast
from retail_kpi.session import temporary_folders, work_folder

MIX = np.uint64(0x9E3779B97F4A7C15)
SAMPLED = 4  # one in so many shingles is counted at first
WIDE = 1000  # shingles that more sets hold are counted one by one
MAX_SENT = 2_000_000  # so many ids are sent to all tasks, to pick documents without a shuffle of their texts
PACKED = pa.schema([(name, pa.binary()) for name in ("regions", "doc_ids", "sizes", "shingles")])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _short(shingles: np.ndarray) -> np.ndarray:
    """Shingles shortened to 32 bits."""
    return (_mixed(shingles) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, and how many each text has.

    Words are split at ASCII white space after lower-casing A-Z. A text with fewer
    words than a shingle has one shingle of all its words; one without words has none.
    """
    split = [text.lower().split() for text in texts]
    n_words = np.array([len(w) for w in split], np.int64)
    flat = np.empty(n_words.sum(), object)
    flat[:] = [word for w in split for word in w]
    hashed = pd.util.hash_array(flat, categorize=False)
    n = np.where(n_words > 0, np.maximum(n_words - words + 1, 1), 0)
    first = np.repeat(offsets(n_words)[:-1] - offsets(n)[:-1], n) + np.arange(n.sum())
    last = np.repeat(offsets(n_words)[1:], n)
    out = np.full(len(first), np.uint64(words))
    for i in range(words):
        at = first + i
        out = np.where(at < last, _mixed(out * MIX + hashed[np.minimum(at, len(hashed) - 1)]), out)
    parts = [np.unique(out[a:b]) for a, b in zip(offsets(n)[:-1], offsets(n)[1:])]
    return (np.concatenate(parts) if parts else out), np.array([len(p) for p in parts], np.int64)


def _stored(frame: DataFrame, name: str) -> DataFrame:
    folder = work_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """Per document: the size and a hash of its set, and the sampled shingles, shortened to 32 bits."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            for a, b in slices([len(t) for t in texts], 1 << 22):
                shingles, n = shingle_sets(texts[a:b], words)
                bounds = offsets(n)
                mixed = _mixed(shingles)
                total = np.append(np.uint64(0), np.cumsum(mixed * (mixed | np.uint64(1)), dtype=np.uint64))
                set_id = (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)
                taken = mixed % np.uint64(SAMPLED) == 0
                kept = offsets(taken)[bounds]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[a:b], pa.array(n), pa.array(set_id), pa.array(np.diff(kept)),
                    binary_slices((mixed[taken] >> np.uint64(32)).astype(np.uint32), kept)], ["doc_id", "n", "set_id", "n_sampled", "sampled"])
            release_memory()

    return docs.mapInArrow(summarise, "doc_id long, n long, set_id long, n_sampled long, sampled binary")


def _n_shared(sets: DataFrame, shingles: str, n_values: int) -> DataFrame:
    """How many of the shortened shingles of each set occur in another set too. All sets have ``n_values`` together."""
    found = shared_values(sets.select("doc_id", F.col(shingles).alias("values")), n_values)
    return found.select("doc_id", (F.octet_length("shared") / 4).alias("shared"))


def _picked(rows: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The rows of some documents. ``doc_ids`` is stored first, as it is counted before it is joined."""
    return rows.join(sized_broadcast(_stored(doc_ids.select("doc_id"), "picked"), MAX_SENT), "doc_id", "left_semi")


class Region:
    """Sets that are compared with each other, with union-find over those that link."""

    def __init__(self, sets: list[bytes], percent: int):
        self.percent = percent
        self.n = np.array([len(s) // 8 for s in sets], np.int64)
        self.bounds = offsets(self.n)
        shingles = np.frombuffer(b"".join(sets), np.uint64)
        order = np.argsort(shingles, kind="stable")
        ordered = shingles[order]
        new = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
        self.tokens = np.empty(len(shingles), np.int32)
        self.tokens[order] = np.cumsum(new, dtype=np.int32) - 1
        # The sets that hold each shingle, so that a set is only compared with those that share one; all others are at distance 1.
        self.holders = np.repeat(np.arange(len(sets), dtype=np.int32), self.n)[order]
        self.held = np.append(np.flatnonzero(new), len(shingles))
        self.group = np.arange(len(sets))

    def compare(self, one: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sets that share a shingle with a set, their distance to it, and whether they link."""
        own = self.tokens[self.bounds[one]:self.bounds[one + 1]]
        common = np.zeros(len(self.n), np.int64)
        wide = self.held[own + 1] - self.held[own] > WIDE
        for token in own[wide].tolist():
            common[self.holders[self.held[token]:self.held[token + 1]]] += 1
        own = own[~wide]
        size = self.held[own + 1] - self.held[own]
        at = np.repeat(self.held[own] - offsets(size)[:-1], size) + np.arange(size.sum())
        common += np.bincount(self.holders[at], minlength=len(self.n))
        others = np.flatnonzero(common)
        common = common[others]
        union = self.n[others] + self.n[one] - common
        return others, 1 - common / union, 100 * common >= self.percent * union

    def link(self, members: np.ndarray) -> None:
        """Unite the groups of all members."""
        groups = np.unique(self.group[members])
        if len(groups) > 1:
            self.group[np.isin(self.group, groups)] = groups[0]

    def join(self) -> np.ndarray:
        """Find every link that connects groups. Returns the first set of each set's group.

        Every set belongs to the cell of the nearest pivot that it links to. One that links to none becomes a pivot itself.
        """
        reach = 1 - self.percent / 100 + 1e-9
        cell, nearest = np.full(len(self.n), -1), np.full(len(self.n), np.inf)
        pivots, windows = [], []
        for pivot in range(len(self.n)):
            if cell[pivot] >= 0:
                continue
            others, distance, links = self.compare(pivot)
            self.link(others[links])
            closer = links & (distance < nearest[others])
            cell[others[closer]], nearest[others[closer]] = len(pivots), distance[closer]
            near = distance <= 2 * reach  # no cell is wider than the reach
            pivots.append(pivot)
            windows.append((others[near], distance[near]))
        radius = np.zeros(len(pivots))
        np.maximum.at(radius, cell, nearest)
        # By the triangle inequality, a set outside a cell can link to a member only if it is near enough to the cell's pivot.
        for number, (pivot, (others, distance)) in enumerate(zip(pivots, windows)):
            if radius[number] == 0:
                continue
            for near in others[(cell[others] != number) & (distance <= radius[number] + reach)]:
                if self.group[near] != self.group[pivot]:
                    found, _, links = self.compare(near)
                    self.link(found[links])
        return self.group


def _join_regions(regions: DataFrame, percent: int) -> DataFrame:
    def join(table: pa.Table) -> pa.Table:
        doc_ids = table.column("doc_id").to_numpy()
        order = np.argsort(doc_ids, kind="stable")
        sets = table.column("shingles").to_pylist()
        first = Region([sets[i] for i in order], percent).join()
        del sets
        release_memory()
        return pa.table({"a": doc_ids[order], "b": doc_ids[order[first]]})

    return regions.groupBy("region", "part").applyInArrow(join, "a long, b long").where("a <> b")


def _frequencies(blocks: DataFrame) -> DataFrame:
    """How many sets hold each distinct shortened shingle of a block, as ``block`` and ``counts``, in the order of the shingles.

    Blocks send each value once, so a very common one takes its bucket no more room than the number of blocks.
    """
    n_buckets = max(1, -(-(blocks.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0) // (8 * PER_BUCKET)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, shingles in zip(batch.column("block").to_pylist(), batch.column("shingles").to_pylist()):
                values, counts = np.unique(_short(np.frombuffer(shingles, np.uint64)), return_counts=True)
                buckets, first = np.unique(values.astype(np.int64) * n_buckets >> 32, return_index=True)
                edges = np.append(first, len(values))
                yield pa.RecordBatch.from_arrays([
                    pa.array(buckets), pa.array(np.full(len(buckets), block)), binary_slices(values, edges),
                    binary_slices(counts.astype(np.uint32), edges)], ["bucket", "block", "shingles", "counts"])
            release_memory()

    def add_up(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part, np.uint32) for part in table.column("shingles").to_pylist()]
        _, place = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(place, weights=np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32)).astype(np.uint32)
        counts = binary_slices(total[place], offsets([len(part) for part in parts]))
        release_memory()
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "counts": counts})

    counted = (blocks.select("block", "shingles").mapInArrow(route, "bucket long, block long, shingles binary, counts binary")
               .groupBy("bucket").applyInArrow(add_up, "block long, bucket long, counts binary"))
    return counted.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts")))["counts"].alias("counts"))


def rare_shingles(shingles: np.ndarray, n: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Which shingles are among the rarest of their set, of which two linking sets have one in common.

    Linking sets share ``percent`` of each of them at least. So if all shingles are put in one order, the first
    that they share comes before so many others in both sets. ``counts`` gives how common each shingle is.
    """
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((shingles, _short(shingles), counts, owner))
    rank = np.arange(len(shingles)) - np.repeat(offsets(n)[:-1], n)
    rare = np.zeros(len(shingles), bool)
    rare[order] = rank <= (n - (percent * n + 99) // 100)[owner]
    return rare


def _finer_regions(regions: DataFrame, percent: int) -> DataFrame:
    """Split regions into those whose sets are linked by common rare shingles, as ``doc_id`` and ``region``.

    Passages that many documents share hold regions together, but seldom count among the rarest shingles
    of a set. Sets that share no rare shingle with another one link to nothing and are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("n").to_numpy(), 1 << 19):
                part = batch.slice(a, b - a)
                numbers = [part.column(name).to_numpy().tobytes() for name in ("region", "doc_id", "n")]
                yield pa.RecordBatch.from_pylist([{
                    "regions": numbers[0], "doc_ids": numbers[1], "sizes": numbers[2],
                    "shingles": b"".join(part.column("shingles").to_pylist())}], PACKED)
            release_memory()

    blocks = _stored(regions.select("region", "doc_id", "n", "shingles").mapInArrow(
        pack, "regions binary, doc_ids binary, sizes binary, shingles binary").withColumn("block", F.monotonically_increasing_id()), "blocks")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                region, doc_id, n = (np.frombuffer(row[name], np.int64) for name in ("regions", "doc_ids", "sizes"))
                shingles, owner = np.frombuffer(row["shingles"], np.uint64), np.repeat(np.arange(len(n)), n)
                _, place = np.unique(_short(shingles), return_inverse=True)
                counts = np.frombuffer(b"".join(row["counts"]), np.uint32)[place]
                at = np.flatnonzero(rare_shingles(shingles, n, counts, percent) & (counts > 1))
                key = _mixed(shingles[at] + _mixed(region[owner[at]].astype(np.uint64) + MIX)).view(np.int64)
                # Within a block, sets link to the first one that holds the shingle. Only that one looks for others.
                keys, first, which = np.unique(key, return_index=True, return_inverse=True)
                holder = doc_id[owner[at]]
                pairs = np.unique(np.stack([holder, holder[first][which]], axis=1), axis=0)
                pairs = pairs[pairs[:, 0] != pairs[:, 1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(keys, np.zeros(len(pairs), np.int64))), pa.array(np.append(holder[first], pairs[:, 0])),
                    pa.array(np.append(np.full(len(keys), -1), pairs[:, 1])), pa.array(np.arange(len(keys) + len(pairs)) < len(keys))],
                    ["key", "a", "b", "open"])
            release_memory()

    found = _stored(blocks.join(_frequencies(blocks), "block").mapInArrow(links, "key long, a long, b long, open boolean"), "rare")
    keyed = found.where("open").select("key", "a")
    lowest = keyed.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("most")).where("b < most").drop("most")
    return _numbered(found.where("NOT open").select("a", "b").unionByName(keyed.join(lowest, "key").select("a", "b")))


def _numbered(edges: DataFrame) -> DataFrame:
    """The connected sets as ``doc_id`` and ``region``, their smallest id."""
    rough = connected_components(edges)
    return rough.unionByName(rough.select(F.col("component").alias("a"), "component").distinct()).toDF("doc_id", "region")


def _split_regions(regions: DataFrame, percent: int, part_shingles: int) -> tuple[DataFrame, DataFrame]:
    """Join large regions: links to a pivot, and parts that hold all pairs which the pivot leaves open.

    Sets that link to the region's pivot need no comparison with each other. The others are
    compared in blocks among themselves, and with the pivot's cell as far as they are near.
    """
    pivots = regions.groupBy("region").agg(F.min_by("shingles", "doc_id").alias("pivot"), F.min("doc_id").alias("pivot_id"), F.sum("n").alias("total"))

    @F.arrow_udf("struct<distance: double, links: boolean>")
    def to_pivot(shingles: pa.Array, pivot: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(shingles.to_pylist(), pivot.to_pylist()):
            common = len(np.intersect1d(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64), assume_unique=True))
            union = (len(one) + len(other)) // 8 - common
            out.append({"distance": 1 - common / union, "links": 100 * common >= percent * union})
        return pa.array(out, pa.struct([("distance", pa.float64()), ("links", pa.bool_())]))

    placed = _stored(regions.join(pivots, "region").withColumn("to", to_pivot("shingles", "pivot")).select(
        "region", "doc_id", "n", "shingles", "pivot_id", "total", "to.distance", "to.links"), "placed")
    links = placed.where("links AND doc_id <> pivot_id").select(F.col("doc_id").alias("a"), F.col("pivot_id").alias("b"))
    reach = 1 - percent / 100 + 1e-9
    border = placed.where("NOT links").groupBy("region").agg(F.min("distance").alias("nearest"))
    rest = placed.join(border, "region").where((~F.col("links")) | (F.col("distance") >= F.col("nearest") - reach))
    n_blocks = F.ceil(F.col("total") / part_shingles).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), n_blocks)
    pair = F.transform(F.sequence(F.lit(0), n_blocks - 1), lambda i: F.least(i, block) * n_blocks + F.greatest(i, block))
    return links, rest.select("region", F.explode(pair).alias("part"), "doc_id", "shingles")


def _links(sets: DataFrame, placed: DataFrame, percent: int, part_shingles: int) -> DataFrame:
    """Links that connect all near-equal sets. ``placed`` gives the region of each set that may link.

    Regions of more than ``part_shingles`` are split by rare shingles until all fit, or until the
    largest one loses less than a tenth.
    """
    links, largest = None, None
    while True:
        sizes = placed.join(sets.select("doc_id", "n"), "doc_id").groupBy("region").agg(F.sum("n").alias("total"))
        placed = _stored(placed.join(sizes, "region"), "regions")
        regions = sets.join(placed, "doc_id")
        found = _join_regions(regions.where(F.col("total") <= part_shingles).withColumn("part", F.lit(0)), percent)
        links = found if links is None else links.unionByName(found)
        before, largest = largest, placed.agg(F.max("total")).first()[0] or 0
        if largest <= part_shingles:
            return links
        large = regions.where(F.col("total") > part_shingles).drop("total")
        if before and largest > 0.9 * before:
            to_pivot, parts = _split_regions(large, percent, part_shingles)
            return links.unionByName(to_pivot).unionByName(_join_regions(parts, percent))
        placed = _finer_regions(large, percent)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, part_shingles: int = 2_000_000) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that are linked by near-equal sets of word shingles.

    Two documents link when their sets have ``percent`` of their union in common. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``: the smallest ``doc_id`` that links lead to, its own included. Null
    texts and texts without words have an empty set and link to nothing. Repeated rows of
    one id are returned as often and always belong together. Rows with a null
    id are returned with a null component. Other columns are ignored. The result is exact.

    It is stored in the work folder. All intermediate files are gone when this function returns.
    """
    spark: SparkSession = docs.sparkSession
    folder = work_folder(spark, "near-duplicates")
    with temporary_folders(spark):
        groups = _groups(docs, words, percent, part_shingles)
        groups.write.parquet(folder)
    return spark.read.schema(groups.schema).parquet(folder)


def _groups(docs: DataFrame, words: int, percent: int, part_shingles: int) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = _stored(_summaries(docs, words), "summaries")
    classes = found.where("n > 0 AND doc_id IS NOT NULL").groupBy("set_id", "n").agg(F.min("doc_id").alias("class_id"))
    sets = found.join(classes.select(F.col("class_id").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi")
    missing = F.floor(F.col("n") * ((100 - percent) / 100) + 1e-6)  # so many shingles a linking set may have for itself
    sampled = sets.where("n_sampled > 0")
    shared = _n_shared(sampled, "sampled", sampled.agg(F.sum("n_sampled")).first()[0] or 0)
    may_link = sets.join(shared, "doc_id", "left").where(F.coalesce("shared", F.lit(0)) >= F.col("n_sampled") - missing)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            for a, b in slices([len(t) for t in texts], 1 << 22):
                shingles, n = shingle_sets(texts[a:b], words)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(n), binary_slices(shingles, offsets(n))], ["doc_id", "n", "shingles"])
            release_memory()

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), binary_slices(_short(shingles), offsets(batch.column("n").to_numpy()))], ["doc_id", "short"])

    open_sets = _stored(_picked(docs, may_link).mapInArrow(full_sets, "doc_id long, n long, shingles binary").where("n > 0"), "sets")
    shared = _n_shared(open_sets.mapInArrow(shorten, "doc_id long, short binary"), "short", open_sets.agg(F.sum("n")).first()[0] or 0)
    linking = open_sets.select("doc_id", "n").join(shared, "doc_id").where(F.col("shared") >= F.col("n") - missing)
    open_sets = _stored(_picked(open_sets, linking), "sets")
    links = _links(open_sets, _finer_regions(open_sets.withColumn("region", F.lit(0).cast("long")), percent), percent, part_shingles)
    components = connected_components(links).select(F.col("a").alias("class_id"), "component")
    return (found.join(classes, ["set_id", "n"], "left").join(components, "class_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id")).alias("component_id")))
