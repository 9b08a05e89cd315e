"""Removes passages that an earlier document already has, byte by byte.

Every string of ``length`` bytes that also starts in a document with a smaller
id is removed. Finding them by a full suffix array would sort one suffix for
each byte. Instead suffixes are sampled so that no repeat is missed:

1. Of the ``GRAM``-byte strings in each window of ``length`` bytes, the one with the
   lowest hash is its anchor. Equal windows have equal anchors, and
   neighbouring windows mostly share theirs.
2. An anchor whose string occurs in one document only cannot lie in a repeat.
3. The surroundings of all other anchors are sorted within each task as suffixes. The
   front-coded runs are exchanged and merged by loser trees. Equal neighbours
   repeat in full. Where surroundings agree only in part, the windows in them are compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpi.llm.merging import front_code, merge_runs
from retail_kpi.llm.shared import binary_slices, even_buckets, shared_values
from retail_kpi.llm.texts import offsets, release_memory, slices, utf8
from retail_kpi.session import work_folder

GRAM = 20
UNKNOWN = np.iinfo(np.int64).max  # stands for a null id, which ranks after all others
CONTEXTS_PER_BUCKET = 100_000
BYTE_HASHES = np.random.default_rng(11).integers(0, 2 ** 32, 256, np.uint32)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash, never 0, of the 20 bytes that start at each position, joined from hashes of 1, 2, 4, 8 and 16 bytes."""
    joined, width, four = BYTE_HASHES[data], 1, None
    while width < 16:
        joined = joined[:-width] * np.uint32(0x9E3779B1) + joined[width:]
        joined ^= joined >> np.uint32(15)
        width *= 2
        four = joined if width == 4 else four
    joined = joined[:len(data) - GRAM + 1] * np.uint32(0x85EBCA6B) + four[16:]
    joined ^= joined >> np.uint32(16)
    joined *= np.uint32(0xC2B2AE35)
    return (joined ^ (joined >> np.uint32(13))) | np.uint32(1)


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) over each window of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Position (in the concatenated texts) and hash of each anchor; texts shorter than ``length`` have none."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    hashes = _gram_hashes(data)
    width = length - GRAM + 1
    lowest = _sliding(hashes, width, np.minimum)
    bounds = offsets([len(text) for text in texts])
    for end in bounds[1:-1].tolist():  # windows do not reach over the end of a text
        lowest[max(0, end - length + 1):end] = 0
    padded = np.zeros(len(lowest) + 2 * (width - 1), np.uint32)
    padded[width - 1:width - 1 + len(lowest)] = lowest
    chosen = np.flatnonzero(_sliding(padded, width, np.maximum) == hashes)
    return chosen, hashes[chosen]


def _details(texts: list[bytes], at: np.ndarray) -> np.ndarray:
    """Another 16 bits of hash for the 20 bytes of each anchor.

    Anchors have the lowest of many hashes, so with the first 32 bits alone, one in ten would seem to repeat in a GB of text, and most in 30 GB.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    mixed = np.zeros(len(at), np.uint64)
    for i in range(GRAM):
        mixed = (mixed + data[at + i] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(16)).astype(np.uint16)


def _contexts(texts: list[bytes], at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes around anchors: those after each, then those before it from the nearest on, and how many are real."""
    bounds = offsets([len(text) for text in texts])
    of = np.searchsorted(bounds, at, side="right") - 1
    before = length - GRAM
    after_n = np.minimum(bounds[of + 1] - at, length)
    before_n = np.minimum(at - bounds[of], before)
    data = np.frombuffer(b"\0" * before + b"".join(texts) + b"\0" * length, np.uint8)
    steps = np.concatenate([np.arange(length), -1 - np.arange(before)])
    strings = np.empty((len(at), len(steps)), np.uint8)
    for column, step in enumerate(steps.tolist()):
        strings[:, column] = data[at + before + step]
    strings[:, :length][np.arange(length) >= after_n[:, None]] = 0
    strings[:, length:][np.arange(before) >= before_n[:, None]] = 0
    return strings, after_n.astype(np.uint8), before_n.astype(np.uint8)


def repeated_windows(strings: np.ndarray, after_n: np.ndarray, before_n: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context: how far before its anchor repeats of smaller ids start at most and at least (-1: no repeat)."""
    most, least = np.full(len(docs), -1), np.full(len(docs), -1)

    def extended(hashed: np.ndarray, column: int) -> np.ndarray:
        return (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + strings[:, column] + np.uint64(1)

    ahead = {0: np.zeros(len(docs), np.uint64)}
    for i in range(length):
        ahead[i + 1] = extended(ahead[i], i)
        if i < GRAM:
            del ahead[i]
    back = np.zeros(len(docs), np.uint64)
    for j in range(length - GRAM + 1):
        whole = np.flatnonzero((before_n >= j) & (after_n >= length - j))
        key = (ahead[length - j] ^ (back * np.uint64(0xD6E8FEB86659FD93)))[whole]
        order = np.lexsort((docs[whole], key))
        new = np.append(True, key[order][1:] != key[order][:-1])[:len(order)]
        first = docs[whole][order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        repeated = whole[order[docs[whole][order] > first]]
        most[repeated] = j
        least[repeated] = np.where(least[repeated] < 0, j, least[repeated])
        if j < length - GRAM:
            back = extended(back, length + j)
    return most, least


RUN_PARTS = ["shared", "rest", "owners", "owner", "places"]
RUNS = pa.schema([("bucket", pa.int64()), *[(name, pa.binary()) for name in RUN_PARTS], ("spans", pa.binary())])


def _spans_by_block(docs, texts, at, before, after, n_blocks: int) -> tuple[np.ndarray, pa.Array]:
    """Spans from ``before`` to ``after`` each anchor, as document, text, start and end, gathered by blocks of documents."""
    block = docs % n_blocks
    order = np.argsort(block, kind="stable")
    quads = np.stack([docs, texts, at - before, at + after.astype(np.int64)], axis=1)[order]
    blocks, first = np.unique(block[order], return_index=True)
    return blocks, binary_slices(quads.reshape(-1), np.append(first, len(docs)) * 4)


def _gather_spans(table: pa.Table) -> pa.Table:
    """The spans of each document of a block."""
    quads = np.frombuffer(b"".join(table.column("spans").to_pylist()), np.int64).reshape(-1, 4)
    quads = quads[np.lexsort((quads[:, 2], quads[:, 1], quads[:, 0]))]
    new = np.flatnonzero(np.append(True, np.any(quads[1:, :2] != quads[:-1, :2], axis=1)))
    return pa.table({"doc_id": quads[new, 0], "text_id": quads[new, 1],
                     "spans": binary_slices(np.ascontiguousarray(quads[:, 2:]).reshape(-1), np.append(new, len(quads)) * 2)})


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """The bytes that repeat a document with a smaller id, as ``doc_id`` and ``found``, a list of structs.

    ``docs`` has ``doc_id`` (no nulls), ``text`` and ``text_id``, a hash of the text. The structs have the
    ``text_id`` that they are about; ``spans``, a binary of pairs of 64-bit integers: first byte, and the byte
    after the last; and ``copied``: the whole text is the copy of one with a smaller id.
    """
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            for a, b in slices([len(t) for t in texts], 1 << 18):
                at, hashes = anchors(texts[a:b], length)
                edges = np.searchsorted(at, offsets([len(t) for t in texts[a:b]]))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[a:b], binary_slices(hashes, edges), binary_slices(_details(texts[a:b], at), edges)], ["doc_id", "values", "details"])
            release_memory()

    gram_sets = docs.select("doc_id", "text").mapInArrow(grams, "doc_id long, values binary, details binary")
    folder = work_folder(docs.sparkSession, "shared-grams")
    shared_values(gram_sets).write.parquet(folder)
    found = docs.sparkSession.read.schema("doc_id long, shared binary").parquet(folder)
    ids = docs.select("doc_id", "text_id")
    repeated = ids.groupBy("text_id").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    copied = ids.join(repeated, "text_id").where("doc_id > first_id").select("doc_id", "text_id").distinct()
    copied_texts = copied.groupBy("doc_id").agg(F.collect_list("text_id").alias("copied_texts"))
    marked = found.join(copied_texts, "doc_id", "left")
    open_docs = docs.join(marked, "doc_id").where(~F.coalesce(F.array_contains("copied_texts", F.col("text_id")), F.lit(False)))
    size = 2 * length - GRAM
    n_buckets = max(1, -(-(found.agg(F.sum(F.octet_length("shared"))).first()[0] or 0) // (4 * CONTEXTS_PER_BUCKET)))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            for a, b in slices(sizes, 1 << 21):
                yield from sort_batch(batch.slice(a, b - a))
            release_memory()

    def sort_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, doc_ids, text_ids = utf8(batch.column("text")), batch.column("doc_id").to_numpy(), batch.column("text_id").to_numpy()
        shared = batch.column("shared").to_pylist()
        pieces = []
        for a, b in slices([len(t) for t in texts], 1 << 18):
            at, hashes = anchors(texts[a:b], length)
            bounds = offsets([len(t) for t in texts[a:b]])
            of = (np.searchsorted(bounds, at, side="right") - 1).astype(np.uint64)
            wanted = np.frombuffer(b"".join(shared[a:b]), np.uint32).astype(np.uint64)
            wanted |= np.repeat(np.arange(b - a), [len(s) // 4 for s in shared[a:b]]).astype(np.uint64) << np.uint64(32)
            kept = np.isin((of << np.uint64(32)) | hashes, wanted)
            at, of = at[kept], of[kept].astype(np.int64)
            pieces.append((*_contexts(texts[a:b], at, length), hashes[kept], doc_ids[a + of], text_ids[a + of], at - bounds[of]))
        if not pieces:
            return
        strings, after_n, before_n, hashes, docs_, texts_, at = (np.concatenate(column) for column in zip(*pieces))
        order = np.lexsort((texts_, docs_, strings.view(f"S{size}").reshape(-1)))
        bucket = even_buckets(hashes[order], n_buckets)
        order = order[np.argsort(bucket, kind="stable")]
        strings, after_n, before_n, docs_, texts_, at = (x[order] for x in (strings, after_n, before_n, docs_, texts_, at))
        # Of equal contexts, only those of the smallest id go on; the others repeat it in full.
        new = np.append(True, np.any(strings[1:] != strings[:-1], axis=1) | (after_n[1:] != after_n[:-1]) | (before_n[1:] != before_n[:-1]))[:len(at)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        settled = docs_ > docs_[first]
        if settled.any():
            blocks, spans = _spans_by_block(docs_[settled], texts_[settled], at[settled], before_n[settled], after_n[settled], n_buckets)
            yield pa.RecordBatch.from_arrays([pa.array(blocks), *[pa.nulls(len(blocks), pa.binary())] * 5, spans], schema=RUNS)
        # A context that a document has at several places is sent once, with all the places.
        new |= np.append(True, (docs_[1:] != docs_[:-1]) | (texts_[1:] != texts_[:-1]))[:len(at)]
        kept = np.flatnonzero(new & ~settled)
        at_n = np.diff(np.append(np.flatnonzero(new), len(at)))[~settled[new]]
        at, places = at[~settled], offsets(at_n)
        bucket = np.sort(even_buckets(hashes, n_buckets))[kept]
        strings, keys = strings[kept], np.stack([docs_[kept], texts_[kept]], axis=1)
        counts = np.stack([at_n, after_n[kept], before_n[kept]], axis=1).astype(np.int32)
        edges = np.searchsorted(bucket, np.arange(n_buckets + 1))
        rows = []
        for b, s, e in zip(range(n_buckets), edges[:-1], edges[1:]):
            if e > s:
                owners, owner = np.unique(keys[s:e], axis=0, return_inverse=True)
                owner = np.column_stack([owner.astype(np.int32), counts[s:e]])
                shared_, rest = front_code(strings[s:e])
                parts = [shared_, rest, owners, owner.T.tobytes(), at[places[s]:places[e]].astype(np.int32)]
                rows.append((b, *[zlib.compress(part, 1) for part in parts]))
        yield pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in rows], pa.int64()), *[pa.array([r[i] for r in rows], pa.binary()) for i in range(1, 6)],
            pa.nulls(len(rows), pa.binary())], schema=RUNS)

    def merge(table: pa.Table) -> pa.Table:
        release_memory()  # of the group before
        columns = [table.column(name).to_pylist() for name in RUN_PARTS]
        sorted_runs = [[zlib.decompress(part) for part in row] for row in zip(*columns) if row[0] is not None]
        settled_spans = table.column("spans").drop_null()
        blocks, spans = [np.full(len(settled_spans), table.column("bucket")[0].as_py())], settled_spans.to_pylist()
        if sorted_runs:
            order, prefixes, strings = zip(*merge_runs([row[:2] for row in sorted_runs], size))
            owners = []
            for row in sorted_runs:
                owner, *counts = np.frombuffer(row[3], np.int32).reshape(4, -1)
                owners.append(np.column_stack([np.frombuffer(row[2], np.int64).reshape(-1, 2)[owner], *counts]))
            owners = np.concatenate(owners)
            sizes = [len(row[0]) for row in sorted_runs]
            # The merged strings of one run keep its order, so sorting by run finds their owners.
            place = np.empty(len(order), np.int64)
            place[np.argsort(np.array(order), kind="stable")] = np.arange(sum(sizes))
            doc, text, at_n, after_n, before_n = owners[place].T
            prefixes = np.array(prefixes)
            group = np.cumsum(prefixes < GRAM)
            equal = np.cumsum(prefixes < size)
            full = (after_n == length) & (before_n == length - GRAM)
            varied = np.isin(group, group[1:][(group[1:] == group[:-1]) & ((prefixes[1:] < size) | ~full[1:] | ~full[:-1])])
            lowest = np.full(equal.max() + 1, UNKNOWN)
            np.minimum.at(lowest, equal[full], doc[full])
            settled = full & (doc > lowest[equal])
            start, end = np.where(settled, before_n, -1), np.where(settled, after_n, 0)
            # One context of each kind and document stands for its equals in the comparison.
            rest = np.flatnonzero(varied & ~settled)
            most, least = repeated_windows(np.frombuffer(b"".join([strings[i] for i in rest.tolist()]), np.uint8).reshape(-1, size),
                                           after_n[rest], before_n[rest], doc[rest], length)
            start[rest], end[rest] = most, length - least
            hit = start >= 0
            if hit.any():
                at = np.concatenate([np.frombuffer(row[4], np.int32) for row in sorted_runs])
                at_n, first = at_n[hit], offsets(owners[:, 2])[:-1][place[hit]]
                at = at[np.repeat(first - offsets(at_n)[:-1], at_n) + np.arange(at_n.sum())]
                doc, text, start, end = (np.repeat(column[hit], at_n) for column in (doc, text, start, end))
                found_blocks, found_spans = _spans_by_block(doc, text, at, start, end, n_buckets)
                blocks.append(found_blocks)
                spans += found_spans.to_pylist()
        return pa.table({"block": np.concatenate(blocks), "spans": pa.array(spans, pa.binary())})

    merged = (open_docs.select(*docs.columns, "shared").mapInArrow(runs, "bucket long, shared binary, rest binary, owners binary, owner binary, places binary, spans binary")
              .groupBy("bucket").applyInArrow(merge, "block long, spans binary")
              .groupBy("block").applyInArrow(_gather_spans, "doc_id long, text_id long, spans binary"))
    return (merged.withColumn("copied", F.lit(False))
            .unionByName(copied.withColumns({"spans": F.lit(None).cast("binary"), "copied": F.lit(True)}))
            .groupBy("doc_id").agg(F.collect_list(F.struct("text_id", "spans", "copied")).alias("found")))


def _cut(text: bytes, spans: list[bytes], copied: bool, length: int) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed, and the runs that they form."""
    if copied:
        return (b"", len(text), 1) if len(text) >= length else (text, 0, 0)
    pairs = np.frombuffer(b"".join(spans), np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    out, at, n_removed, n_runs = [], 0, 0, 0
    reach = np.maximum.accumulate(pairs[:, 1])
    opens = np.flatnonzero(np.append(True, pairs[1:, 0] > reach[:-1]))
    for start, end in zip(pairs[opens, 0].tolist(), reach[np.append(opens[1:], len(pairs)) - 1].tolist()):
        out.append(text[at:start])
        at, n_removed, n_runs = end, n_removed + end - start, n_runs + 1
    return b"".join(out) + text[at:], n_removed, n_runs


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte of ``text`` that lies in a string of ``length`` bytes which also starts in a document with a smaller ``doc_id``.

    All columns stay, and ``repeats`` is added (or replaced): a struct of ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept`` (the remaining bytes; a cut can split a character). Strings
    are judged on the input, so removals do not influence each other, and matches never
    cross documents. A null text counts as empty. Null ids rank after all others; rows with
    equal ids, or none, do not remove each other's bytes.
    """
    others = [name for name in docs.columns if name not in ("text", "repeats")]
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(int(UNKNOWN))).alias("doc_id"), "text",
                        F.xxhash64(text, F.octet_length(text)).alias("text_id"))
    # Both joins with the texts take the same columns by the same key, so Spark shuffles them once.
    spans = repeated_spans(keyed, length)

    def cut_slice(text: pa.Array, text_id: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for one, own_id, parts in zip(utf8(text), text_id.to_pylist(), found.to_pylist()):
            parts = [part for part in parts or () if part["text_id"] == own_id]
            rows.append(_cut(one, [p["spans"] for p in parts if p["spans"]], any(p["copied"] for p in parts), length) if parts else (one, 0, 0))
        kept, n_removed, n_spans = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())], ["n_removed", "n_spans", "kept"])

    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def cut(text: pa.Array, text_id: pa.Array, found: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(text), 0).to_numpy()
        parts = [cut_slice(*[column[a:b] for column in (text, text_id, found)]) for a, b in slices(sizes, 1 << 22)]
        release_memory()
        return pa.concat_arrays(parts) if parts else cut_slice(text, text_id, found)

    found = keyed.join(spans, "doc_id", "left").withColumn("cut", cut("text", "text_id", "found"))
    return found.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns if name != "repeats"], F.struct(
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans", "cut.kept").alias("repeats"))
