"""Finds the values that documents have in common, without a row for each value."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpi.llm.texts import release_memory

PER_BUCKET = 1_000_000
SETTLED = 0xFFFF  # also the most documents that are routed at once
SPREAD = np.uint32(0x9E3779B1)
GATHERED = np.uint32(pow(int(SPREAD), -1, 2 ** 32))  # undoes the multiplication by SPREAD


def even_buckets(values: np.ndarray, n_buckets: int) -> np.ndarray:
    """Deal 32-bit values to buckets of about equal size, also where low values are far more common than high ones."""
    return (values * SPREAD).astype(np.int64) * n_buckets >> 32


def binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive slices of an array as binary values."""
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * data.itemsize).astype(np.int32)), pa.py_buffer(data)])


def _by_owner(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The values of each owner, as sorted owners and binary values."""
    order = np.argsort(owners, kind="stable")
    distinct, first = np.unique(owners[order], return_index=True)
    return distinct, binary_slices(values[order], np.append(first, len(owners)))


def _holders(doc_ids: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the documents that hold some values, and the place of each value's holder among them.

    Naming all documents of a batch to every bucket would take room that grows with the square of the input.
    """
    if len(owners) >= len(doc_ids):
        return doc_ids, owners
    settled = owners == SETTLED
    places = np.unique(owners[~settled])
    return doc_ids[places if len(places) else slice(1)], np.where(settled, SETTLED, np.searchsorted(places, owners)).astype(np.uint16)


def shared_values(frame: DataFrame, n_values: int | None = None) -> DataFrame:
    """The values of each document that another document has too.

    ``frame`` has ``doc_id`` and ``values``, a binary of unsigned 32-bit integers. Where these are hashes, a large corpus
    has many that are equal by chance; ``details``, a binary of 16 more bits for each value, tells those apart. Returns ``doc_id`` and
    ``shared``, in the form of ``values``. Documents that share nothing are left out. Tasks settle values that repeat among the documents of a
    batch on their own and send every value once, so a very common value takes its bucket
    no more room than the number of batches. What the buckets find goes to blocks of documents.
    ``n_values`` is the number of all values. Without it, they are counted first.
    """
    if n_values is None:
        n_values = (frame.agg(F.sum(F.octet_length("values"))).first()[0] or 0) // 4
    n_buckets = max(1, -(-n_values // PER_BUCKET))
    if "details" not in frame.columns:
        frame = frame.withColumn("details", F.lit(None).cast("binary"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SETTLED):
                yield route_batch(batch.slice(start, SETTLED))
            release_memory()

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, texts = batch.column("doc_id").to_numpy(), batch.column("values").to_pylist()
        # Callers may choose the lowest of many hashes. Without the spreading, the first buckets would get most of them.
        keyed = (np.frombuffer(b"".join(texts), np.uint32) * SPREAD).astype(np.uint64) << np.uint64(32)
        keyed |= np.repeat(np.arange(len(texts)), [len(v) // 4 for v in texts]).astype(np.uint64)
        detailed = batch.column("details").null_count == 0
        if detailed:
            keyed |= np.frombuffer(b"".join(batch.column("details").to_pylist()), np.uint16).astype(np.uint64) << np.uint64(16)
        keyed = np.unique(keyed)
        values, details, owners = (keyed >> np.uint64(32)).astype(np.uint32), (keyed >> np.uint64(16)).astype(np.uint16), keyed.astype(np.uint16)
        keyed >>= np.uint64(16)
        new = np.append(True, keyed[1:] != keyed[:-1])[:len(keyed)]
        alone = new & np.append(new[1:], True)[:len(new)]
        settled_ids, settled = _by_owner(doc_ids[owners[~alone]], values[~alone] * GATHERED)
        values, details, owners = values[new], details[new], np.where(alone, owners, np.uint16(SETTLED))[new]
        edges = np.searchsorted(values, (np.arange(n_buckets + 1) * 2 ** 32) // n_buckets)
        values *= GATHERED
        parts = []
        for b, s, e in zip(range(n_buckets), edges.tolist(), edges[1:].tolist()):
            if e > s:
                ids, whose = _holders(doc_ids, owners[s:e])
                parts.append((b, ids.tobytes(), values[s:e].tobytes(), details[s:e].tobytes() if detailed else None, whose.tobytes()))
        parts += [(i % n_buckets, np.int64(i).tobytes(), v, None, None) for i, v in zip(settled_ids.tolist(), settled.to_pylist())]
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in parts], t) for i, t in enumerate([pa.int64(), *[pa.binary()] * 4])],
                                          ["bucket", "doc_ids", "values", "details", "owners"])

    def match(table: pa.Table) -> pa.Table:
        release_memory()  # of the group before
        values, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        settled = []
        for ids, part, details, whose in zip(*[table.column(n).to_pylist() for n in ("doc_ids", "values", "details", "owners")]):
            ids = np.frombuffer(ids, np.int64)
            if whose is None:
                settled.append((ids[0], part))
            else:
                whose = np.frombuffer(whose, np.uint16)
                values.append(np.frombuffer(part, np.uint32).astype(np.uint64) << np.uint64(16))
                if details is not None:
                    values[-1] |= np.frombuffer(details, np.uint16)
                owners.append(np.where(whose == SETTLED, -1, np.minimum(whose, len(ids) - 1).astype(np.int64)))
                owners[-1] = np.where(owners[-1] < 0, np.iinfo(np.int64).min, ids[owners[-1]])
        values, owners = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        same = values[1:] == values[:-1]
        shared = (np.append(same, False) | np.append(False, same))[:len(values)] & (owners != np.iinfo(np.int64).min)
        values = np.concatenate([(values[shared] >> np.uint64(16)).astype(np.uint32), *[np.frombuffer(v, np.uint32) for _, v in settled]])
        owners = np.concatenate([owners[shared], np.repeat(np.array([i for i, _ in settled], np.int64), [len(v) // 4 for _, v in settled])])
        order = np.lexsort((owners, owners % n_buckets))
        values, owners = values[order], owners[order]
        blocks, first = np.unique(owners % n_buckets, return_index=True)
        first = np.append(first, len(owners))
        return pa.table({"block": blocks, "doc_ids": binary_slices(owners, first), "values": binary_slices(values, first)})

    def gather(table: pa.Table) -> pa.Table:
        ids = np.frombuffer(b"".join(table.column("doc_ids").to_pylist()), np.int64)
        ids, found = _by_owner(ids, np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint32))
        return pa.table({"doc_id": ids, "shared": found})

    return (frame.select("doc_id", "values", "details").mapInArrow(route, "bucket long, doc_ids binary, values binary, details binary, owners binary")
            .groupBy("bucket").applyInArrow(match, "block long, doc_ids binary, values binary")
            .groupBy("block").applyInArrow(gather, "doc_id long, shared binary"))
