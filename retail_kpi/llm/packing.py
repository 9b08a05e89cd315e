"""Bounded-space online packing of tokenised documents into fixed windows.

Each task keeps a fixed number of open windows. A document's rest that is
shorter than a window goes where it fits best. When it fits nowhere, it fills
up the fullest window, which is then emitted, and its remainder is placed on.
At the end of a partition its open windows are merged into full ones, and the
one partly filled window left over is merged with those of other partitions.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpi.llm.texts import release_memory, slices, utf8
from retail_kpi.llm.tokens import WordEncoder, share_tokenizer
from retail_kpi.session import work_folder

END_OF_TEXT = 1
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
KIND = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces of documents in windows of ``size`` tokens; ``done`` gathers the pieces of emitted windows."""

    def __init__(self, size: int, n_open: int, first_id: int):
        self.size, self.n_open, self.next_id = size, n_open, first_id
        self.free: list[int] = []  # capacities of the open windows, ascending, so the fullest is first
        self.windows: list[list[tuple]] = []  # their pieces, in the same order
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.done.append((doc_id, start, length, ids, total, self.next_id, offset))
            offset += length
        self.next_id += 1

    def _open(self, free: int, pieces: list[tuple]) -> None:
        at = bisect.bisect_left(self.free, free)
        self.free.insert(at, free)
        self.windows.insert(at, pieces)

    def add(self, doc_id: int | None, start: int, ids: bytes, total: int) -> None:
        while ids:
            length = len(ids) // 4
            if length >= self.size:
                self._emit([(doc_id, start, ids[:self.size * 4], total)])
                start, ids = start + self.size, ids[self.size * 4:]
                continue
            at = bisect.bisect_left(self.free, length)
            if at < len(self.free):
                free, pieces = self.free.pop(at), self.windows.pop(at)
                pieces.append((doc_id, start, ids, total))
                if free == length:
                    self._emit(pieces)
                else:
                    self._open(free - length, pieces)
                return
            if len(self.free) < self.n_open:
                self._open(self.size - length, [(doc_id, start, ids, total)])
                return
            free, pieces = self.free.pop(0), self.windows.pop(0)
            self._emit([*pieces, (doc_id, start, ids[:free * 4], total)])
            start, ids = start + free, ids[free * 4:]

    def close(self, last: bool) -> list[tuple]:
        """Merge the open windows into full ones. Return what is left of them, less than one window.

        With ``last``, the rest is emitted too, in windows whose lengths are powers of two.
        """
        pieces = [piece for window in reversed(self.windows) for piece in window]
        self.free, self.windows = [], []
        tokens = sum(len(piece[2]) for piece in pieces) // 4
        while pieces and (last or tokens >= self.size):
            room = self.size if tokens >= self.size else 1 << (tokens.bit_length() - 1)
            tokens -= room
            window = []
            while room:
                doc_id, start, ids, total = pieces.pop(0)
                window.append((doc_id, start, ids[:room * 4], total))
                if len(ids) > room * 4:
                    pieces.insert(0, (doc_id, start + room, ids[room * 4:], total))
                room -= len(window[-1][2]) // 4
            self._emit(window)
        return pieces

    def take(self, rest: list[tuple] = ()) -> pa.RecordBatch:
        """The pieces emitted since the last call; those of ``rest`` follow without a sequence."""
        rows = self.done + [(doc_id, start, len(ids) // 4, ids, total, None, None) for doc_id, start, ids, total in rest]
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(PIECES)], schema=PIECES)


def _first_id(level: int) -> int:
    """Sequence ids hold the level of merging, the partition, and a running number."""
    return (level << 58) | (TaskContext.get().partitionId() << 32)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, n_open: int = 32, fan_in: int = 1000) -> DataFrame:
    """Tokenise ``doc_id`` and ``text`` and pack all ids into sequences of at most ``size`` tokens.

    Each document's ids end with id 1. Returns one row per piece: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. All sequences are full, except for a few at the very
    end whose lengths are powers of two. A null text counts as empty and gives one id. Rows
    with null or repeated ids are packed like others. Other columns are ignored.

    The packed pieces are written once to the shared work folder, since the merge of
    leftovers and the result both read them. Each merge takes the leftovers of ``fan_in``
    partitions, so no task gets more than that many windows.
    """
    spark = docs.sparkSession
    definition = share_tokenizer(spark, tokenizer)
    end = END_OF_TEXT.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder.of(definition.value), Packer(size, n_open, _first_id(0))
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), utf8(batch.column("text"))
            for a, b in slices([len(t) for t in texts], 1 << 22):
                for doc_id, encoded in zip(ids[a:b], encoder.encode(texts[a:b])):
                    packer.add(doc_id, 0, encoded + end, len(encoded) // 4 + 1)
                yield packer.take()
        encoder.known = {}  # an idle worker keeps no words
        yield packer.take(packer.close(last=False))
        release_memory()

    def store(pieces: DataFrame) -> DataFrame:
        folder = work_folder(spark, "packed")
        pieces.write.option("compression", "zstd").parquet(folder)
        return spark.read.schema(KIND).parquet(folder)

    stored = store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, KIND))
    result, level = stored.where("sequence_id IS NOT NULL"), 1
    while True:
        rest = stored.where("sequence_id IS NULL").drop("sequence_id", "offset")
        n_parts = -(-rest.agg(F.sum("length")).first()[0] // (size * fan_in)) if rest.take(1) else 1
        merged = rest.repartition(n_parts).sortWithinPartitions("doc_id", "start", "doc_tokens", "ids").mapInArrow(
            _merge(size, n_open, level, n_parts == 1), KIND)
        if n_parts == 1:
            return result.unionByName(merged)
        stored = store(merged)
        result, level = result.unionByName(stored.where("sequence_id IS NOT NULL")), level + 1


def _merge(size: int, n_open: int, level: int, last: bool):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, n_open, _first_id(level))
        for batch in batches:
            for doc_id, start, ids, total in zip(*[batch.column(n).to_pylist() for n in ("doc_id", "start", "ids", "doc_tokens")]):
                packer.add(doc_id, start, ids, total)
            yield packer.take()
        yield packer.take(packer.close(last))
    return merge
