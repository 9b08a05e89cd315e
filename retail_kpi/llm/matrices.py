"""Token id matrices for training, packed by best-fit decreasing.

Documents are tokenised and cut into parts of at most one row. The parts of a
block of documents are placed from the longest to the shortest, each in the open
row with the least room that still holds it. A segment tree over the rooms finds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpi.llm.texts import slices, utf8
from retail_kpi.llm.tokens import WordEncoder, share_tokenizer

END_OF_TEXT = 1


class Rooms:
    """Open rows by the room left in them; a segment tree over all possible rooms counts the rows."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the row with the least room of at least ``length``, and return it with its room."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):  # up, until a right neighbour has rows
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Assign parts of at most ``size`` tokens to rows; each row lists its parts in the order of placing."""
    rooms, rows = Rooms(size), []
    for part in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[part])
        found = rooms.take(length)
        if found is None:
            found = (len(rows), size)
            rows.append([])
        row, room = found
        rows[row].append(part)
        if room > length:
            rooms.put(row, room - length)
    return rows


KIND = ("row_id long, ids binary, cumulative_lengths array<int>, positions binary, doc_ids array<long>, doc_starts array<long>, n_tokens int")
SCHEMA = pa.schema([("row_id", pa.int64()), ("ids", pa.binary()), ("cumulative_lengths", pa.list_(pa.int32())), ("positions", pa.binary()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())), ("n_tokens", pa.int32())])


def packed_matrix(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, block_bytes: int = 1 << 23, padding: int = 0) -> DataFrame:
    """The rows of a token id matrix of width ``size`` over all ``doc_id`` and ``text`` rows.

    Each document's ids end with id 1. Longer ones are cut without loss: every id lies in exactly
    one row. Per row: ``ids`` and ``positions`` (little-endian, unsigned 16-bit where all values fit, else 32-bit),
    where positions start again from 0 with each part; ``cumulative_lengths`` (0, then the end of each
    part); ``doc_ids`` and ``doc_starts`` (the document's ids before the part); and ``n_tokens``. Ids and positions
    after them are ``padding`` and 0. A null text counts as empty and gives one id; null and
    repeated ids are packed like others; other columns are ignored.

    Each task packs blocks of about ``block_bytes`` of text, so its memory is bounded, and nothing is shuffled.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    end = END_OF_TEXT.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row_id = WordEncoder.of(definition.value), TaskContext.get().partitionId() << 32
        id_type = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        position_type = "<u2" if size <= 1 << 16 else "<u4"
        for batch in batches:
            texts, doc_ids = utf8(batch.column("text")), batch.column("doc_id").to_pylist()
            for a, b in slices([len(t) for t in texts], block_bytes):
                parts = []
                for doc_id, encoded in zip(doc_ids[a:b], encoder.encode(texts[a:b])):
                    ids = np.frombuffer(encoded + end, "<u4")
                    parts += [(doc_id, start, ids[start:start + size]) for start in range(0, len(ids), size)]
                out = []
                for row in best_fit_decreasing(np.array([len(part[2]) for part in parts]), size):
                    ends = np.cumsum([len(parts[i][2]) for i in row])
                    ids, positions = np.full(size, padding, id_type), np.zeros(size, position_type)
                    ids[:ends[-1]] = np.concatenate([parts[i][2] for i in row])
                    positions[:ends[-1]] = np.concatenate([np.arange(len(parts[i][2])) for i in row])
                    out.append((row_id, ids.tobytes(), [0, *ends.tolist()], positions.tobytes(),
                                [parts[i][0] for i in row], [parts[i][1] for i in row], int(ends[-1])))
                    row_id += 1
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], field.type) for i, field in enumerate(SCHEMA)], schema=SCHEMA)
        encoder.known = {}  # an idle worker keeps no words

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, KIND)
