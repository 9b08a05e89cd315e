"""Aligns the tokens that two tokenizers give the same text, and counts which ids go together in a corpus.

Whole texts are tokenised first. Where both tokenizers start a token with a space at the same byte, the tokens before it
end together. These places cut a text into windows, mostly of one word. The alignment of a window depends on its
ids alone, so each worker remembers it by the two tuples of ids and looks it up when the word comes again.

Texts are handled in blocks. A block names each pair of linked ids once, with the number of its documents that
have it. These counts are added up over the corpus by a shuffle on the pair, and go back to the blocks by a join, so no task
ever holds the table of all pairs.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_kpi.llm.texts import offsets, release_memory, slices
from retail_kpi.llm.tokens import _bytes_of_characters, tokenizer_file
from retail_kpi.session import work_folder

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 50_000  # the fast encoder fails on runs of white space that are much longer than this
BLOCK_BYTES = 1 << 23
WINDOWS_KEPT = 300_000
SECOND = 1 << 31  # added to the second tokenizer's ids in the key of a window

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string"


class BytePairs:
    """Encodes texts with a byte-level vocabulary; special tokens inside texts are plain text."""

    def __init__(self, definition: str):
        characters = _bytes_of_characters()
        ranks = {bytes(characters[c] for c in token): i for token, i in json.loads(definition)["model"]["vocab"].items()}
        self.definition, self.whole = definition, None
        self.fast = tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token

    def encode(self, text: str) -> np.ndarray:
        if len(text) > LONG_SPACE and any(len(run) > LONG_SPACE for run in re.findall(r"\s+", text)):
            if self.whole is None:
                from tokenizers import Tokenizer

                self.whole = Tokenizer.from_str(self.definition)
                self.whole.encode_special_tokens = True
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


def _cells(group: np.ndarray, ids: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group in order, how often each occurs there, and how many ids each group has."""
    cells, times = np.unique(group << 32 | ids, return_counts=True)
    return cells & 0xFFFFFFFF, times, np.bincount(cells >> 32, minlength=n_groups)


class Aligner:
    """Aligns texts block by block and remembers the windows it has seen."""

    _by_definition: dict[int, Aligner] = {}

    def __init__(self, definition: str, model: bytes):
        self.byte_pairs = BytePairs(definition)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = self.byte_pairs.token_bytes
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        self.n_names = max(len(self.bytes_a), len(self.bytes_b))
        self.sizes = [np.array([len(token) for token in side], np.int64) for side in (self.bytes_a, self.bytes_b)]
        self.spaced = [np.array([token.startswith(b" ") for token in side]) for side in (self.bytes_a, self.bytes_b)]
        self.all_bytes, self.bytes_at = np.frombuffer(b"".join(self.bytes_b), np.uint8), offsets(self.sizes[1])[:-1]
        self.names = [f"{i}{sign}" for sign in ",|;" for i in range(self.n_names)]
        self._forget()

    @classmethod
    def of(cls, definition: str, model: bytes) -> Aligner:
        """The aligner of this worker process, kept from task to task."""
        key = hash((definition, model))
        if key not in cls._by_definition:
            cls._by_definition.clear()
            cls._by_definition[key] = cls(definition, model)
        return cls._by_definition[key]

    def _forget(self) -> None:
        """Windows are numbered as they come. The links of all windows stand in one array each for pairs and numbers.

        A pair is ``first id * n_names + second id``.
        """
        self.known: dict[bytes, int] = {}
        self.texts: list[str] = []
        self.n_groups, self.begin = array("q"), array("q", [0])
        self.pairs, self.times = array("q"), array("q")

    def _learn(self, windows: list[bytes]) -> None:
        """Align new windows, all at once: cut both sides wherever both have a token end."""
        tokens = np.frombuffer(b"".join(windows), np.uint32).astype(np.int64)
        last = offsets([len(window) // 4 for window in windows])[1:] - 1
        of_b, ids = tokens >= SECOND, tokens % SECOND
        ends = [np.cumsum(size[ids[side]]) for size, side in zip(self.sizes, (~of_b, of_b))]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = np.empty(len(tokens), np.int64)
        group[~of_b], group[of_b] = (np.searchsorted(shared, end) for end in ends)
        groups_before = np.append(0, group[last] + 1)

        (a, times_a, n_a), (b, times_b, n_b) = (_cells(group[side], ids[side], len(shared)) for side in (~of_b, of_b))
        partners = np.repeat(n_b, n_a)  # each id of the first side meets all ids of its group's second side
        with_b = np.repeat(np.repeat(offsets(n_b)[:-1], n_a) - offsets(partners)[:-1], partners) + np.arange(partners.sum())
        self.pairs.frombytes((np.repeat(a, partners) * self.n_names + b[with_b]).tobytes())
        self.times.frombytes((np.repeat(times_a, partners) * times_b[with_b]).tobytes())
        self.begin.frombytes((self.begin[-1] + offsets(n_a * n_b)[groups_before[1:]]).tobytes())
        self.n_groups.frombytes(np.diff(groups_before).tobytes())

        order = np.lexsort((of_b, group))
        side = (group * 2 + of_b)[order]
        sign = np.where(np.append(side[1:] != side[:-1], True), 1 + side % 2, 0)
        names = list(map(self.names.__getitem__, (sign * self.n_names + ids[order]).tolist()))
        ends = (last + 1).tolist()
        self.known.update(zip(windows, range(len(self.texts), len(self.texts) + len(windows))))
        self.texts += ["".join(names[s:e]) for s, e in zip([0, *ends], ends)]

    def _encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both tokenizers; none for empty texts and those that the pieces don't give back byte for byte.

        The byte pairs have a token for every byte, so they always do.
        """
        pieces = self.pieces.encode([text or "" for text in texts], num_threads=1, return_type="numpy")
        ids = np.concatenate(pieces)
        size = self.sizes[1][ids]
        at = np.repeat(self.bytes_at[ids] - offsets(size)[:-1], size) + np.arange(size.sum())
        given, ends = self.all_bytes[at].tobytes(), offsets(size)[offsets([len(p) for p in pieces])].tolist()
        none = np.zeros(0, np.uint32)
        byte_pairs = [self.byte_pairs.encode(" " + text) if text and given[s:e] == (" " + text).encode() else none
                      for text, s, e in zip(texts, ends, ends[1:])]
        return byte_pairs, [p.astype(np.uint32) if len(other) else none for p, other in zip(pieces, byte_pairs)]

    def _slice(self, texts: list[str | None]) -> tuple[list[tuple], tuple[np.ndarray, ...]]:
        """Counts and groups of each text; and the row, pair and number of all links."""
        sides = self._encode(texts)
        lengths = [np.array([len(ids) for ids in side], np.int64) for side in sides]
        ids = [np.concatenate(side) for side in sides]
        starts = [offsets(size[i])[:-1] for size, i in zip(self.sizes, ids)]
        cuts = np.intersect1d(*[at[spaced[i]] for at, spaced, i in zip(starts, self.spaced, ids)], assume_unique=True)
        # Every text starts with a space in both, so no window spans two texts.
        edges = [np.append(np.searchsorted(at, cuts), len(at)) for at in starts]
        in_order = np.empty(sum(map(len, ids)), np.uint32)  # window by window, the first side before the second
        in_order[np.arange(len(ids[0])) + np.repeat(edges[1][:-1], np.diff(edges[0]))] = ids[0]
        in_order[np.arange(len(ids[1])) + np.repeat(edges[0][1:], np.diff(edges[1]))] = ids[1] + SECOND
        data, at = in_order.tobytes(), ((edges[0] + edges[1]) * 4).tolist()
        windows = [data[s:e] for s, e in zip(at, at[1:])]
        new = list(set(windows) - self.known.keys())
        if new:
            self._learn(new)
        found = np.fromiter(map(self.known.__getitem__, windows), np.int64, len(windows))
        bounds = np.searchsorted(edges[0][:-1], offsets(lengths[0]))

        begin, n_groups, pairs, times = (np.array(values, np.int64) for values in (self.begin, self.n_groups, self.pairs, self.times))
        size = np.diff(begin)[found]
        at = np.repeat(begin[found] - offsets(size)[:-1], size) + np.arange(size.sum())
        rows = np.repeat(np.repeat(np.arange(len(texts)), np.diff(bounds)), size)
        cells = rows * self.n_names ** 2 + pairs[at]
        order = np.argsort(cells)
        cells, times = cells[order], times[at[order]]
        first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[:len(cells)])
        links = *np.divmod(cells[first], self.n_names ** 2), np.add.reduceat(times, first) if len(first) else times

        n_links = np.diff(offsets(links[2])[np.searchsorted(links[0], np.arange(len(texts) + 1))])
        window_texts = list(map(self.texts.__getitem__, found.tolist()))
        groups = ["".join(window_texts[s:e])[:-1] for s, e in zip(bounds.tolist(), bounds[1:].tolist())]
        counts = list(zip(*[n.tolist() for n in (*lengths, np.diff(offsets(n_groups[found])[bounds]), n_links)], groups))
        if len(self.known) > WINDOWS_KEPT:
            self._forget()
        return counts, links

    def align(self, texts: list[str | None], block: int, slice_bytes: int = BLOCK_BYTES // 4) -> pa.Table:
        """One block: a row for each text. The first row lists the block's pairs; each row links to them by position."""
        counts, links = [], []
        for start, end in slices([len(text or "") for text in texts], slice_bytes):
            some, (rows, *others) = self._slice(texts[start:end])
            counts += some
            links.append((rows + start, *others))
        rows, pairs, times = (np.concatenate(column) for column in zip(*links))
        pairs, which = np.unique(pairs, return_inverse=True)
        pairs = pairs // self.n_names << 32 | pairs % self.n_names
        in_docs = np.bincount(which, minlength=len(pairs))
        edges = np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
        which, times = which.astype(np.uint32), times.astype(np.uint64)
        columns = [pa.array(column, pa.string() if i == 4 else pa.int64()) for i, column in enumerate(zip(*counts))]
        columns += [pa.array([values[s:e].tobytes() for s, e in zip(edges, edges[1:])], pa.binary()) for values in (which, times)]
        columns.append(pa.array([block] * len(texts), pa.int64()))
        columns += [pa.array([values] + [None] * (len(texts) - 1), pa.list_(pa.int64())) for values in (pairs, in_docs)]
        return pa.table(columns, ["n_a", "n_b", "n_groups", "n_links", "groups", "links", "times", "block", "pairs", "in_docs"])


def align(docs: DataFrame, byte_pairs: str | None = None, pieces: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align the tokens of each text in two tokenizers and store the result in the shared work folder.

    ``byte_pairs`` is a byte-level vocabulary (JSON) and ``pieces`` a sentence-piece model; both default to files in
    ``TOKENIZER_DIR``. Texts are read with a space in front. Returns a row for each document with ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links, and ``groups``: the ids of both sides between shared token ends, as in ``5,8|13;21|34,55``.
    Null and empty texts, and those that a tokenizer does not give back byte for byte, have no tokens. Ids may be of any type, null or repeated.

    Further columns hold what ``with_link_counts`` needs.
    """
    spark = docs.sparkSession
    with open(tokenizer_file(byte_pairs, "byte_bpe_50k.json"), encoding="utf-8") as vocabulary, open(tokenizer_file(pieces, "piece_bpe_32k.model"), "rb") as model:
        shared = spark.sparkContext.broadcast((vocabulary.read(), model.read()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(*shared.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in slices([len(text or "") for text in texts], block_bytes):
                found = aligner.align(texts[start:end], block, block_bytes // 4)
                yield from found.add_column(0, "doc_id", batch.column("doc_id").slice(start, end - start)).to_batches()
                block += 1
                release_memory()

    rows = docs.select("doc_id", F.col("text").cast("string"))
    schema = T.StructType([rows.schema["doc_id"], *T.DataType.fromDDL(f"{ALIGNED}, links binary, times binary, block long, pairs array<long>, in_docs array<long>")])
    folder = work_folder(spark, "alignment")
    rows.mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add how common the links of each document are in the corpus.

    The count of a link is the number of documents that link its two ids. ``count_sum`` adds these up over all links of a document;
    ``n_best`` counts the links than which their first id has none more common. ``aligned`` comes from ``align``; its other columns may be changed.
    """
    pairs = (aligned.where("pairs IS NOT NULL").select(F.col("block").alias("block"), F.posexplode(F.arrays_zip("pairs", "in_docs")).alias("at", "pair"))
             .select("block", "at", "pair.pairs", "pair.in_docs"))
    totals = pairs.groupBy("pairs").agg(F.sum("in_docs").alias("n_docs"))
    of_first = Window.partitionBy(F.shiftright("pairs", 32))
    ranked = totals.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(of_first))
    counts = pairs.join(ranked, "pairs").select("block", "at", "n_docs", "is_best")
    docs = aligned.drop("pairs", "in_docs")
    kept = [field for field in docs.schema if field.name not in ("links", "times", "block")]

    def add_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        at = counts.column("at").to_numpy()
        n_docs, is_best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        n_docs[at], is_best[at] = counts.column("n_docs").to_numpy(), np.array(counts.column("is_best"))
        links = rows.column("links").to_pylist()
        edges = offsets([len(x) // 4 for x in links])
        which, times = np.frombuffer(b"".join(links), np.uint32), np.frombuffer(b"".join(rows.column("times").to_pylist()), np.int64)
        sums = [np.diff(offsets(values[which] * times)[edges]) for values in (is_best, n_docs)]
        release_memory()
        return pa.table([*[rows.column(field.name) for field in kept], *sums], [*[field.name for field in kept], "n_best", "count_sum"])

    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return docs.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(add_up, schema)
