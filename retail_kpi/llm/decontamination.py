"""Finds and removes benchmark passages in training documents.

Every shard of documents, about 8 MB of text, gets an FM-index over its words. The windows of all
benchmark items are searched backwards in it, located, and merged into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_kpi.llm.fm_index import FMIndex
from retail_kpi.llm.texts import by_slices, offsets, slices, utf8

# Words are runs of ASCII letters and digits and of all non-ASCII characters, in lower case.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FOLD = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in bytes(range(256)).lower())

FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                   ("items", pa.list_(pa.string()))])
FOUND_KIND = "struct<n_words: long, spans: array<struct<first: long, last: long>>, items: array<string>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class Phrases:
    """The search windows of a block of benchmark items: ``window`` words each, or a shorter item as a whole."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.symbols: dict[bytes, int] = {}
        by_length: dict[int, dict[tuple, set[str]]] = {}
        for item_id, text in items:
            symbols = [self.symbols.setdefault(word, len(self.symbols) + 1) for word in words_of(text)]
            length = min(window, len(symbols))
            for start in range(len(symbols) - length + 1 if length else 0):
                by_length.setdefault(length, {}).setdefault(tuple(symbols[start:start + length]), set()).add(item_id)
        self.windows = [(length, np.array(list(found)), list(found.values())) for length, found in sorted(by_length.items())]

    def find(self, texts: list[bytes]) -> list[dict]:
        """For each text: its number of words, the merged spans of hit words, and the items found."""
        parts, n_words = [], []
        for a, b in slices([len(t) for t in texts], 1 << 22):
            for text in texts[a:b]:
                words = words_of(text)
                n_words.append(len(words))
                parts.append(np.fromiter(map(self.symbols.get, words, [0] * len(words)), np.int32, len(words)))
        first = offsets(n_words)
        # A separator stands before each text and for every run of words that no item has.
        symbols = np.insert(np.concatenate(parts), first[:-1], 0) if parts else np.zeros(0, np.int32)
        kept = np.append(True, (symbols[1:] != 0) | (symbols[:-1] != 0))[:len(symbols)]
        word_at = np.flatnonzero(kept)
        text_of = np.searchsorted(first + np.arange(len(first)), word_at, side="right") - 1
        word_at = word_at - text_of - 1  # in the words of all texts, without separators
        items: list[set[str]] = [set() for _ in texts]
        change = np.zeros(first[-1] + 1, np.int64)
        if self.windows and kept.any():
            index = FMIndex(symbols[kept], len(self.symbols) + 1)
            for length, patterns, owners in self.windows:
                low, high = index.search(patterns)
                count = high - low
                at = index.locate(np.repeat(low - offsets(count)[:-1], count) + np.arange(count.sum()))
                np.add.at(change, word_at[at], 1)
                np.add.at(change, word_at[at] + length, -1)
                pairs = np.unique(np.repeat(np.arange(len(count)), count) * len(texts) + text_of[at])
                for pattern, text in zip((pairs // len(texts)).tolist(), (pairs % len(texts)).tolist()):
                    items[text] |= owners[pattern]
        hit = np.cumsum(change[:-1]) > 0
        edge = np.append(hit[:1], hit[1:] != hit[:-1])
        edge[first[:-1][np.diff(first) > 0]] |= hit[first[:-1][np.diff(first) > 0]]  # spans end with their text
        starts = np.flatnonzero(edge & hit)
        ends = np.minimum(np.searchsorted(np.flatnonzero(~hit), starts), len(np.flatnonzero(~hit)))
        ends = np.append(np.flatnonzero(~hit), len(hit))[ends]
        owner = np.searchsorted(first, starts, side="right") - 1
        ends = np.minimum(ends, first[owner + 1])
        out = [{"n_words": n, "spans": [], "items": sorted(found)} for n, found in zip(n_words, items)]
        for text, start, end in zip(owner.tolist(), (starts - first[owner]).tolist(), (ends - first[owner]).tolist()):
            out[text]["spans"].append({"first": start, "last": end - 1})
        return out


def merge_spans(spans: list[dict]) -> list[dict]:
    """Unite spans that overlap or touch."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if out and span["first"] <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
        else:
            out.append(dict(span))
    return out


def cut_words(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    words = [match.span() for match in WORD.finditer(text)]
    out, at = [], 0
    for span in spans:
        out.append(text[at:words[span["first"]][0]])
        at = words[span["last"]][1]
    return b"".join(out) + text[at:]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark items in blocks of about ``block_bytes``, the most that a task gets at once."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for i in range(n_blocks):
        yield [(row["item_id"], row["text"].encode()) for row in items.where(block == i).collect()]


def _search(phrases: Broadcast, merge: bool):
    """The function that searches a column of texts; with ``merge``, it adds to what earlier blocks found."""

    @F.arrow_udf(FOUND_KIND)
    def search(column: pa.Array) -> pa.Array:
        return pa.array(by_slices(phrases.value.find, utf8(column)), FOUND)

    @F.arrow_udf(FOUND_KIND)
    def search_more(column: pa.Array, before: pa.Array) -> pa.Array:
        found = by_slices(phrases.value.find, utf8(column))
        for now, old in zip(found, before.to_pylist()):
            now["spans"] = merge_spans(now["spans"] + old["spans"])
            now["items"] = sorted({*now["items"], *old["items"]})
        return pa.array(found, FOUND)

    return search_more if merge else search


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10,
                  block_bytes: int = 16 << 20) -> tuple[DataFrame, Column]:
    """Search all benchmark items (``item_id``, ``text``) in the texts of ``docs``.

    Returns the documents with one more column, and that column: a struct of ``n_words``, ``spans``
    (first and last word of each run of hit words, from 0) and ``items`` (ids found, as text in
    order). Its name does not clash with others. A null text has no words; items without
    words are never found; a null ``item_id`` counts as an empty one. A benchmark of more
    than ``block_bytes`` is searched block by block.
    """
    name = "found"
    while name in docs.columns:
        name += "_"
    for number, items in enumerate(_blocks(benchmark, block_bytes)):
        search = _search(docs.sparkSession.sparkContext.broadcast(Phrases(items, window)), merge=number > 0)
        docs = docs.withColumn(name, search(F.col(text), F.col(name)) if number else search(F.col(text)))
    return docs, F.col(name)


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without the words that occur in benchmark windows; ``n_chars`` follows the new text."""
    found, column = find_passages(docs, benchmark, window=window)

    @F.arrow_udf("string")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if t is None or not s else cut_words(t.encode(), s).decode() for t, s in zip(text.to_pylist(), spans.to_pylist())], pa.string())

    changed = F.when(F.size(column["spans"]) > 0, cut(F.col("text"), column["spans"])).otherwise(F.col("text"))
    return with_text(found, changed).select(docs.columns)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text``, and ``n_chars`` where the documents have it."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
