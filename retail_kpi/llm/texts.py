"""Small helpers for working on Arrow batches of texts inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def release_memory() -> None:
    """Hand memory that is no longer in use back to the system.

    Python workers live on from task to task. Without this, each keeps the most that any of its tasks
    ever took, even while it is idle.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def by_slices(function: Callable[[list], list], texts: list, limit: int = 1 << 23) -> list:
    """Apply a function to slices of about ``limit`` bytes, so that its arrays stay small."""
    rows = [row for a, b in slices([len(text or "") for text in texts], limit) for row in function(texts[a:b])]
    release_memory()
    return rows


def slices(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a run of texts into slices of about ``limit`` bytes, each of one text at least."""
    start, total = 0, 0
    for i, length in enumerate(lengths):
        if i > start and total + length > limit:
            yield start, i
            start, total = i, 0
        total += int(length)
    if start < len(lengths):
        yield start, len(lengths)


def offsets(lengths) -> np.ndarray:
    """Start of each item in the items' concatenation, with the total length as last value."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model learns from; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
