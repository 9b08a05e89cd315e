"""A byte-level convolutional network that scores the quality of whole documents.

A text is read as UTF-8 bytes. Learned filters of ``WIDTH`` bytes slide over
it with a step of ``STEP`` bytes. Their rectified outputs are averaged within
overlapping chunks that cover the whole text. The maximum over all chunks of
each filter feeds a small hidden layer, which gives one probability. The
network is written in numpy, for learning as well as for scoring.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_kpi.llm.texts import offsets, slices, utf8

WIDTH, STEP = 6, 2
BLOCK = 128  # filter positions in half a chunk; a chunk is two neighbouring blocks
FILTERS, HIDDEN = 24, 16


def _byte_codes() -> np.ndarray:
    """Fixed input code of each byte: its kind, and the low bits that tell letters apart."""
    value = np.arange(256)
    kinds = [(value >= 97) & (value <= 122), (value >= 65) & (value <= 90), (value >= 48) & (value <= 57), value == 32,
             value == 10, value >= 128]
    punctuation = (value > 32) & (value < 127) & ~np.any(kinds[:3], axis=0)
    bits = [((value >> b) & 1) * 2 - 1 for b in range(5)]
    return np.array([*kinds, punctuation, *bits], np.float32).T


CODES = _byte_codes()


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts padded to whole blocks, as byte codes under each filter position, and the blocks of each text."""
    size = BLOCK * STEP
    n_blocks = np.array([max(1, -(-len(text) // size)) for text in texts])
    joined = b"".join(text.ljust(n * size) for text, n in zip(texts, n_blocks)) + b" " * WIDTH
    coded = CODES[np.frombuffer(joined, np.uint8)]
    windows = np.lib.stride_tricks.sliding_window_view(coded.reshape(-1), WIDTH * CODES.shape[1])[::STEP * CODES.shape[1]]
    return windows[:n_blocks.sum() * BLOCK], n_blocks


def _pooled(windows: np.ndarray, n_blocks: np.ndarray, filters: np.ndarray, bias: np.ndarray):
    """Filter outputs, and for each text and filter the highest chunk mean and where it lies."""
    outputs = np.maximum(windows @ filters + bias, 0.0)
    means = outputs.reshape(-1, BLOCK, outputs.shape[1]).mean(axis=1)
    first = offsets(n_blocks)
    following = np.arange(1, len(means) + 1)
    following[first[1:] - 1] -= 1  # the last block of a text is a chunk of its own
    chunks = (means + means[following]) / 2
    top = np.maximum.reduceat(chunks, first[:-1], axis=0)
    return outputs, chunks, following, top


class QualityNetwork:
    """The learned weights. ``score`` gives one probability for each text."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        n_in = WIDTH * CODES.shape[1]
        draw = lambda *shape: (rng.standard_normal(shape) * (2 / shape[0]) ** 0.5).astype(np.float32)
        self.weights = [draw(n_in, FILTERS), np.zeros(FILTERS, np.float32), draw(FILTERS, HIDDEN),
                        np.zeros(HIDDEN, np.float32), draw(HIDDEN, 1), np.zeros(1, np.float32)]

    def _head(self, top):
        _, _, w1, b1, w2, b2 = self.weights
        hidden = np.tanh(top @ w1 + b1)
        return hidden, 1 / (1 + np.exp(-np.clip((hidden @ w2 + b2)[:, 0], -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        out = [np.zeros(0)]
        for a, b in slices(np.array([len(t) for t in texts]), 1 << 18):
            windows, n_blocks = _blocks(texts[a:b])
            _, _, _, top = _pooled(windows, n_blocks, *self.weights[:2])
            out.append(self._head(top)[1])
        return np.concatenate(out).astype(float)

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss over one batch."""
        windows, n_blocks = _blocks(texts)
        filters, bias, w1, _, w2, _ = self.weights
        outputs, chunks, following, top = _pooled(windows, n_blocks, filters, bias)
        hidden, p = self._head(top)
        error = ((p - labels) / len(labels)).astype(np.float32)[:, None]
        d_hidden = (error @ w2.T) * (1 - hidden ** 2)
        d_top = d_hidden @ w1.T
        text_of = np.repeat(np.arange(len(texts)), n_blocks)
        is_top = chunks == top[text_of]
        is_top &= np.cumsum(is_top, axis=0) == (np.cumsum(is_top, axis=0) - is_top)[offsets(n_blocks)[:-1]][text_of] + 1
        d_chunk = np.where(is_top, d_top[text_of], 0) / 2
        d_mean = d_chunk.copy()
        np.add.at(d_mean, following, d_chunk)
        used = np.flatnonzero(np.any(d_mean != 0, axis=1))
        at = (used[:, None] * BLOCK + np.arange(BLOCK)).reshape(-1)
        d_output = np.repeat(d_mean[used] / BLOCK, BLOCK, axis=0) * (outputs[at] > 0)
        return [windows[at].T @ d_output, d_output.sum(axis=0), top.T @ d_hidden, d_hidden.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.004, seed: int = 7) -> QualityNetwork:
    """Fit a network by Adam on whole texts. Without rows of both classes it stays close to the more frequent one."""
    network, rng = QualityNetwork(seed), np.random.default_rng(seed)
    first = [np.zeros_like(w) for w in network.weights]
    second = [np.zeros_like(w) for w in network.weights]
    steps, total = 0, epochs * max(1, -(-len(texts) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            picked = order[start:start + batch]
            steps += 1
            now = rate * (1 - steps / (total + 1))
            for i, g in enumerate(network.gradients([texts[j] for j in picked], labels[picked])):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                network.weights[i] -= now * (first[i] / (1 - 0.9 ** steps)) / (np.sqrt(second[i] / (1 - 0.999 ** steps)) + 1e-8)
    return network


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 3000, max_bytes: int = 12_000_000) -> QualityNetwork:
    """Learn ``labels.quality`` from at most ``max_rows`` labelled documents of ``max_bytes`` in all.

    The bound is filled with equal parts of both labels as far as there are rows, in
    the order of a hash of ``doc_id``, and with whole texts only. No text is longer than a hundredth of ``max_bytes``, so that a few
    can't fill the bound. Rows whose label
    or id is null are left out. A null text counts as empty.
    """
    marked = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality")))
    texts = documents.select("doc_id", "text", F.length("text").alias("n")).where(F.coalesce("n", F.lit(0)) <= max_bytes // 100)
    rows = []
    for label in (0, 1):
        chosen = (marked.where(F.col("quality") == label).join(texts.select("doc_id"), "doc_id", "left_semi")
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2))
        found = chosen.join(texts, "doc_id").select("doc_id", "text").toLocalIterator()
        size, picked = 0, []
        for row in found:
            text = (row["text"] or "").encode()
            if size + len(text) <= max_bytes // 2:
                size += len(text)
                picked.append((row["doc_id"], text, label))
        rows += picked
    rows.sort(key=lambda row: (row[0], row[1]))
    return train([text for _, text, _ in rows], np.array([label for _, _, label in rows], np.float32))


def score(text: Column, network: QualityNetwork) -> Column:
    """Probability that a text is of good quality, from all of its bytes; null counts as empty."""

    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        return pa.array(network.score(utf8(column)), pa.float64())

    return probability(text)
