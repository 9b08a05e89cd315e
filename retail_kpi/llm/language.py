"""Language identification for documents that may mix languages.

Each word is scored by the letter trigrams of every learned language. The
script of the word narrows the candidates first. A Viterbi pass over the
words of a document then labels spans: changing the language costs a fixed
penalty, so single odd words do not start a new span.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_kpi.llm.texts import by_slices, offsets, slices

UNDETERMINED = "und"
SLOTS = 1 << 16

# First and last code point of the scripts that tell languages apart.
SCRIPTS = [
    ("latin", 0x0041, 0x024F), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F), ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF),
    ("tamil", 0x0B80, 0x0BFF), ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF), ("latin", 0x1E00, 0x1EFF),
    ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF),
]
SCRIPT_NAMES = ["other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]


@dataclass(frozen=True)
class LanguageModel:
    """Learned scores: ``scores[slot, language]`` is a log probability, ``allowed[script, language]`` a mask."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


@lru_cache(maxsize=1)
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: is it a letter, and the index of its script."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    script = np.zeros(0x110000, np.int8)
    for name, first, last in SCRIPTS:
        script[first:last + 1] = SCRIPT_NAMES.index(name)
    return letter, script


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram slot of each letter, first letter and script of each word, and number of words by text."""
    letter, script = _alphabet()
    lowered = [text.lower() for text in texts]
    joined = " " + " ".join(lowered) + " "
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letter[points]
    coded = np.where(is_letter, points, 32)
    at = np.flatnonzero(is_letter)
    slot = (coded[at - 1] * np.uint32(0x9E3779B1) + coded[at] * np.uint32(0x85EBCA6B)
            + coded[at + 1] * np.uint32(0xC2B2AE35))
    slot = ((slot ^ (slot >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    first = np.flatnonzero(~is_letter[at - 1])
    ends = offsets([len(text) + 1 for text in lowered]) + 1
    n_words = np.diff(np.searchsorted(at[first], ends))
    return slot, first, script[points[at[first]]], n_words


def fit(rows: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 2000, order: str = "doc_id") -> LanguageModel:
    """Learn trigram scores from about ``per_language`` rows of each language.

    The sample takes the rows whose hashed ``order`` value is lowest, so it does
    not depend on the partitioning. Rows without text or language are left out.
    Only counts reach the driver: 65,536 slots for each language at most.
    """
    rows = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.col(order)).alias("h")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, per_language / n))])
    sample = rows.where((F.col("h") / F.lit(2.0 ** 64) + 0.5) <= share[F.col("lang")])

    def count(batches):
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            texts = batch.column("text").to_pylist()
            for name in np.unique(names):
                slot, first, scripts, _ = _words([t for t, n in zip(texts, names) if n == name])
                n = np.bincount(slot, minlength=SLOTS)
                n = np.concatenate([n, np.bincount(scripts, minlength=len(SCRIPT_NAMES))])
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([name] * len(used), pa.string()), "slot": pa.array(used, pa.int64()), "n": pa.array(n[used], pa.int64())})

    counted = (sample.select("text", "lang").mapInArrow(count, "lang string, slot long, n long")
               .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros((SLOTS + len(SCRIPT_NAMES), len(languages)))
    table[counted["slot"], np.searchsorted(languages, counted["lang"])] = counted["n"]
    grams, scripts = table[:SLOTS] + 0.1, table[SLOTS:]
    allowed = scripts >= 0.001 * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), allowed & (scripts > 0))


def _viterbi(scores: np.ndarray, n_words: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word; the texts step forward together, longest first."""
    first = offsets(n_words)[:-1]
    order = np.argsort(-n_words, kind="stable")
    order = order[n_words[order] > 0]
    number = np.min_scalar_type(scores.shape[1])  # one byte, or more for over 255 languages
    labels = np.zeros(len(scores), number)
    if not len(order):
        return labels
    counts, rows = n_words[order], first[order]
    active = np.searchsorted(-counts, -np.arange(counts[0]), side="left")  # texts with more than t words
    came = np.empty(scores.shape, number)
    own = np.arange(scores.shape[1], dtype=number)
    value = scores[rows].copy()
    for t in range(1, counts[0]):
        k = active[t]
        at, now = rows[:k] + t, value[:k]
        best = now.argmax(axis=1)
        switched = now[np.arange(k), best] - penalty
        stay = now >= switched[:, None]
        came[at] = np.where(stay, own, best[:, None])
        value[:k] = np.where(stay, now, switched[:, None]) + scores[at]
    current = value.argmax(axis=1)
    for t in range(counts[0] - 1, -1, -1):
        k = active[t]
        at = rows[:k] + t
        labels[at] = current[:k]
        if t:
            current[:k] = came[at, current[:k]]
    return labels


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float = 12.0) -> list[dict]:
    """For each text: its main language, that language's share of the letters, and the labelled spans of words."""
    texts = [text or "" for text in texts]
    n_lang = len(model.languages)
    if not n_lang:
        return [{"lang": UNDETERMINED, "score": 0.0, "spans": []} for _ in texts]
    scores, letters, n_words = [], [], []
    for a, b in slices(np.array([len(t) for t in texts]), 1 << 20):
        slot, first, script, n = _words(texts[a:b])
        n_words.append(n)
        if len(first):
            word = np.add.reduceat(model.scores[slot], first, axis=0)
            mask = model.allowed[script]
            word[~mask & mask.any(axis=1)[:, None]] -= 1000.0
            scores.append(word)
            letters.append(np.diff(np.append(first, len(slot))))
    n_words = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
    if not scores:
        return [{"lang": UNDETERMINED, "score": 0.0, "spans": []} for _ in texts]
    scores, letters = np.concatenate(scores), np.concatenate(letters)
    labels = _viterbi(scores, n_words, penalty)
    bounds = offsets(n_words)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    weight = np.bincount(text_of * n_lang + labels, weights=letters, minlength=len(texts) * n_lang).reshape(-1, n_lang)
    main, total = weight.argmax(axis=1), weight.sum(axis=1)
    changes = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])))
    ends = np.append(changes[1:], len(labels))
    span_of = offsets(np.bincount(text_of[changes], minlength=len(texts)))
    out = []
    for i in range(len(texts)):
        if not total[i]:
            out.append({"lang": UNDETERMINED, "score": 0.0, "spans": []})
            continue
        spans = [{"first_word": int(changes[s] - bounds[i]), "n_words": int(ends[s] - changes[s]), "lang": model.languages[labels[changes[s]]]}
                 for s in range(span_of[i], span_of[i + 1])]
        out.append({"lang": model.languages[main[i]], "score": float(weight[i, main[i]] / total[i]), "spans": spans})
    return out


def detect(text: Column, model: LanguageModel, penalty: float = 12.0) -> Column:
    """Language of each text as a struct of ``lang``, ``score`` and ``spans``.

    ``score`` is the share of the text's letters in spans of that language. A text
    that is null or has no letter is ``und`` with score 0 and no spans.
    """
    kind = "struct<lang: string, score: double, spans: array<struct<first_word: int, n_words: int, lang: string>>>"

    @F.arrow_udf(kind)
    def label(column: pa.Array) -> pa.Array:
        spans = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())]))
        return pa.array(by_slices(lambda texts: label_texts(texts, model, penalty), column.to_pylist(), 1 << 22),
                        pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", spans)]))

    return label(text)
