"""Aligned tokens and their corpus-wide counts equal those of a plain computation over all pairs."""

import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from retail_kpi.llm import alignment
from retail_kpi.llm.tokens import _bytes_of_characters, tokenizer_file


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd characters, special tokens and long runs."""
    rng = random.Random(8)
    parts = ["the", "and", "unaligned", "Straße", "naïve", "漢字", "😀", "<|endoftext|>", "<s>", "▁", "\n", "  ", "\t", "'s", "12345", "...", "x1", "\x00", " "]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 40))) for _ in range(120)]
    return [None, "", " ", "a", "the and", "the and", *texts, "z" * 5000, "word " * 3000, " " * 200_000 + "x", "\n" * 60_000]


def brute_force(texts):
    first = Tokenizer.from_file(tokenizer_file(name="byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(name="piece_bpe_32k.model"))
    characters = _bytes_of_characters()
    results, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(characters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([i - 3]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            results.append(([], [], []))
            continue
        ends = []
        for side in (bytes_a, bytes_b):
            total = 0
            ends.append([total := total + len(token) for token in side])
        shared = set(ends[0]) & set(ends[1])
        groups = defaultdict(lambda: ([], []))
        for side, (ids, side_ends) in enumerate(((a, ends[0]), (b, ends[1]))):
            group = 0
            for token, end in zip(ids, side_ends):
                groups[group][side].append(token)
                group += end in shared
        results.append((a, b, list(groups.values())))
    links = [Counter((x, y) for some_a, some_b in groups for x in some_a for y in some_b) for _, _, groups in results]
    for found in links:
        counts.update(found.keys())
    highest = defaultdict(int)
    for (x, _), count in counts.items():
        highest[x] = max(highest[x], count)
    out = {}
    for i, (a, b, groups) in enumerate(results):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out[i] = (len(a), len(b), len(groups), links[i].total(), sum(n for p, n in links[i].items() if counts[p] == highest[p[0]]),
                  sum(n * counts[p] for p, n in links[i].items()), text)
    return out


@pytest.mark.parametrize("block_bytes", [alignment.BLOCK_BYTES, 300])
def test_alignment_and_counts(spark, texts, block_bytes):
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], "doc_id long, text string, groups string, block string")
    found = alignment.with_link_counts(alignment.align(docs.repartition(3), block_bytes=block_bytes)).collect()
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    expected = brute_force(texts)
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row[c] for c in columns) == expected[row["doc_id"]], repr(texts[row["doc_id"]])[:200]


def test_forgotten_windows_are_learned_again(texts, monkeypatch):
    with open(tokenizer_file(name="byte_bpe_50k.json"), encoding="utf-8") as one, open(tokenizer_file(name="piece_bpe_32k.model"), "rb") as other:
        aligner = alignment.Aligner(one.read(), other.read())
    expected = aligner.align(texts, 0, 300)
    monkeypatch.setattr(alignment, "WINDOWS_KEPT", 10)
    assert aligner.align(texts, 0, 300) == expected and len(aligner.known) <= 10 + len(texts)


def test_ids_of_text_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([("a-1", "the and"), ("a-1", "the and"), (None, "the"), ("b", None)], "doc_id string, text string")
    found = alignment.with_link_counts(alignment.align(docs)).select("doc_id", "n_links", "count_sum").collect()
    assert sorted(map(tuple, found), key=str) == [("a-1", 2, 5), ("a-1", 2, 5), ("b", 0, 0), (None, 1, 3)]
    assert alignment.with_link_counts(alignment.align(docs.limit(0))).collect() == []
