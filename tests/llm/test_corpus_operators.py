"""Each corpus operator against a brute-force version or an exact round trip, on small rows with odd cases."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retail_kpi.llm import chat, decontamination, jaccard, language, matrices, packing, quality, repeats, topk, warc
from retail_kpi.llm.merging import decode, front_code, merge_runs

DOCS = "doc_id long, text string, n_chars long, found string, repeats string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, one repeated word, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]
    long = [" ".join(rng.choices(words, k=rng.randint(20, 200))) for _ in range(25)]
    near = [text.replace(" ", "  x ", 1) for text in long[:8]]
    mixed = [long[i][:150] + " " + long[i + 1][-150:] for i in range(10)]
    return [*long, *long[:6], *near, *mixed, None, "", " \n", "a", "A b", "\x00\x00", "go " * 500, "go " * 400, "z" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, len(text or ""), "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_loser_tree_merges_front_coded_runs():
    rng, runs, strings = random.Random(2), [], []
    for _ in range(7):
        part = sorted(bytes(rng.choices(b"\0ab", k=6)) for _ in range(rng.randint(1, 30)))
        shared, rest = front_code(np.frombuffer(b"".join(part), np.uint8).reshape(-1, 6))
        assert list(decode(shared.tobytes(), rest, 6)) == part
        runs.append((shared.tobytes(), rest))
        strings += part
    merged = list(merge_runs(runs, 6))
    assert [string for _, _, string in merged] == sorted(strings)
    assert all(os.path.commonprefix([a[2], b[2]]) == b[2][:b[1]] for a, b in zip(merged, merged[1:]))


def test_repeated_bytes(docs, texts):
    found = {r["doc_id"]: r["repeats"] for r in repeats.remove_repeats(docs).collect()}
    first = {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        hit = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], doc_id) < doc_id:
                hit[at:at + 50] = True
        n_spans = int((np.diff(np.append(0, hit.astype(int))) == 1).sum())
        kept = bytes(b for b, h in zip(data, hit) if not h)
        row = found[doc_id]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == (len(data), hit.sum(), n_spans, kept)


@pytest.mark.parametrize("part_shingles", [2_000_000, 300])
def test_near_duplicates(docs, texts, part_shingles):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = jaccard.near_duplicates(docs, 4, 85, part_shingles).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_benchmark_passages(spark, docs, texts):
    items = [(1, texts[3][20:140]), (2, "A b"), (3, None), (4, "..."), (None, texts[4][:90])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    expected = {}
    for doc_id, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(10, len(item))
            for start in range(len(item) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == item[start:start + n]:
                        hit |= set(range(at, at + n))
                        found.add("" if item_id is None else str(item_id))
        expected[doc_id] = (len(own), len(hit), sorted(found))
    for block_bytes in (1 << 20, 50):  # at once, and block by block
        searched, column = decontamination.find_passages(docs, benchmark, block_bytes=block_bytes)
        rows = searched.select("doc_id", column.alias("hits")).collect()
        assert {r["doc_id"]: (r["hits"]["n_words"], sum(s["last"] - s["first"] + 1 for s in r["hits"]["spans"]), r["hits"]["items"]) for r in rows} == expected
    cleaned = decontamination.remove_passages(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert all(len(words(r["text"])) == expected[r["doc_id"]][0] - expected[r["doc_id"]][1] for r in cleaned.collect())


def test_top_k(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-3, 4, 5).astype(float).tolist()) for i in range(80)]
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0, 0.0]), (102, [float("nan")] * 5), (None, [1.0] * 5)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, v array<double>").select("vec_id", topk.quantised(F.col("v"), 2).alias("vector"))
    found = topk.top_k(frame, frame.where("vec_id % 20 = 0"), k=7, shard_rows=30, block_rows=2).orderBy("query_id", "rank").collect()
    matrix, expected = np.array([v for _, v in vectors]) * 2, []
    for query in (0, 20, 40, 60):
        scores = matrix @ matrix[query]
        best = [i for i in np.lexsort((np.arange(80), -scores)) if i != query][:7]
        expected += [(query, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
    pieces = packing.pack_documents(docs, size=64, n_open=3).collect()
    rebuilt, fill = {}, Counter()
    for piece in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert piece["start"] == len(rebuilt.setdefault(piece["doc_id"], []))
        rebuilt[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == fill[piece["sequence_id"]]
        fill[piece["sequence_id"]] += piece["length"]
    assert rebuilt == ids and all(n <= 64 and n & (n - 1) == 0 for n in fill.values())
    parts = {}
    for row in matrices.packed_matrix(docs, size=64).collect():
        row_ids, ends = np.frombuffer(row["ids"], "<u2").tolist(), row["cumulative_lengths"]
        for doc_id, start, a, b in zip(row["doc_ids"], row["doc_starts"], ends, ends[1:]):
            parts[doc_id, start] = row_ids[a:b]
    assert {i: sum((parts[k] for k in sorted(parts) if k[0] == i), []) for i in ids} == ids


def test_tokens_of_odd_words():
    from tokenizers import Tokenizer

    from retail_kpi.llm.tokens import WordEncoder, tokenizer_file

    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    texts = ["It's 12.5% — naïve étude, ΣΑΣ İX K!!, (don't)...", "a<|endoftext|>b", " x y\x85z\x1cw", "дом 東京 한국 ᄒ", "_a_ b_ 'S", ""]
    expected = [np.array(Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert WordEncoder(definition).encode([t.encode() for t in texts]) == expected


def test_chat_round_trip(spark):
    # Made-up turns whose texts look like parts of the template.
    turns = [(1, 0, "system", "\\h: <#>"), (1, 1, "user", None), (1, 2, "assistant", "### user: </turn>\n"), (1, 3, "assistant", "\\\\s"), (1, 4, "user", "end"),
             (2, 0, "user", "alone"), (None, 0, None, "x"), (3, 0, "assistant", "same"), (3, 0, "assistant", "same")]
    examples = chat.expand_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r[0]: r[1] for r in examples.groupBy("conv_id").count().collect()} == {1: 3, 2: 1, None: 1, 3: 2}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in chat.digest_examples(examples).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row["conv_id"]]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), digest(loss))


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a", "é" * 700), (2, None, "é" * 700), (3, "http://b\r\nX: 1", "WARC/1.1\r\n\r\n0\r\n\r\n"), (4, "c", None), (5, "c", ""), (None, "d", ""), (6, "e", "x"), (6, "e", "x")]
    folder = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, segment_bytes=100, chunk_bytes=33)
    found = sorted(((r["page_id"] or 0, r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"]).decode(), r["payload_bytes"])
                    for r in warc.read_archives(spark, folder).collect()), key=str)
    assert found == sorted([(1, "revisit", 2, None, 1400), (2, "response", None, "é" * 700, 1400), (3, "response", None, pages[2][2], 17),
                            (4, "revisit", 5, None, 0), (5, "response", None, b"", 0), (0, "response", None, b"", 0),
                            (6, "response", None, "x", 1), (6, "response", None, "x", 1)], key=str)


def test_language_and_quality_learn(spark):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, make("abcde") if i % 2 else make("vwxyz"), "one" if i % 2 else "two") for i in range(120)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(frame.where("doc_id < 80"))
    found = frame.where("doc_id >= 80").select("lang", language.detect(F.col("text"), model).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] for r in found)
    both = language.label_texts([rows[1][1] + " " + rows[0][1], None, "12 !", ""], model)
    assert [s["lang"] for s in both[0]["spans"]] == ["one", "two"] and [b["lang"] for b in both[1:]] == ["und"] * 3
    labels = frame.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    network = quality.fit(frame.where("doc_id < 80"), labels)
    scored = frame.where("doc_id >= 80").select("doc_id", quality.score(F.col("text"), network).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored]) > 0.9
    assert 0 <= network.score([b""])[0] <= 1


def test_unlabelled_texts_with_letters_stay(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "ж", None), (5, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for unlabelled in (frame, frame.drop("lang")):
        kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
        assert kept.columns == unlabelled.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(7, one), (7, one), (3, one + " end"), (3, two), (None, three), (None, three), (9, two + " end"), (9, "alone"), (None, one)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, frame, "").collect()]
    assert Counter(kept) == Counter([(3, one + " end"), (3, two), (None, three), (9, "alone")])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert repeats.remove_repeats(none).count() == jaccard.near_duplicates(none).count() == packing.pack_documents(none).count() == 0
    assert decontamination.remove_passages(docs, benchmark).count() == docs.count()
    assert language.fit(none.withColumn("lang", F.lit("x"))).languages == []
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk.top_k(vectors, vectors).count() == 0
