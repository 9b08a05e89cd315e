"""Regions of near duplicates that are held together by common passages and must be split several times."""

import random

import numpy as np

from retail_kpi.llm import jaccard


def test_linking_sets_have_a_rare_shingle_in_common():
    rng = np.random.default_rng(3)
    for _ in range(50):
        base = rng.choice(np.arange(1, 10 ** 6, dtype=np.uint64), 60, replace=False)
        sets = [np.unique(np.append(rng.choice(base, 55, replace=False), rng.integers(10 ** 7, 10 ** 8, 3, np.uint64))) for _ in range(6)]
        n, shingles = np.array([len(s) for s in sets]), np.concatenate(sets)
        _, place, counts = np.unique(jaccard._short(shingles), return_inverse=True, return_counts=True)
        rare = np.split(shingles[jaccard.rare_shingles(shingles, n, counts[place], 80)],
                        np.cumsum([jaccard.rare_shingles(shingles, n, counts[place], 80)[a:a + k].sum() for a, k in zip(np.cumsum(n) - n, n)])[:-1])
        for i in range(6):
            for j in range(i):
                if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j])):
                    assert len(np.intersect1d(rare[i], rare[j]))


def test_large_regions_are_split_until_they_fit(spark, monkeypatch):
    """Made-up texts: passages common to all or to a tenth of them, with parts of their own and near copies."""
    rng = random.Random(8)
    draw = lambda n: [f"w{rng.randint(0, 10 ** 6)}" for _ in range(n)]
    common, themes, texts = draw(60), [draw(40) for _ in range(10)], []
    for i in range(80):
        text = common + themes[i % 10] + draw(45)
        for copy in range(rng.randint(1, 4)):
            texts.append(" ".join(text[:100 + copy] + draw(copy) + text[100 + copy:]))
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)})
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    levels, finer = [], jaccard._finer_regions
    monkeypatch.setattr(jaccard, "_finer_regions", lambda regions, percent: levels.append(regions.count()) or finer(regions, percent))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = jaccard.near_duplicates(docs, part_shingles=500).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))
    assert len(levels) > 1 and levels[-1] < levels[0]
