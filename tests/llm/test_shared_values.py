"""Values that documents have in common, found in many buckets."""

import numpy as np

from retail_kpi.llm import shared


def test_buckets_get_only_the_documents_that_hold_their_values():
    doc_ids = np.arange(100, 10_100)
    ids, owners = shared._holders(doc_ids, np.array([7, shared.SETTLED, 4000, 7], np.uint32))
    assert ids.tolist() == [107, 4100] and owners.tolist() == [0, shared.SETTLED, 1, 0]


def test_many_buckets_find_all_shared_values(spark, monkeypatch):
    monkeypatch.setattr(shared, "PER_BUCKET", 40)
    rng = np.random.default_rng(5)
    sets = {i: set(rng.integers(0, 2 ** 32, 20).tolist()) | set((rng.integers(0, 60, 4) * 70_000_001).tolist()) for i in range(90)}
    frame = spark.createDataFrame([(i, np.array(sorted(s), np.uint32).tobytes()) for i, s in sets.items()], "doc_id long, values binary").repartition(5)
    found = {r.doc_id: set(np.frombuffer(r.shared, np.uint32).tolist()) for r in shared.shared_values(frame).collect()}
    expected = {i: {v for v in s if any(v in other for j, other in sets.items() if j != i)} for i, s in sets.items()}
    assert found == {i: s for i, s in expected.items() if s}


def test_lowest_hashes_fill_all_buckets_evenly():
    lowest = np.random.default_rng(6).integers(0, 2 ** 32, (40_000, 31), np.uint32).min(axis=1)
    sizes = np.bincount(shared.even_buckets(lowest, 40), minlength=40)
    assert len(sizes) == 40 and sizes.min() > 800 and sizes.max() < 1200


def test_details_tell_values_apart_that_are_equal_by_chance(spark):
    rows = [(i, np.array([7, 9], np.uint32).tobytes(), np.array([i, 5], np.uint16).tobytes()) for i in range(6)]
    frame = spark.createDataFrame(rows, "doc_id long, values binary, details binary").repartition(3)
    found = {r.doc_id: np.frombuffer(r.shared, np.uint32).tolist() for r in shared.shared_values(frame).collect()}
    assert found == {i: [9] for i in range(6)}
