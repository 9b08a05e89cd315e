"""Strassen's products are exact, and mined negatives equal those of a brute-force search."""

import numpy as np
import pytest

from retail_kpi.llm import negatives

COLUMNS = "vec_id long, label int, vector array<long>, block string"


def brute_force(rows, is_anchor, n_positives=5, n_negatives=3):
    found = []
    rows = [(i, label, np.array(v, object)) for i, label, v in rows if None not in (i, label, v)]
    for anchor, label, vector in (r for r in rows if is_anchor(r[0])):
        scored = sorted((-int(vector @ v), i, other) for i, other, v in rows if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:n_positives]:
            fits = [(s, i) for s, i, other in scored if other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            found += [(anchor, positive_id, rank, i, -positive, -s) for rank, (s, i) in enumerate(fits[:n_negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("shape", [(1, 1, 1), (65, 67, 70), (130, 64, 33), (0, 40, 40), (40, 0, 40)])
@pytest.mark.parametrize("size", [9, 2 ** 28])
def test_products_are_exact(shape, size):
    rng = np.random.default_rng(sum(shape))
    a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
    expected = a.astype(object) @ b.astype(object) if shape[1] else np.zeros((shape[0], shape[2]), object)
    assert (negatives.multiply(a, b) == expected).all()


def test_heaps_merge_in_any_order():
    one, other = [(-9, 1), (-5, 7)], [(-9, 0), (-5, 2), (-1, 3)]
    assert negatives.merge_heaps(one, other, 3) == negatives.merge_heaps(other, one, 3) == [(-9, 0), (-9, 1), (-5, 2)]


def test_mined_negatives(spark):
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.choice([0, 0, 1, 2, 7])), rng.integers(-2, 5, 6).tolist()) for i in range(300)]
    rows += [(300, 5, [9] * 6), (305, 0, [0] * 6), (310, 0, [-3] * 6), (None, 1, [1] * 6), (320, None, [1] * 6), (325, 1, None)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], COLUMNS)
    found = negatives.mine(frame, frame.where("vec_id % 5 = 0"), part_values=300, tile=(7, 20)).collect()  # several shards, blocks and tiles
    assert sorted(map(tuple, found)) == brute_force(rows, lambda i: i % 5 == 0)


def test_repeated_rows_short_vectors_and_no_rows(spark):
    rows = [(0, 1, [10, 10], ""), (0, 1, [10, 10], ""), (1, 1, [10], ""), (2, 2, [6], ""), (2, 2, [6], ""), (3, 2, [], "")]
    frame = spark.createDataFrame(rows, COLUMNS)
    found = negatives.mine(frame, frame.where("vec_id = 0")).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 100, 60), (0, 1, 2, 2, 100, 60)]
    assert negatives.mine(frame.limit(0), frame.limit(0)).collect() == []
