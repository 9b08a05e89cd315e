"""Month-end figures and product pairs on small tables whose results are worked out by hand."""

import datetime as dt
from itertools import combinations

from retail_kpi.operators import baskets, cleaning, restatement
from tests.rows import D, TS, frame, line


def test_late_corrected_and_invalidated_lines(spark):
    rows = [
        line(1, order_date=D(2024, 1, 5), sales=100.0, profit=10.0, extract_ts=TS(2024, 1, 6)),
        line(1, order_date=D(2024, 1, 5), sales=100.0, profit=10.0, extract_ts=TS(2024, 1, 6)),     # a copy
        line(1, order_date=D(2024, 1, 5), sales=90.0, profit=float("nan"), extract_ts=TS(2024, 3, 1)),  # corrected two months later
        line(2, order_date=D(2024, 1, 9), sales=50.0, profit=5.0, extract_ts=TS(2024, 1, 10)),
        line(2, order_date=D(2024, 1, 9), sales=60.0, profit=None, extract_ts=TS(2024, 1, 31, 23, 59, 59)),  # corrected before the month end
        line(2, order_date=D(2024, 1, 9), quantity=0, extract_ts=TS(2024, 5, 1)),                   # invalidated in May
        line(3, order_date=D(2024, 1, 20), sales=30.0, profit=1.0, extract_ts=TS(2024, 2, 20)),     # late
        line(4, order_date=D(2024, 3, 2), sales=7.0, profit=1.0, extract_ts=TS(2024, 3, 2)),
        line(4, order_date=D(2024, 3, 2), sales=-7.0, extract_ts=TS(2024, 5, 2)),                   # March has no line left in May
        line(5, order_date=None, extract_ts=TS(2024, 7, 1)),                                         # only makes July a month end
    ]
    found = restatement.month_close_restatement(frame(spark, rows)).orderBy("order_ym", "as_of_ym").collect()
    assert [tuple(r) for r in found] == [
        ("2024-01", "2024-01", 2, 160.0, 10.0, 133.33),
        ("2024-01", "2024-02", 3, 190.0, 11.0, 158.33),
        ("2024-01", "2024-03", 3, 180.0, 1.0, 150.0),
        ("2024-01", "2024-05", 2, 120.0, 1.0, 100.0),
        ("2024-01", "2024-07", 2, 120.0, 1.0, 100.0),
        ("2024-03", "2024-03", 1, 7.0, 1.0, None),
    ]


def test_changes_do_not_grow_with_month_ends(spark):
    rows = [line(i, order_date=D(2024, 1, 5), extract_ts=TS(2024, 1, 6) + dt.timedelta(days=400 * (i % 2))) for i in range(40)]
    assert restatement.monthly_changes(frame(spark, rows)).count() == 2


def test_pairs_of_one_large_order(spark):
    """With blocks of 4 products, an order of 30 is paired up in several parts and loses no pair."""
    rows = [line(i, "big", product=f"P{i:02}") for i in range(30)]
    rows += [line(90, "small", product="P01"), line(91, "small", product="P02"), line(92, "small", product="P02"),
             line(93, "single", product="P01"), line(94, "unnamed", product=None)]
    fact = cleaning.build_fact(frame(spark, rows))
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in baskets.products_bought_together(fact, block_products=4).collect()}
    assert found.keys() == set(combinations([f"P{i:02}" for i in range(30)], 2))
    assert found["P01", "P02"] == (2, 3, 2, 2 * 4 / (3 * 2)) and found["P03", "P04"] == (1, 1, 1, 4.0)
