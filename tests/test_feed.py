"""Text feed parsing, quarantine and the CSV round trip."""

import json

import pytest

from retail_kpi.plans import jobs
from retail_kpi.schema import LINE_COLUMNS
from retail_kpi.sources import feed
from retail_kpi.sources.writers import write_sales_csv
from tests.rows import edge_lines, frame

BASE = {"row_id": "1", "order_id": "A", "order_date": "2024-01-31", "ship_date": "2024-02-02",
        "ship_mode": "Ground", "customer_name": "Zoë Ray", "segment": "Consumer", "region": "East",
        "city": "Brightwater", "category": "Electronics", "sub_category": "Cables", "product_name": "P1",
        "quantity": "2", "discount": "0.0", "sales": "100.00", "profit": "25.00", "source_file": "f1.csv"}


def text_rows(spark, changes):
    rows = [{**BASE, "row_id": str(i + 1), **c} for i, c in enumerate(changes)]
    cols = ["source_file"] + list(reversed(LINE_COLUMNS))
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ",".join(f"{c} string" for c in cols))


def test_parse_and_quarantine(spark):
    text = text_rows(spark, [
        {}, {"quantity": "3.0"}, {"sales": " 12.50 "}, {"customer_name": "NA", "discount": ""},
        {"quantity": "2.5"}, {"sales": "1,245.10"}, {"order_date": "31/01/2024"}, {"order_date": "2025-02-30"},
        {"sales": "NaN"},
    ])
    good = {r.row_id: r for r in feed.load_sales_feed(text).collect()}
    assert sorted(good) == [1, 2, 3, 4, 9]
    assert good[2].quantity == 3 and good[3].sales == 12.5
    assert good[4].customer_name is None and good[4].discount is None and good[9].sales is None
    assert feed.load_sales_feed(text).columns == LINE_COLUMNS + ["source_file"]
    bad = {int(r.row_id): r.failed_column for r in feed.quarantine(text).collect()}
    assert bad == {5: "quantity", 6: "sales", 7: "order_date", 8: "order_date"}


def test_missing_column_fails(spark):
    with pytest.raises(ValueError):
        feed.parse_feed(text_rows(spark, [{}]).drop("sales"))


def test_csv_round_trip(spark, scratch):
    lines = frame(spark, [r for r in edge_lines() if r[14] == r[14]]).drop("extract_ts")
    write_sales_csv(lines, scratch + "/csv")
    back = feed.read_sales_csv(spark, scratch + "/csv", strict=True)
    assert sorted(back.collect()) == sorted(lines.collect())


def test_strict_csv_read_fails_on_bad_values(spark, scratch):
    text_rows(spark, [{}, {"quantity": "2.5"}]).write.option("header", True).csv(scratch + "/bad")
    assert feed.read_sales_csv(spark, scratch + "/bad").count() == 1
    with pytest.raises(ValueError):
        feed.read_sales_csv(spark, scratch + "/bad", strict=True)


def test_jobs_store_the_quarantine_and_the_snapshot_document(spark, scratch, small_dir, monkeypatch):
    monkeypatch.setattr(jobs, "work_folder", lambda spark, name: f"{scratch}/{name}")
    text_rows(spark, [{}, {"quantity": "2.5"}]).write.parquet(scratch + "/line_feed.parquet")
    assert [r.row_id for r in jobs.load_sales_feed(spark, scratch).collect()] == [1]
    bad = spark.read.parquet(scratch + "/sales_feed/quarantine").collect()
    assert [(r.row_id, r.failed_column) for r in bad] == [("2", "quantity")]
    assert jobs.dashboard_snapshot(spark, small_dir).count() == 1
    documents = spark.read.text(scratch + "/snapshot/document").collect()
    assert len(documents) == 1 and json.loads(documents[0][0])


def test_line_breaks_inside_fields(spark, scratch):
    """Made-up file whose product name holds a line break: readable when asked for."""
    with open(f"{scratch}/lines.csv", "w") as file:
        file.write(",".join(feed.LINE_COLUMNS) + "\n" + "1,A" + "," * 10 + '"two\nlines"' + ",1,0,5,1\n")
    found = feed.read_sales_csv(spark, f"{scratch}/lines.csv", strict=True, multi_line=True).collect()
    assert [(r.product_name, r.sales) for r in found] == [("two\nlines", 5.0)]
