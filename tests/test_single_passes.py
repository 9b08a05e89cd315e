"""Jobs over whole order lines shuffle, sort and parse them once, so their cost grows no faster than the lines."""

import re

import pytest

from retail_kpi.operators import cleaning, quality, versions
from retail_kpi.plans import current_lines, jobs, load, reports
from retail_kpi.sources import tables
from tests.test_plan_shapes import plan


def steps(df, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}$", plan(df), flags=re.M))


def test_copies_are_dropped_with_one_sort(spark, small_dir):
    fact = cleaning.build_fact(tables.raw_order_lines(spark, small_dir))
    assert (steps(fact, "Exchange"), steps(fact, "Sort")) == (1, 1)


def test_latest_versions_sort_once(spark, small_dir):
    latest = versions.latest_versions(tables.raw_order_lines(spark, small_dir))
    assert (steps(latest, "Exchange"), steps(latest, "Sort")) == (1, 1)


def test_corrections_shuffle_the_lines_once(spark, small_dir):
    assert steps(quality.resend_corrections(tables.order_lines(spark, small_dir)), "Exchange") == 1


def test_customer_clusters_read_the_lines_once(spark, small_dir):
    assert steps(reports.customer_kmeans_rfm(spark, small_dir), "Scan parquet *") == 0


def test_scored_lines_are_not_sorted(spark, small_dir):
    assert steps(reports.loss_line_classifier(spark, small_dir), "Sort") == 0


def test_generated_text_is_parsed_once(spark, small_dir):
    assert "Scan csv" not in plan(jobs.generate_order_lines(spark, small_dir))


def test_served_table_is_laid_out_by_the_shuffle_that_drops_copies(spark, small_dir, monkeypatch):
    monkeypatch.setattr(load, "write_fact", lambda *_: pytest.fail("shuffles the lines once more"))
    assert jobs.serve_kpi_json(spark, small_dir).count()


def test_a_merge_keeps_no_second_copy_of_its_rows(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr("pyspark.sql.DataFrame.checkpoint", lambda *_, **__: pytest.fail("stores the rows twice"))
    lines = tables.raw_order_lines(spark, small_dir)
    for _ in range(2):
        current_lines.merge_into(spark, scratch, lines)
    assert current_lines.read_current(spark, scratch).count() == lines.select("row_id").distinct().count()
