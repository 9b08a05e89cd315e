"""Physical plans have the shape the reports are written for, and breakdowns add up."""

import contextlib
import io
import re

import pytest

from retail_kpi.operators import kpis
from retail_kpi.plans import reports


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("report", [reports.top_customers, reports.loss_making_items])
def test_top_k_without_a_full_sort(spark, small_dir, report):
    assert "TakeOrderedAndProject" in plan(report(spark, small_dir))


@pytest.mark.parametrize("report", [reports.kpi_summary, reports.monthly_trend, reports.revenue_by_region,
                                    reports.revenue_by_category, reports.top_customers, reports.segment_mix,
                                    reports.discount_impact, reports.fulfillment_by_ship_mode,
                                    reports.loss_making_items, reports.cohort_retention])
def test_no_python_and_one_pruned_filtered_scan(spark, small_dir, report):
    text = plan(report(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "GreaterThan(sales,0.0)" in text and "GreaterThanOrEqual(quantity,1)" in text
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    if report is not reports.loss_making_items:  # it returns whole lines
        assert "product_name" not in read_schema and "SortAggregate" not in text


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    text = plan(reports.top_customers_per_region(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_column_profile_holds_one_column_at_a_time(spark, small_dir):
    text = plan(reports.data_quality_profile(spark, small_dir))
    schemas = re.findall(r"^ReadSchema: struct<(.*)>", text, flags=re.M)
    assert "Generate" not in text and len(schemas) == 17 and not any("," in columns for columns in schemas)


def test_breakdowns_add_up_to_the_total(spark, small_dir):
    fact = reports.fact_from_tables(spark, small_dir)
    total = kpis.bi_measures(fact).first()
    for key in ("region", "category", "segment", "order_ym", "ship_mode"):
        parts = kpis.bi_measures(fact, by=[key]).collect()
        assert sum(r.total_revenue for r in parts) == pytest.approx(total.total_revenue, abs=1e-6)
        assert sum(r.total_profit for r in parts) == pytest.approx(total.total_profit, abs=1e-6)
    shares = [r.pct_of_revenue for r in kpis.segment_mix(fact).collect()]
    assert abs(sum(shares) - 100.0) <= 0.05 * len(shares)


def test_bi_measures_slice(spark, small_dir):
    from pyspark.sql import functions as F
    fact = reports.fact_from_tables(spark, small_dir)
    got = {r.region: r for r in kpis.bi_measures(fact, by=["region"], where="order_year = 2024").collect()}
    rows = fact.filter(F.col("order_year") == 2024).select("region", "sales", "profit").collect()
    for region, r in got.items():
        mine = [x for x in rows if x.region == region]
        assert r.total_revenue == pytest.approx(sum(x.sales for x in mine), abs=1e-6)
        assert r.profit_margin == pytest.approx(sum(x.profit for x in mine) / sum(x.sales for x in mine), rel=1e-9)
    assert set(got) == {x.region for x in rows}
