"""Fact-table cleaning and the KPIs on hand-built edge cases."""

import pytest

from retail_kpi.operators import cleaning, kpis
from tests.rows import edge_lines, frame


@pytest.fixture()
def raw(spark):
    return frame(spark, edge_lines())


def test_cleaning_report_counts(raw):
    r = cleaning.cleaning_report(raw).first().asDict()
    assert r == {"rows_in": 13, "rows_out": 8, "rows_dropped": 5, "duplicate_rows": 1, "invalid_rows": 4}


def test_fact_rows_and_derived_columns(raw):
    fact = {(r.row_id, r.extract_ts.isoformat()): r for r in cleaning.build_fact(raw).collect()}
    assert len(fact) == 8
    six = next(r for k, r in fact.items() if k[0] == 6)
    assert six.discount == 0.0 and six.profit == 0.0 and six.fulfillment_days == -2 and six.is_loss is False
    seven = next(r for k, r in fact.items() if k[0] == 7)
    assert seven.profit_margin == 0.0312 and seven.fulfillment_days is None
    three = next(r for k, r in fact.items() if k[0] == 3)
    assert (three.order_month_name, three.order_ym, three.order_quarter) == ("Feb", "2024-02", "Q1")
    assert three.product_name == 'C1, "tall"'


def test_quarantine_reasons(raw):
    got = {r.row_id: r.reason for r in cleaning.quarantine_invalid_lines(raw).collect()}
    assert got == {8: "sales not positive", 9: "quantity below 1", 10: "sales missing", 11: "quantity missing"}


def test_discount_bands_and_margin(raw):
    fact = cleaning.build_fact(raw)
    got = {r.discount_band: (r.line_items, r.revenue) for r in kpis.discount_impact(fact).collect()}
    assert got == {"No discount": (3, 240.0), "Low (<=15%)": (2, 232.0), "Medium (16-30%)": (2, 600.0),
                   "High (>30%)": (1, 50.0)}


def test_summary_and_empty_input(spark, raw):
    s = kpis.kpi_summary(cleaning.build_fact(raw)).first()
    assert (s.total_revenue, s.total_orders, s.unique_customers) == (1122.0, 5, 3)
    empty = kpis.kpi_summary(cleaning.build_fact(raw.limit(0))).first()
    assert tuple(empty) == (None, None, None, 0, None, 0)


def test_order_of_ties_and_top_k(raw):
    fact = cleaning.build_fact(raw)
    rows = kpis.loss_making_items(fact).collect()
    assert [(r.order_id, r.profit) for r in rows] == [("C", -30.0), ("C", -30.0), ("C", -25.0)]


def test_results_do_not_depend_on_partitioning(raw):
    one = kpis.revenue_by_category(cleaning.build_fact(raw.coalesce(1))).collect()
    many = kpis.revenue_by_category(cleaning.build_fact(raw.repartition(7))).collect()
    assert one == many


def test_step_functions_equal_the_combined_derivation(raw):
    valid = cleaning.fill_missing_measures(cleaning.drop_exact_duplicates(cleaning.filter_valid_sales(raw)))
    stepwise = cleaning.add_loss_flag(cleaning.add_profit_margin(cleaning.add_fulfillment_days(
        cleaning.add_date_parts(valid))))
    assert sorted(stepwise.collect()) == sorted(cleaning.build_fact(raw).collect())
