"""Every report runs on an empty feed: no rows, or the one-row summary of nothing."""

import pytest

from retail_kpi.operators import (approx, breakdowns, cleaning, customers, kpis, orders, products, quality,
                                  snapshot)
from tests.rows import frame

ON_FACT = [kpis.monthly_trend, kpis.revenue_by_region, kpis.top_customers, kpis.segment_mix, kpis.discount_impact,
           kpis.region_vs_leader, kpis.top_sub_categories, breakdowns.yoy_monthly_growth,
           breakdowns.sub_category_margin_rank, breakdowns.kpi_rollup_year_quarter_month,
           breakdowns.category_region_cube, customers.customer_pareto, customers.rfm_quintiles,
           customers.cohort_retention, customers.customer_name_variants, customers.new_vs_returning_by_month,
           orders.lines_per_order_histogram, products.top_products_per_sub_category,
           approx.approx_fulfillment_quantiles, approx.approx_top_customers, approx.sampled_revenue_by_region]


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


@pytest.mark.parametrize("report", ON_FACT, ids=[r.__name__ for r in ON_FACT])
def test_empty_fact_gives_no_rows(empty, report):
    assert report(cleaning.build_fact(empty)).count() == 0


def test_one_row_summaries_of_nothing(empty):
    fact = cleaning.build_fact(empty)
    assert tuple(approx.approx_kpi_summary(fact).first()) == (None, None, None, 0, None, 0)
    assert tuple(kpis.reporting_period(fact).first()) == (None, None, 0, 0)
    assert tuple(cleaning.cleaning_report(empty).first()) == (0, 0, 0, 0, 0)
    assert tuple(quality.profile_sales(empty).first()) == (0, 0, None, None)
    assert quality.resend_corrections(empty).count() == 0
    doc = snapshot.dashboard_snapshot(fact).first()
    assert tuple(doc.summary) == (None, None, None, 0, None, 0)
    assert all(len(doc[k]) == 0 for k in snapshot.SNAPSHOT_KEYS[1:])
