"""Reports over a data folder: each function reads the tables and returns a DataFrame.

Every report takes the SparkSession and the folder holding the tables
(``order_lines.parquet`` and the lookups) and builds one lazy plan from
the raw feed through the fact-table cleaning to the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpi.operators import (approx, baskets, breakdowns, cleaning, conform, customers, dimensions, kpis, models, orders, products,
                                  quality, restatement)
from retail_kpi.sources import tables


def fact_from_tables(spark: SparkSession, folder: str, columns=None, where=None) -> DataFrame:
    """The fact rows of the order-line feed in ``folder`` (not stored), optionally only those meeting ``where``.

    Reports that aggregate name the ``columns`` they read, which makes dropping copies cheaper.
    """
    return cleaning.build_fact(tables.raw_order_lines(spark, folder), where=where, columns=columns)


def build_fact_sales(spark, folder):
    """Cleaned fact rows: the 17 feed columns followed by the 8 derived ones."""
    return fact_from_tables(spark, folder)


def cleaning_report(spark, folder):
    """Rows in, out and dropped by the fact load, split into duplicates and invalid rows."""
    return cleaning.cleaning_report(tables.order_lines(spark, folder))


def quarantine_invalid_lines(spark, folder):
    """Distinct feed lines the load rejects, with the reason."""
    return cleaning.quarantine_invalid_lines(tables.order_lines(spark, folder))


def kpi_summary(spark, folder):
    """Headline revenue, profit, margin, orders, order value and customers."""
    return kpis.kpi_summary(fact_from_tables(spark, folder, ["order_id", "customer_name", "sales", "profit"]))


def monthly_trend(spark, folder):
    """Revenue and profit per month."""
    return kpis.monthly_trend(fact_from_tables(spark, folder))


def revenue_by_region(spark, folder):
    """Revenue, profit and margin per region."""
    return kpis.revenue_by_region(fact_from_tables(spark, folder, ["region", "sales", "profit"]))


def revenue_by_category(spark, folder):
    """Revenue, profit and units per category and sub-category."""
    return kpis.revenue_by_category(fact_from_tables(spark, folder, ["category", "sub_category", "quantity", "sales", "profit"]))


def top_customers(spark, folder):
    """Ten best (customer, segment) pairs by revenue."""
    return kpis.top_customers(fact_from_tables(spark, folder, ["order_id", "customer_name", "segment", "sales", "profit"]))


def segment_mix(spark, folder):
    """Revenue share per segment."""
    return kpis.segment_mix(fact_from_tables(spark, folder, ["segment", "sales"]))


def discount_impact(spark, folder):
    """Margin, revenue and lines per discount band."""
    return kpis.discount_impact(fact_from_tables(spark, folder))


def fulfillment_by_ship_mode(spark, folder):
    """Average days to ship per ship mode."""
    return kpis.fulfillment_by_ship_mode(fact_from_tables(spark, folder, ["order_date", "ship_date", "ship_mode"]))


def loss_making_items(spark, folder):
    """The 25 lines with the most negative profit."""
    return kpis.loss_making_items(fact_from_tables(spark, folder, where=F.col("profit") < 0))


def bi_measures(spark, folder):
    """Revenue, profit and margin fraction by order year and region."""
    return kpis.bi_measures(fact_from_tables(spark, folder, ["order_date", "region", "sales", "profit"]), by=["order_year", "region"])


def reporting_period(spark, folder):
    """First and last month, months with sales and orders."""
    return kpis.reporting_period(fact_from_tables(spark, folder, ["order_id", "order_date"]))


def top_sub_categories(spark, folder):
    """The eight best sub-categories of the category breakdown."""
    return kpis.top_sub_categories(fact_from_tables(spark, folder, ["category", "sub_category", "quantity", "sales", "profit"]))


def region_vs_leader(spark, folder):
    """Each region's revenue as a percent of the leading region's."""
    return kpis.region_vs_leader(fact_from_tables(spark, folder, ["region", "sales", "profit"]))


def monthly_trend_by_region(spark, folder):
    """Revenue, profit and margin per month and region."""
    return breakdowns.monthly_trend_by_region(fact_from_tables(spark, folder, ["order_date", "region", "sales", "profit"]))


def monthly_trend_by_category(spark, folder):
    """Revenue, profit and units per month and category."""
    return breakdowns.monthly_trend_by_category(fact_from_tables(spark, folder, ["order_date", "category", "quantity", "sales", "profit"]))


def yoy_monthly_growth(spark, folder):
    """Monthly revenue against the same month a year earlier."""
    return breakdowns.yoy_monthly_growth(fact_from_tables(spark, folder))


def cumulative_revenue_by_year(spark, folder):
    """Monthly revenue with the running year-to-date total."""
    return breakdowns.cumulative_revenue_by_year(fact_from_tables(spark, folder))


def quarterly_summary(spark, folder):
    """Revenue, profit, margin, orders and lines per year and quarter."""
    return breakdowns.quarterly_summary(fact_from_tables(spark, folder, ["order_id", "order_date", "sales", "profit"]))


def discount_band_monthly_trend(spark, folder):
    """Revenue, lines, margin and share per month and discount band."""
    return breakdowns.discount_band_monthly_trend(fact_from_tables(spark, folder))


def discount_impact_by_category(spark, folder):
    """Discount band effect on margin within each category."""
    return breakdowns.discount_impact_by_category(fact_from_tables(spark, folder, ["category", "discount", "sales", "profit"]))


def fulfillment_by_region_ship_mode(spark, folder):
    """Average and worst days to ship per region and ship mode."""
    return breakdowns.fulfillment_by_region_ship_mode(fact_from_tables(spark, folder, ["order_date", "ship_date", "ship_mode", "region"]))


def late_shipments(spark, folder):
    """Lines shipped later than their mode promises, per ship mode."""
    return breakdowns.late_shipments(fact_from_tables(spark, folder, ["order_date", "ship_date", "ship_mode"]), tables.ship_modes(spark, folder))


def segment_mix_by_year(spark, folder):
    """Segment revenue and share within each year."""
    return breakdowns.segment_mix_by_year(fact_from_tables(spark, folder, ["order_date", "segment", "sales"]))


def city_rank_within_region(spark, folder):
    """Cities ranked by revenue inside each region."""
    return breakdowns.city_rank_within_region(fact_from_tables(spark, folder, ["region", "city", "sales", "profit"]))


def sub_category_margin_rank(spark, folder):
    """Sub-categories ranked by profit margin."""
    return breakdowns.sub_category_margin_rank(fact_from_tables(spark, folder, ["category", "sub_category", "sales", "profit"]))


def loss_share_by_sub_category(spark, folder):
    """Share of loss-making lines and amount lost per sub-category."""
    return breakdowns.loss_share_by_sub_category(fact_from_tables(spark, folder, ["sub_category", "profit"]))


def weekday_revenue(spark, folder):
    """Revenue, orders and lines per weekday."""
    return breakdowns.weekday_revenue(fact_from_tables(spark, folder, ["order_id", "order_date", "sales"]))


def kpi_rollup_year_quarter_month(spark, folder):
    """Revenue and profit by year, quarter and month with subtotals."""
    return breakdowns.kpi_rollup_year_quarter_month(fact_from_tables(spark, folder))


def aov_by_month(spark, folder):
    """Orders, revenue and average order value per month."""
    return breakdowns.aov_by_month(fact_from_tables(spark, folder, ["order_id", "order_date", "sales"]))


def category_region_cube(spark, folder):
    """Revenue and profit for every category and region with subtotals."""
    return breakdowns.category_region_cube(fact_from_tables(spark, folder, ["region", "category", "sales", "profit"]))


def customer_lifetime_summary(spark, folder):
    """First and last order, orders, lines, revenue and profit per customer."""
    return customers.customer_lifetime_summary(fact_from_tables(spark, folder, ["order_id", "order_date", "customer_name", "sales", "profit"]))


def rfm_quintiles(spark, folder):
    """Recency, frequency and monetary scores 1..5 per customer."""
    return customers.rfm_quintiles(fact_from_tables(spark, folder, ["order_id", "order_date", "customer_name", "sales"]))


def cohort_retention(spark, folder):
    """Customers of each first-order-month cohort active in later months."""
    return customers.cohort_retention(fact_from_tables(spark, folder, ["order_date", "customer_name"]))


def repeat_customer_rate_by_year(spark, folder):
    """Share of each year's customers with two or more orders."""
    return customers.repeat_customer_rate_by_year(fact_from_tables(spark, folder, ["order_id", "order_date", "customer_name"]))


def top_customers_per_region(spark, folder):
    """The three customers with the most revenue in each region."""
    return customers.top_customers_per_region(fact_from_tables(spark, folder, ["customer_name", "region", "sales"]))


def customer_pareto(spark, folder):
    """Customers ranked by revenue with the cumulative share."""
    return customers.customer_pareto(fact_from_tables(spark, folder, ["customer_name", "sales"]))


def multi_segment_customers(spark, folder):
    """Customer names recorded under more than one segment."""
    return customers.multi_segment_customers(fact_from_tables(spark, folder, ["customer_name", "segment"]))


def customer_name_variants(spark, folder):
    """Name spellings of one customer split by case, space or Unicode form."""
    return customers.customer_name_variants(fact_from_tables(spark, folder, ["customer_name", "sales"]))


def order_totals(spark, folder):
    """One row per order with lines, units, revenue, profit and date."""
    return orders.order_totals(fact_from_tables(spark, folder, ["order_id", "order_date", "quantity", "sales", "profit"]))


def lines_per_order_histogram(spark, folder):
    """Orders per number of lines."""
    return orders.lines_per_order_histogram(fact_from_tables(spark, folder, ["order_id"]))


def top_products_per_sub_category(spark, folder):
    """The five products with the most revenue in each sub-category."""
    return products.top_products_per_sub_category(fact_from_tables(spark, folder, ["sub_category", "product_name", "quantity", "sales"]))


def unit_price_outliers(spark, folder):
    """Lines whose unit price is far from the catalogue price."""
    return products.unit_price_outliers(fact_from_tables(spark, folder), tables.product_catalog(spark, folder))


def dim_product(spark, folder):
    """Distinct category, sub-category and product name."""
    return dimensions.dim_product(fact_from_tables(spark, folder, ["category", "sub_category", "product_name"]))


def dim_customer(spark, folder):
    """Distinct customer name, segment, region and city."""
    return dimensions.dim_customer(fact_from_tables(spark, folder, ["customer_name", "segment", "region", "city"]))


def dim_date(spark, folder):
    """Distinct order dates with their parts."""
    return dimensions.dim_date(fact_from_tables(spark, folder))


def profile_sales(spark, folder):
    """Lines, distinct orders and order-date range of the raw feed."""
    return quality.profile_sales(tables.order_lines(spark, folder))


def data_quality_profile(spark, folder):
    """Rows, nulls, NaN and distinct values of every raw column."""
    return quality.data_quality_profile(tables.raw_order_lines(spark, folder))


def negative_fulfillment_lines(spark, folder):
    """Fact lines that ship before they are ordered."""
    late_first = F.datediff(F.col("ship_date"), F.col("order_date")) < 0
    return quality.negative_fulfillment_lines(fact_from_tables(spark, folder, where=late_first))


def reference_conformance(spark, folder):
    """Fact lines that disagree with the territory or product lookups."""
    return quality.reference_conformance(fact_from_tables(spark, folder), tables.territories(spark, folder), tables.product_catalog(spark, folder))


def extract_latency_profile(spark, folder):
    """How late lines reach the feed, per order month."""
    return quality.extract_latency_profile(tables.order_lines(spark, folder))


def resend_corrections(spark, folder):
    """Re-sent lines whose values changed between deliveries."""
    return quality.resend_corrections(tables.order_lines(spark, folder))


def approx_kpi_summary(spark, folder):
    """Headline figures with sketched distinct counts."""
    return approx.approx_kpi_summary(fact_from_tables(spark, folder, ["order_id", "customer_name", "sales", "profit"]))


def approx_fulfillment_quantiles(spark, folder):
    """Approximate median and 90th percentile of days to ship per mode."""
    return approx.approx_fulfillment_quantiles(fact_from_tables(spark, folder, ["order_date", "ship_date", "ship_mode"]))


def approx_order_value_quantiles(spark, folder):
    """Approximate percentiles of order value."""
    return approx.approx_order_value_quantiles(fact_from_tables(spark, folder))


def approx_top_customers(spark, folder):
    """Customers holding at least 0.2% of the lines."""
    return approx.approx_top_customers(fact_from_tables(spark, folder, ["customer_name"]))


def approx_customers_by_month(spark, folder):
    """Sketched distinct customers per month."""
    return approx.approx_customers_by_month(fact_from_tables(spark, folder, ["order_date", "customer_name"]))


def sampled_revenue_by_region(spark, folder):
    """Revenue per region estimated from a 1% sample of lines."""
    return approx.sampled_revenue_by_region(fact_from_tables(spark, folder))


def discount_margin_regression(spark, folder):
    """Least-squares line of margin on discount per category."""
    return models.discount_margin_regression(fact_from_tables(spark, folder, ["category", "discount", "sales", "profit"]))


def loss_line_classifier(spark, folder):
    """Loss probability of lines from July 2025, learnt from earlier lines."""
    columns = ["order_date", "discount", "quantity", "profit", *models.CLASSIFIER_CATEGORIES]
    return models.loss_line_classifier(fact_from_tables(spark, folder, columns))


def monthly_revenue_forecast(spark, folder):
    """Revenue forecast for July to December 2025 from the months before."""
    return models.monthly_revenue_forecast(fact_from_tables(spark, folder))


def customer_kmeans_rfm(spark, folder):
    """Customer clusters by recency, frequency and monetary value."""
    return models.customer_kmeans_rfm(fact_from_tables(spark, folder, ["customer_name", "order_date", "order_id", "sales"]))


def returns_by_month(spark, folder):
    """Returned lines, units and amount per order month (lines the load rejects)."""
    return quality.returns_by_month(tables.raw_order_lines(spark, folder))


def discount_given_by_sub_category(spark, folder):
    """List value given away as discount per sub-category."""
    return breakdowns.discount_given_by_sub_category(fact_from_tables(spark, folder, ["sub_category", "discount", "sales"]))


def new_vs_returning_by_month(spark, folder):
    """New and returning customers and their revenue per month."""
    return customers.new_vs_returning_by_month(fact_from_tables(spark, folder, ["order_date", "customer_name", "sales"]))


def month_close_restatement(spark, folder):
    """Each order month's figures as known at every later month end."""
    return restatement.month_close_restatement(tables.raw_order_lines(spark, folder))


def products_bought_together(spark, folder):
    """Pairs of products that occur in the same order, with their lift."""
    return baskets.products_bought_together(cleaning.filter_valid_sales(tables.raw_order_lines(spark, folder)))


def region_fixups(spark, folder):
    """The region proposed for each line whose region disagrees with its city."""
    return conform.region_fixups(fact_from_tables(spark, folder, ["city", "region"]), tables.territories(spark, folder))
