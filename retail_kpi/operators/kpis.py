"""The dashboard KPIs over ``fact_sales`` and the results derived from them.

Conventions shared by every report here:

* ``revenue`` is ``round(exact sum of sales, 2)`` and an aggregated
  ``profit`` is ``round(exact sum of profit, 2)``, rounding half away from
  zero;
* ratios are taken over the unrounded sums, sorts use the rounded figures;
* null group keys form their own group and text compares exactly;
* ties in a sort are broken by the group keys ascending, nulls first, so
  the order and any top-k cut are deterministic.

Every aggregation is a partial (map-side) aggregate, one shuffle on the
group keys and a final aggregate; top-k reports plan as
``TakeOrderedAndProject`` without a full sort. Windows run only over
aggregated rows whose count is bounded by the number of groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_kpi.functions.bands import DISCOUNT_BAND_SQL, discount_band
from retail_kpi.functions.money import exact_sum, mean_pct, money, pct, ratio, round_half_up, to_double
from retail_kpi.operators.fact_sql import FACT_SALES_CTE, mean_pct_sql, money_sql, pct_sql, round_sql, sum_sql


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Headline figures in one row, also for an empty fact table."""
    t = fact.agg(
        exact_sum("sales").alias("s"),
        exact_sum("profit").alias("p"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_name").alias("unique_customers"),
    )
    return t.select(
        money("s").alias("total_revenue"),
        money("p").alias("total_profit"),
        pct("p", "s", 2).alias("profit_margin_pct"),
        F.col("total_orders").cast("long").alias("total_orders"),
        round_half_up(F.try_divide(to_double("s"), F.col("total_orders").cast("double")), 2).alias("avg_order_value"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
    )


KPI_SUMMARY_SQL = FACT_SALES_CTE + f"""
SELECT {money_sql('sales')} AS total_revenue,
       {money_sql('profit')} AS total_profit,
       {pct_sql(sum_sql('profit'), sum_sql('sales'), 2)} AS profit_margin_pct,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       {round_sql(f"{sum_sql('sales')} / NULLIF(CAST(count(DISTINCT order_id) AS DOUBLE), 0)", 2)} AS avg_order_value,
       CAST(count(DISTINCT customer_name) AS BIGINT) AS unique_customers
FROM fact_sales
"""


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Revenue and profit per ``order_ym``, months ascending, null first."""
    return (fact.groupBy("order_ym")
            .agg(money(exact_sum("sales")).alias("revenue"), money(exact_sum("profit")).alias("profit"))
            .orderBy(asc("order_ym")))


MONTHLY_TREND_SQL = FACT_SALES_CTE + f"""
SELECT order_ym, {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit
FROM fact_sales GROUP BY order_ym ORDER BY order_ym NULLS FIRST
"""


def revenue_by_region(fact: DataFrame) -> DataFrame:
    """Revenue, profit and margin percent per region, largest revenue first."""
    return (fact.groupBy("region")
            .agg(exact_sum("sales").alias("s"), exact_sum("profit").alias("p"))
            .select("region", money("s").alias("revenue"), money("p").alias("profit"),
                    pct("p", "s", 2).alias("margin_pct"))
            .orderBy(desc("revenue"), asc("region")))


REVENUE_BY_REGION_SQL = FACT_SALES_CTE + f"""
SELECT region, {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit,
       {pct_sql(sum_sql('profit'), sum_sql('sales'), 2)} AS margin_pct
FROM fact_sales GROUP BY region ORDER BY revenue DESC, region NULLS FIRST
"""


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Revenue, profit and units per (category, sub_category); no subtotals."""
    return (fact.groupBy("category", "sub_category")
            .agg(money(exact_sum("sales")).alias("revenue"),
                 money(exact_sum("profit")).alias("profit"),
                 F.sum("quantity").cast("long").alias("units_sold"))
            .orderBy(desc("revenue"), asc("category"), asc("sub_category")))


REVENUE_BY_CATEGORY_SQL = FACT_SALES_CTE + f"""
SELECT category, sub_category, {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM fact_sales GROUP BY category, sub_category
ORDER BY revenue DESC, category NULLS FIRST, sub_category NULLS FIRST
"""


def top_customers(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (customer_name, segment) pairs with the most revenue.

    The distinct order count shuffles on (name, segment, order_id) first, so
    a customer holding a large share of the lines spreads over many tasks.
    """
    return (fact.groupBy("customer_name", "segment")
            .agg(money(exact_sum("sales")).alias("revenue"),
                 money(exact_sum("profit")).alias("profit"),
                 F.countDistinct("order_id").cast("long").alias("orders"))
            .orderBy(desc("revenue"), asc("customer_name"), asc("segment"))
            .limit(n))


TOP_CUSTOMERS_SQL = FACT_SALES_CTE + f"""
SELECT customer_name, segment, {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM fact_sales GROUP BY customer_name, segment
ORDER BY revenue DESC, customer_name NULLS FIRST, segment NULLS FIRST LIMIT 10
"""


def segment_mix(fact: DataFrame) -> DataFrame:
    """Revenue per segment and its share of all revenue (1 place)."""
    per = fact.groupBy("segment").agg(exact_sum("sales").alias("s"))
    total = F.sum("s").over(Window.partitionBy())
    return (per.select("segment", money("s").alias("revenue"), pct("s", total, 1).alias("pct_of_revenue"))
            .orderBy(desc("revenue"), asc("segment")))


SEGMENT_MIX_SQL = FACT_SALES_CTE + f"""
SELECT segment, {money_sql('sales')} AS revenue,
       {pct_sql(sum_sql('sales'), f"(SELECT {sum_sql('sales')} FROM fact_sales)", 1)} AS pct_of_revenue
FROM fact_sales GROUP BY segment ORDER BY revenue DESC, segment NULLS FIRST
"""


def with_discount_band(fact: DataFrame) -> DataFrame:
    return fact.withColumn("discount_band", discount_band(F.col("discount")))


def discount_impact(fact: DataFrame) -> DataFrame:
    """Mean line margin, revenue and line count per discount band."""
    return (with_discount_band(fact).groupBy("discount_band")
            .agg(mean_pct("profit_margin").alias("avg_margin_pct"),
                 money(exact_sum("sales")).alias("revenue"),
                 F.count(F.lit(1)).cast("long").alias("line_items"))
            .orderBy(desc("revenue"), asc("discount_band")))


DISCOUNT_IMPACT_SQL = FACT_SALES_CTE + f"""
SELECT {DISCOUNT_BAND_SQL} AS discount_band, {mean_pct_sql('profit_margin')} AS avg_margin_pct,
       {money_sql('sales')} AS revenue, CAST(count(*) AS BIGINT) AS line_items
FROM fact_sales GROUP BY 1 ORDER BY revenue DESC, discount_band
"""


def fulfillment_by_ship_mode(fact: DataFrame) -> DataFrame:
    """Mean fulfilment days per ship mode and its line count, fastest first."""
    return (fact.groupBy("ship_mode")
            .agg(round_half_up(F.avg("fulfillment_days"), 2).alias("avg_fulfillment_days"),
                 F.count(F.lit(1)).cast("long").alias("orders"))
            .orderBy(asc("avg_fulfillment_days"), asc("ship_mode")))


FULFILLMENT_BY_SHIP_MODE_SQL = FACT_SALES_CTE + f"""
SELECT ship_mode, {round_sql('avg(fulfillment_days)', 2)} AS avg_fulfillment_days,
       CAST(count(*) AS BIGINT) AS orders
FROM fact_sales GROUP BY ship_mode
ORDER BY avg_fulfillment_days NULLS FIRST, ship_mode NULLS FIRST
"""

LOSS_ITEM_COLUMNS = ["order_id", "order_date", "customer_name", "category", "sub_category",
                     "sales", "discount", "profit"]


def loss_making_items(fact: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` lines with the most negative profit, unrounded."""
    return (fact.filter(F.col("profit") < 0)
            .orderBy(F.col("profit").asc(), F.col("row_id").asc(), F.col("extract_ts").asc())
            .limit(n)
            .select(*LOSS_ITEM_COLUMNS))


LOSS_MAKING_ITEMS_SQL = FACT_SALES_CTE + """
SELECT order_id, order_date, customer_name, category, sub_category, sales, discount, profit
FROM fact_sales WHERE profit < 0 ORDER BY profit, row_id, extract_ts LIMIT 25
"""


def bi_measures(fact: DataFrame, by=(), where=None) -> DataFrame:
    """Total revenue, total profit and margin fraction for a slice, unrounded.

    ``by`` lists fact columns to group on (none gives one row); ``where`` is
    a Column or SQL condition over the fact columns.
    """
    rows = fact if where is None else fact.filter(where)
    return (rows.groupBy(*by)
            .agg(exact_sum("sales").alias("s"), exact_sum("profit").alias("p"))
            .select(*by, to_double("s").alias("total_revenue"), to_double("p").alias("total_profit"),
                    ratio("p", "s").alias("profit_margin")))


BI_MEASURES_BY_YEAR_REGION_SQL = FACT_SALES_CTE + f"""
SELECT order_year, region, {sum_sql('sales')} AS total_revenue, {sum_sql('profit')} AS total_profit,
       {sum_sql('profit')} / NULLIF({sum_sql('sales')}, 0) AS profit_margin
FROM fact_sales GROUP BY order_year, region
"""


def reporting_period(fact: DataFrame) -> DataFrame:
    """First and last month, months with sales and distinct orders, in one row."""
    return fact.agg(
        F.min("order_ym").alias("first_month"),
        F.max("order_ym").alias("last_month"),
        F.countDistinct("order_ym").cast("long").alias("months"),
        F.countDistinct("order_id").cast("long").alias("orders"),
    )


REPORTING_PERIOD_SQL = FACT_SALES_CTE + """
SELECT min(order_ym) AS first_month, max(order_ym) AS last_month,
       CAST(count(DISTINCT order_ym) AS BIGINT) AS months,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM fact_sales
"""


def top_sub_categories(fact: DataFrame, n: int = 8) -> DataFrame:
    """The first ``n`` rows of the category breakdown, ranked 1..n."""
    top = revenue_by_category(fact).limit(n)
    order = Window.orderBy(desc("revenue"), asc("category"), asc("sub_category"))
    return (top.select(F.row_number().over(order).cast("int").alias("rank"), "sub_category", "revenue")
            .orderBy("rank"))


TOP_SUB_CATEGORIES_SQL = FACT_SALES_CTE + f"""
, by_category AS (
    SELECT category, sub_category, {money_sql('sales')} AS revenue
    FROM fact_sales GROUP BY category, sub_category
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category NULLS FIRST, sub_category NULLS FIRST) AS INTEGER) AS rank,
       sub_category, revenue
FROM by_category ORDER BY rank LIMIT 8
"""


def region_vs_leader(fact: DataFrame) -> DataFrame:
    """Each region's rounded revenue as a whole percent of the leader's."""
    regions = revenue_by_region(fact)
    leader = F.max("revenue").over(Window.partitionBy())
    share = F.try_divide(F.col("revenue") * F.lit(100.0), F.when(leader != 0, leader))
    return (regions.select("region", "revenue", "margin_pct",
                           F.round(share, 0).cast("long").alias("pct_of_leader"))
            .orderBy(desc("revenue"), asc("region")))


REGION_VS_LEADER_SQL = FACT_SALES_CTE + f"""
, regions AS (
    SELECT region, {money_sql('sales')} AS revenue,
           {pct_sql(sum_sql('profit'), sum_sql('sales'), 2)} AS margin_pct
    FROM fact_sales GROUP BY region
)
SELECT region, revenue, margin_pct,
       CAST(round(revenue * 100.0 / NULLIF(max(revenue) OVER (), 0)) AS BIGINT) AS pct_of_leader
FROM regions ORDER BY revenue DESC, region NULLS FIRST
"""
