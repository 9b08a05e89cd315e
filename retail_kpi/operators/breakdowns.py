"""Breakdowns of revenue, profit and fulfilment by time, place, product and discount.

Conventions are those of ``kpis``: exact sums rounded half away from zero,
ratios over unrounded sums, null keys forming groups, exact text compare.
Shares and ranks are windows over the aggregated rows only, partitioned by
the outer key where there is one, so a window never sees more rows than
there are groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpi.functions import dates
from retail_kpi.functions.bands import DISCOUNT_BAND_SQL
from retail_kpi.functions.money import exact_sum, mean_pct, money, pct, round_half_up, to_double
from retail_kpi.operators.fact_sql import FACT_SALES_CTE, mean_pct_sql, money_sql, pct_sql, round_sql, sum_sql
from retail_kpi.operators.kpis import asc, with_discount_band
from retail_kpi.operators import ranking
from retail_kpi.operators.lookups import sized_broadcast
from retail_kpi.session import cut_lineage


def _revenue_profit_margin(df: DataFrame, keys) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(exact_sum("sales").alias("s"), exact_sum("profit").alias("p"))
            .select(*keys, money("s").alias("revenue"), money("p").alias("profit"),
                    pct("p", "s", 2).alias("margin_pct")))


def monthly_trend_by_region(fact: DataFrame) -> DataFrame:
    """Revenue, profit and margin percent per (month, region)."""
    return _revenue_profit_margin(fact, ["order_ym", "region"])


MONTHLY_TREND_BY_REGION_SQL = FACT_SALES_CTE + f"""
SELECT order_ym, region, {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit,
       {pct_sql(sum_sql('profit'), sum_sql('sales'), 2)} AS margin_pct
FROM fact_sales GROUP BY order_ym, region
"""


def monthly_trend_by_category(fact: DataFrame) -> DataFrame:
    """Revenue, profit and units per (month, category)."""
    return (fact.groupBy("order_ym", "category")
            .agg(money(exact_sum("sales")).alias("revenue"),
                 money(exact_sum("profit")).alias("profit"),
                 F.sum("quantity").cast("long").alias("units_sold")))


MONTHLY_TREND_BY_CATEGORY_SQL = FACT_SALES_CTE + f"""
SELECT order_ym, category, {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM fact_sales GROUP BY order_ym, category
"""


def yoy_monthly_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year earlier, as percent growth.

    A window partitioned by calendar month and ordered by year, framed at
    exactly one year back, finds the prior month; a month without a prior
    gets an empty frame and so a null. The plan reads the fact once.
    """
    months = (fact.filter(F.col("order_ym").isNotNull())
              .groupBy("order_ym").agg(exact_sum("sales").alias("s"))
              .withColumn("_y", F.substring("order_ym", 1, 4).cast("int"))
              .withColumn("_m", F.substring("order_ym", 6, 2).cast("int")))
    prior = F.sum("s").over(Window.partitionBy("_m").orderBy("_y").rangeBetween(-1, -1))
    joined = months.withColumn("ps", prior)
    return joined.select(
        "order_ym",
        money("s").alias("revenue"),
        money("ps").alias("prior_revenue"),
        pct(F.col("s") - F.col("ps"), "ps", 2).alias("yoy_pct"),
    )


YOY_MONTHLY_GROWTH_SQL = FACT_SALES_CTE + f"""
, months AS (
    SELECT order_ym, sum(CAST(sales AS DECIMAL(18,4))) AS s
    FROM fact_sales WHERE order_ym IS NOT NULL GROUP BY order_ym
)
SELECT m.order_ym, CAST(round(m.s, 2) AS DOUBLE) AS revenue, CAST(round(p.s, 2) AS DOUBLE) AS prior_revenue,
       {pct_sql('CAST(m.s - p.s AS DOUBLE)', 'CAST(p.s AS DOUBLE)', 2)} AS yoy_pct
FROM months m LEFT JOIN months p
  ON p.order_ym = strftime(CAST(m.order_ym || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')
"""


def cumulative_revenue_by_year(fact: DataFrame) -> DataFrame:
    """Monthly revenue with the running year-to-date total within each year."""
    months = (fact.filter(F.col("order_date").isNotNull())
              .groupBy("order_year", "order_month").agg(exact_sum("sales").alias("s")))
    ytd = F.sum("s").over(Window.partitionBy("order_year").orderBy("order_month")
                          .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (months.select("order_year", "order_month", money("s").alias("revenue"), money(ytd).alias("ytd_revenue"))
            .orderBy("order_year", "order_month"))


CUMULATIVE_REVENUE_BY_YEAR_SQL = FACT_SALES_CTE + """
, months AS (
    SELECT order_year, order_month, sum(CAST(sales AS DECIMAL(18,4))) AS s
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_year, order_month
)
SELECT order_year, order_month, CAST(round(s, 2) AS DOUBLE) AS revenue,
       CAST(round(sum(s) OVER (PARTITION BY order_year ORDER BY order_month), 2) AS DOUBLE) AS ytd_revenue
FROM months ORDER BY order_year, order_month
"""


def quarterly_summary(fact: DataFrame) -> DataFrame:
    """Revenue, profit, margin, distinct orders and lines per (year, quarter)."""
    return (fact.groupBy("order_year", "order_quarter")
            .agg(exact_sum("sales").alias("s"), exact_sum("profit").alias("p"),
                 F.countDistinct("order_id").cast("long").alias("orders"),
                 F.count(F.lit(1)).cast("long").alias("lines"))
            .select("order_year", "order_quarter", money("s").alias("revenue"), money("p").alias("profit"),
                    pct("p", "s", 2).alias("margin_pct"), "orders", "lines")
            .orderBy(asc("order_year"), asc("order_quarter")))


QUARTERLY_SUMMARY_SQL = FACT_SALES_CTE + f"""
SELECT order_year, order_quarter, {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit,
       {pct_sql(sum_sql('profit'), sum_sql('sales'), 2)} AS margin_pct,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines
FROM fact_sales GROUP BY order_year, order_quarter
"""


def discount_band_monthly_trend(fact: DataFrame) -> DataFrame:
    """Revenue, lines, mean margin and share of the month per (month, discount band)."""
    per = (with_discount_band(fact).groupBy("order_ym", "discount_band")
           .agg(exact_sum("sales").alias("s"), F.count(F.lit(1)).cast("long").alias("line_items"),
                mean_pct("profit_margin").alias("avg_margin_pct")))
    month_total = F.sum("s").over(Window.partitionBy("order_ym"))
    return per.select("order_ym", "discount_band", money("s").alias("revenue"), "line_items",
                      "avg_margin_pct", pct("s", month_total, 1).alias("pct_of_month"))


DISCOUNT_BAND_MONTHLY_TREND_SQL = FACT_SALES_CTE + f"""
, per AS (
    SELECT order_ym, {DISCOUNT_BAND_SQL} AS discount_band, sum(CAST(sales AS DECIMAL(18,4))) AS s,
           CAST(count(*) AS BIGINT) AS line_items, {mean_pct_sql('profit_margin')} AS avg_margin_pct
    FROM fact_sales GROUP BY 1, 2
)
SELECT order_ym, discount_band, CAST(round(s, 2) AS DOUBLE) AS revenue, line_items, avg_margin_pct,
       {pct_sql('CAST(s AS DOUBLE)', 'CAST(sum(s) OVER (PARTITION BY order_ym) AS DOUBLE)', 1)} AS pct_of_month
FROM per
"""


def discount_impact_by_category(fact: DataFrame) -> DataFrame:
    """Mean margin, revenue and lines per (category, discount band)."""
    return (with_discount_band(fact).groupBy("category", "discount_band")
            .agg(mean_pct("profit_margin").alias("avg_margin_pct"),
                 money(exact_sum("sales")).alias("revenue"),
                 F.count(F.lit(1)).cast("long").alias("line_items")))


DISCOUNT_IMPACT_BY_CATEGORY_SQL = FACT_SALES_CTE + f"""
SELECT category, {DISCOUNT_BAND_SQL} AS discount_band, {mean_pct_sql('profit_margin')} AS avg_margin_pct,
       {money_sql('sales')} AS revenue, CAST(count(*) AS BIGINT) AS line_items
FROM fact_sales GROUP BY 1, 2
"""


def fulfillment_by_region_ship_mode(fact: DataFrame) -> DataFrame:
    """Average and worst days to ship, and lines, per (region, ship mode)."""
    return (fact.groupBy("region", "ship_mode")
            .agg(round_half_up(F.avg("fulfillment_days"), 2).alias("avg_fulfillment_days"),
                 F.max("fulfillment_days").cast("int").alias("max_fulfillment_days"),
                 F.count(F.lit(1)).cast("long").alias("lines")))


FULFILLMENT_BY_REGION_SHIP_MODE_SQL = FACT_SALES_CTE + f"""
SELECT region, ship_mode, {round_sql('avg(fulfillment_days)', 2)} AS avg_fulfillment_days,
       CAST(max(fulfillment_days) AS INTEGER) AS max_fulfillment_days, CAST(count(*) AS BIGINT) AS lines
FROM fact_sales GROUP BY region, ship_mode
"""


def late_shipments(fact: DataFrame, ship_modes: DataFrame) -> DataFrame:
    """Lines shipped later than the mode's promise (base days + 1) per known ship mode.

    Lines are first counted per (ship_mode, fulfillment_days), a result
    bounded by modes times distinct lags, and only that joins the lookup.
    """
    lags = (fact.filter(F.col("fulfillment_days").isNotNull())
            .groupBy("ship_mode", "fulfillment_days").agg(F.count(F.lit(1)).alias("n")))
    modes = sized_broadcast(ship_modes.select("ship_mode", "base_days"))
    joined = lags.join(modes, "ship_mode")
    late = F.col("fulfillment_days") > F.col("base_days") + 1
    per = joined.groupBy("ship_mode").agg(
        F.sum("n").cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("long").alias("late_lines"))
    return per.select("ship_mode", "lines", "late_lines",
                      round_half_up(F.col("late_lines") * F.lit(100.0) / F.col("lines"), 2).alias("late_pct"))


LATE_SHIPMENTS_SQL = FACT_SALES_CTE + f"""
SELECT f.ship_mode, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE f.fulfillment_days > m.base_days + 1) AS BIGINT) AS late_lines,
       {round_sql('count(*) FILTER (WHERE f.fulfillment_days > m.base_days + 1) * 100.0 / count(*)', 2)} AS late_pct
FROM fact_sales f JOIN ship_modes m ON f.ship_mode = m.ship_mode
WHERE f.fulfillment_days IS NOT NULL GROUP BY f.ship_mode
"""


def segment_mix_by_year(fact: DataFrame) -> DataFrame:
    """Revenue per (year, segment) and its share of the year's revenue (1 place)."""
    per = fact.groupBy("order_year", "segment").agg(exact_sum("sales").alias("s"))
    year_total = F.sum("s").over(Window.partitionBy("order_year"))
    return per.select("order_year", "segment", money("s").alias("revenue"),
                      pct("s", year_total, 1).alias("pct_of_year"))


SEGMENT_MIX_BY_YEAR_SQL = FACT_SALES_CTE + f"""
, per AS (
    SELECT order_year, segment, sum(CAST(sales AS DECIMAL(18,4))) AS s FROM fact_sales GROUP BY 1, 2
)
SELECT order_year, segment, CAST(round(s, 2) AS DOUBLE) AS revenue,
       {pct_sql('CAST(s AS DOUBLE)', 'CAST(sum(s) OVER (PARTITION BY order_year) AS DOUBLE)', 1)} AS pct_of_year
FROM per
"""


def city_rank_within_region(fact: DataFrame) -> DataFrame:
    """Cities ranked by revenue inside their region; equal sums share a rank."""
    per = (fact.groupBy("region", "city")
           .agg(exact_sum("sales").alias("s"), exact_sum("profit").alias("p")))
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.col("s").desc()))
    return per.select("region", "city", money("s").alias("revenue"), money("p").alias("profit"),
                      rank.cast("int").alias("rank"))


CITY_RANK_WITHIN_REGION_SQL = FACT_SALES_CTE + """
, per AS (
    SELECT region, city, sum(CAST(sales AS DECIMAL(18,4))) AS s, sum(CAST(profit AS DECIMAL(18,4))) AS p
    FROM fact_sales GROUP BY region, city
)
SELECT region, city, CAST(round(s, 2) AS DOUBLE) AS revenue, CAST(round(p, 2) AS DOUBLE) AS profit,
       CAST(rank() OVER (PARTITION BY region ORDER BY s DESC) AS INTEGER) AS rank
FROM per
"""


def sub_category_margin_rank(fact: DataFrame) -> DataFrame:
    """(category, sub_category) pairs ranked by unrounded margin; null margins share the last rank.

    A pair's rank is one more than the number of pairs with a strictly
    greater margin, counted by ``ranking.count_worse`` without a single-task
    window; the small per-pair table is checkpointed because it is read
    several times.
    """
    per = cut_lineage(fact.groupBy("category", "sub_category")
                      .agg(exact_sum("sales").alias("s"), exact_sum("profit").alias("p"))
                      .withColumn("m", F.try_divide(to_double("p"), to_double("s"))))
    known = per.filter(F.col("m").isNotNull())
    n_known = known.count()
    ranked = ranking.count_worse(known, "m", True, "_higher").withColumn("_rank", F.col("_higher") + 1)
    unranked = per.filter(F.col("m").isNull()).withColumn("_higher", F.lit(None).cast("long")) \
        .withColumn("_rank", F.lit(n_known + 1).cast("long"))
    both = ranked.unionByName(unranked)
    return both.select("category", "sub_category", money("s").alias("revenue"), money("p").alias("profit"),
                       pct("p", "s", 2).alias("margin_pct"), F.col("_rank").cast("int").alias("margin_rank"))


SUB_CATEGORY_MARGIN_RANK_SQL = FACT_SALES_CTE + f"""
, per AS (
    SELECT category, sub_category, {sum_sql('sales')} AS sd, {sum_sql('profit')} AS pd,
           {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit
    FROM fact_sales GROUP BY category, sub_category
)
SELECT category, sub_category, revenue, profit, {pct_sql('pd', 'sd', 2)} AS margin_pct,
       CAST(rank() OVER (ORDER BY pd / NULLIF(sd, 0) DESC NULLS LAST) AS INTEGER) AS margin_rank
FROM per
"""


def loss_share_by_sub_category(fact: DataFrame) -> DataFrame:
    """Lines, loss-making lines, their share and the amount lost per sub-category."""
    per = fact.groupBy("sub_category").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("is_loss")).cast("long").alias("loss_lines"),
        exact_sum(F.when(F.col("is_loss"), F.col("profit"))).alias("l"))
    return per.select("sub_category", "lines", "loss_lines",
                      round_half_up(F.col("loss_lines") * F.lit(100.0) / F.col("lines"), 2).alias("loss_line_pct"),
                      F.coalesce(money("l"), F.lit(0.0)).alias("loss_amount"))


LOSS_SHARE_BY_SUB_CATEGORY_SQL = FACT_SALES_CTE + f"""
SELECT sub_category, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE is_loss) AS BIGINT) AS loss_lines,
       {round_sql('count(*) FILTER (WHERE is_loss) * 100.0 / count(*)', 2)} AS loss_line_pct,
       coalesce(CAST(round(sum(CAST(profit AS DECIMAL(18,4))) FILTER (WHERE is_loss), 2) AS DOUBLE), 0.0) AS loss_amount
FROM fact_sales GROUP BY sub_category
"""


def weekday_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders and lines per ISO weekday of the order date."""
    return (fact.filter(F.col("order_date").isNotNull())
            .groupBy(dates.iso_weekday(F.col("order_date")).cast("int").alias("weekday"))
            .agg(money(exact_sum("sales")).alias("revenue"),
                 F.countDistinct("order_id").cast("long").alias("orders"),
                 F.count(F.lit(1)).cast("long").alias("lines"))
            .orderBy("weekday"))


WEEKDAY_REVENUE_SQL = FACT_SALES_CTE + f"""
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, {money_sql('sales')} AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def kpi_rollup_year_quarter_month(fact: DataFrame) -> DataFrame:
    """Revenue and profit per month with quarter, year and grand-total subtotals."""
    gid = F.grouping_id("order_year", "order_quarter", "order_month")
    level = (F.when(gid == 0, "month").when(gid == 1, "quarter").when(gid == 3, "year").otherwise("total"))
    return (fact.filter(F.col("order_date").isNotNull())
            .rollup("order_year", "order_quarter", "order_month")
            .agg(money(exact_sum("sales")).alias("revenue"), money(exact_sum("profit")).alias("profit"),
                 level.alias("level"))
            .select("level", "order_year", "order_quarter", "order_month", "revenue", "profit"))


KPI_ROLLUP_YEAR_QUARTER_MONTH_SQL = FACT_SALES_CTE + f"""
SELECT CASE grouping(order_year, order_quarter, order_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       order_year, order_quarter, order_month,
       {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY ROLLUP (order_year, order_quarter, order_month)
"""


def aov_by_month(fact: DataFrame) -> DataFrame:
    """Distinct orders, revenue and average order value per month."""
    per = fact.groupBy("order_ym").agg(F.countDistinct("order_id").cast("long").alias("orders"),
                                       exact_sum("sales").alias("s"))
    return per.select("order_ym", "orders", money("s").alias("revenue"),
                      round_half_up(F.try_divide(to_double("s"), F.col("orders").cast("double")), 2)
                      .alias("avg_order_value")).orderBy(asc("order_ym"))


AOV_BY_MONTH_SQL = FACT_SALES_CTE + f"""
SELECT order_ym, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {money_sql('sales')} AS revenue,
       {round_sql(f"{sum_sql('sales')} / NULLIF(CAST(count(DISTINCT order_id) AS DOUBLE), 0)", 2)} AS avg_order_value
FROM fact_sales GROUP BY order_ym
"""


def category_region_cube(fact: DataFrame) -> DataFrame:
    """Revenue, profit and lines for every (category, region), each alone, and in total."""
    return (fact.filter(F.col("category").isNotNull() & F.col("region").isNotNull())
            .cube("category", "region")
            .agg(money(exact_sum("sales")).alias("revenue"), money(exact_sum("profit")).alias("profit"),
                 F.count(F.lit(1)).cast("long").alias("lines")))


CATEGORY_REGION_CUBE_SQL = FACT_SALES_CTE + f"""
SELECT category, region, {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit,
       CAST(count(*) AS BIGINT) AS lines
FROM fact_sales WHERE category IS NOT NULL AND region IS NOT NULL
GROUP BY CUBE (category, region)
"""


# Scale at which a line's list value is summed.
LIST_VALUE = "decimal(30,8)"


def discount_given_by_sub_category(fact: DataFrame) -> DataFrame:
    """List value given away as discount per sub-category, and its share of the list value.

    A line's list value is ``sales / (1 - discount)``; lines with a discount
    of 1 or more have no list value and are left out of both sums. Each
    line's list value is held to 8 places so the sums are exact.
    """
    priced = fact.filter(F.col("discount") < 1)
    list_value = (F.col("sales") / (F.lit(1.0) - F.col("discount"))).cast(LIST_VALUE)
    per = priced.groupBy("sub_category").agg(
        F.sum(list_value).alias("lv"), F.sum(list_value - F.col("sales").cast(LIST_VALUE)).alias("given"),
        F.count(F.lit(1)).cast("long").alias("lines"))
    return per.select("sub_category", "lines", money("lv").alias("list_value"),
                      money("given").alias("discount_given"), pct("given", "lv", 2).alias("discount_pct"))


DISCOUNT_GIVEN_BY_SUB_CATEGORY_SQL = FACT_SALES_CTE + f"""
, per AS (
    SELECT sub_category, sum(CAST(sales / (1.0 - discount) AS DECIMAL(30,8))) AS lv,
           sum(CAST(sales / (1.0 - discount) AS DECIMAL(30,8)) - CAST(sales AS DECIMAL(30,8))) AS given,
           CAST(count(*) AS BIGINT) AS lines
    FROM fact_sales WHERE discount < 1 GROUP BY sub_category
)
SELECT sub_category, lines, CAST(round(lv, 2) AS DOUBLE) AS list_value,
       CAST(round(given, 2) AS DOUBLE) AS discount_given,
       {pct_sql('CAST(given AS DOUBLE)', 'CAST(lv AS DOUBLE)', 2)} AS discount_pct
FROM per
"""
