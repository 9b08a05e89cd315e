"""Product reports: best sellers per sub-category and implausible unit prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpi.functions.money import exact_sum, money
from retail_kpi.operators.fact_sql import FACT_SALES_CTE, money_sql
from retail_kpi.operators.lookups import sized_broadcast


def top_products_per_sub_category(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most revenue in each sub-category (null a group).

    As in ``top_customers_per_region``, the rank filter is applied per task
    before the shuffle, so a large sub-category sends only ``k`` rows per task.
    """
    per = (fact.filter(F.col("product_name").isNotNull())
           .groupBy("sub_category", "product_name")
           .agg(money(exact_sum("sales")).alias("revenue"), F.sum("quantity").cast("long").alias("units")))
    w = Window.partitionBy("sub_category").orderBy(F.col("revenue").desc(), F.col("product_name").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("sub_category", "rank", "product_name", "revenue", "units"))


TOP_PRODUCTS_PER_SUB_CATEGORY_SQL = FACT_SALES_CTE + f"""
, per AS (
    SELECT sub_category, product_name, {money_sql('sales')} AS revenue, CAST(sum(quantity) AS BIGINT) AS units
    FROM fact_sales WHERE product_name IS NOT NULL GROUP BY sub_category, product_name
),
ranked AS (
    SELECT sub_category,
           CAST(row_number() OVER (PARTITION BY sub_category ORDER BY revenue DESC, product_name) AS INTEGER) AS rank,
           product_name, revenue, units FROM per
)
SELECT * FROM ranked WHERE rank <= 5
"""


def unit_price_outliers(fact: DataFrame, catalog: DataFrame, high: float = 4.0, low: float = 0.1) -> DataFrame:
    """Lines whose implied unit price is over ``high`` or under ``low`` times the catalogue price."""
    prices = sized_broadcast(catalog.select("sub_category", "mean_unit_price"))
    rows = fact.filter(F.col("discount") < 1).join(prices, "sub_category")
    unit_price = F.col("sales") / (F.col("quantity") * (F.lit(1.0) - F.col("discount")))
    priced = rows.select("row_id", "extract_ts", "sub_category", unit_price.alias("unit_price"), "mean_unit_price")
    ratio = F.col("unit_price") / F.col("mean_unit_price")
    return (priced.withColumn("ratio", ratio)
            .filter((F.col("ratio") > high) | (F.col("ratio") < low)))


UNIT_PRICE_OUTLIERS_SQL = FACT_SALES_CTE + """
, priced AS (
    SELECT f.row_id, f.extract_ts, f.sub_category,
           f.sales / (f.quantity * (1.0 - f.discount)) AS unit_price, c.mean_unit_price
    FROM fact_sales f JOIN product_catalog c ON f.sub_category = c.sub_category
    WHERE f.discount < 1
)
SELECT *, unit_price / mean_unit_price AS ratio FROM priced
WHERE unit_price / mean_unit_price > 4 OR unit_price / mean_unit_price < 0.1
"""
