"""Order-level figures: one row per order, and the distribution of lines per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpi.functions.money import exact_sum, money
from retail_kpi.operators.fact_sql import FACT_SALES_CTE, money_sql


def order_totals(fact: DataFrame) -> DataFrame:
    """Lines, units, revenue, profit, order date and loss flag per order."""
    return (fact.groupBy("order_id")
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.sum("quantity").cast("long").alias("units"),
                 exact_sum("sales").alias("s"), exact_sum("profit").alias("p"),
                 F.min("order_date").alias("order_date"))
            .select("order_id", "lines", "units", money("s").alias("revenue"), money("p").alias("profit"),
                    "order_date", (F.col("p") < 0).alias("loss")))


ORDER_TOTALS_SQL = FACT_SALES_CTE + f"""
SELECT order_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit, min(order_date) AS order_date,
       sum(CAST(profit AS DECIMAL(18,4))) < 0 AS loss
FROM fact_sales GROUP BY order_id
"""


def lines_per_order_histogram(fact: DataFrame) -> DataFrame:
    """How many orders have n lines, for each n that occurs."""
    per = fact.groupBy("order_id").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    return (per.groupBy("lines").agg(F.count(F.lit(1)).cast("long").alias("orders")).orderBy("lines"))


LINES_PER_ORDER_HISTOGRAM_SQL = FACT_SALES_CTE + """
, per AS (SELECT order_id, count(*) AS lines FROM fact_sales GROUP BY order_id)
SELECT CAST(lines AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS orders FROM per GROUP BY lines ORDER BY lines
"""
