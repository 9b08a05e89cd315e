"""Products that customers buy in the same order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpi.operators.fact_sql import FACT_SALES_CTE
from retail_kpi.session import cut_lineage

# Products of one order that a task pairs with as many others at a time.
BLOCK_PRODUCTS = 256


def products_bought_together(fact: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that some order contains together, with its lift.

    ``lift`` is how many times more often the pair occurs than if both products were bought independently. Lines without a product name
    count as orders only.

    An order with very many products is cut into blocks of products, and each pair of blocks is paired up on its own, so the
    work on one order spreads over tasks. Copies of lines change nothing, so ``fact`` may still hold them.
    """
    contents = cut_lineage(fact.select("order_id", "product_name").distinct())  # read four times below
    items = contents.where("product_name IS NOT NULL")
    in_order = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    n_blocks = F.ceil(in_order / F.lit(block_products)).cast("int")
    placed = (items.withColumn("n_blocks", n_blocks)
              .withColumn("block", F.pmod(F.xxhash64("product_name"), F.col("n_blocks")).cast("int")))
    others = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    first = placed.select("order_id", F.col("product_name").alias("product_a"), F.col("block").alias("block_a"), F.explode(others).alias("block_b"))
    second = placed.select("order_id", F.col("product_name").alias("product_b"), F.col("block").alias("block_b"), F.explode(others).alias("block_a"))
    pairs = (first.join(second, ["order_id", "block_a", "block_b"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = items.groupBy("product_name").agg(F.count(F.lit(1)).alias("orders"))
    n_orders = contents.agg(F.countDistinct("order_id")).scalar()
    lift = (F.col("orders_together").cast("double") * n_orders) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(orders.select(F.col("product_name").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(orders.select(F.col("product_name").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = FACT_SALES_CTE + """
, items AS (SELECT DISTINCT order_id, product_name FROM fact_sales WHERE product_name IS NOT NULL),
orders AS (SELECT product_name, count(*) AS n FROM items GROUP BY product_name),
pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS n
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY ALL
)
SELECT product_a, product_b, CAST(pairs.n AS BIGINT) AS orders_together, CAST(a.n AS BIGINT) AS orders_a, CAST(b.n AS BIGINT) AS orders_b,
       CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM fact_sales) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN orders a ON a.product_name = product_a JOIN orders b ON b.product_name = product_b
"""
