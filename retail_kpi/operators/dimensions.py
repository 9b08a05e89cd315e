"""The three dimension views of ``fact_sales``: distinct projections, no surrogate keys.

A customer is only a name, and segment, region and city are recorded per
order, so ``dim_customer`` has many rows per name: joining it to the fact
table on the name multiplies rows.
"""

from pyspark.sql import DataFrame

from retail_kpi.operators.fact_sql import FACT_SALES_CTE

PRODUCT_COLUMNS = ["category", "sub_category", "product_name"]
CUSTOMER_COLUMNS = ["customer_name", "segment", "region", "city"]
DATE_COLUMNS = ["order_date", "order_year", "order_month", "order_month_name", "order_ym", "order_quarter"]


def dim_product(fact: DataFrame) -> DataFrame:
    return fact.select(*PRODUCT_COLUMNS).distinct()


def dim_customer(fact: DataFrame) -> DataFrame:
    return fact.select(*CUSTOMER_COLUMNS).distinct()


def dim_date(fact: DataFrame) -> DataFrame:
    """Observed order dates with their parts; no calendar filling."""
    return fact.select(*DATE_COLUMNS).distinct()


VIEWS = {"dim_product": dim_product, "dim_customer": dim_customer, "dim_date": dim_date}

# SQL definitions of the views over a table named fact_sales.
VIEW_SQL = {
    "dim_product": "SELECT DISTINCT category, sub_category, product_name FROM fact_sales",
    "dim_customer": "SELECT DISTINCT customer_name, segment, region, city FROM fact_sales",
    "dim_date": ("SELECT DISTINCT order_date, order_year, order_month, order_month_name, order_ym, "
                 "order_quarter FROM fact_sales"),
}

DIM_PRODUCT_SQL = FACT_SALES_CTE + VIEW_SQL["dim_product"]
DIM_CUSTOMER_SQL = FACT_SALES_CTE + VIEW_SQL["dim_customer"]
DIM_DATE_SQL = FACT_SALES_CTE + VIEW_SQL["dim_date"]
