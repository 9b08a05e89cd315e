"""Run a caller's SQL over the stored fact table and its dimension views."""

from pyspark.sql import DataFrame, SparkSession

from retail_kpi.plans.load import read_fact, register_views


def run_sql(spark: SparkSession, fact_path: str, sql: str, params=None) -> DataFrame:
    """Execute ``sql`` over ``fact_sales``, ``dim_product``, ``dim_customer`` and ``dim_date``.

    ``params`` fills positional ``?`` markers (a list) or named ``:name``
    markers (a dict); values are bound, never spliced into the text.
    """
    register_views(spark, read_fact(spark, fact_path))
    return spark.sql(sql, args=params) if params else spark.sql(sql)
