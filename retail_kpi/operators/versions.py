"""Current versions of re-sent order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpi.schema import ORDER_LINE_COLUMNS


def latest_versions(lines: DataFrame) -> DataFrame:
    """One row per ``row_id``: the row with the greatest ``extract_ts``, all columns unchanged.

    Few lines are re-sent, so the rows are shuffled first and sorted once; reducing them in
    each task before would sort, and spill, all of them once more. The
    result does not depend on the order or grouping of the input.
    """
    cols = [c for c in lines.columns if c != "row_id"]
    latest = lines.repartition("row_id").groupBy("row_id").agg(F.max_by(F.struct(*cols), F.col("extract_ts")).alias("r"))
    return latest.select("row_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` lines into ``current``: new ids insert, later deliveries replace, others keep."""
    return latest_versions(current.select(*ORDER_LINE_COLUMNS).unionByName(incoming.select(*ORDER_LINE_COLUMNS)))


# Reference SQL: the latest delivery of each line id, as stored.
UPSERT_LATEST_LINES_SQL = """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_name, segment, region, city, category,
       sub_category, product_name, quantity,
       discount, sales, profit, extract_ts
FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY extract_ts DESC) = 1
"""
