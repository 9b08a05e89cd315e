"""How late and corrected lines change the figures of months that were already closed.

A line has two times: the month it was ordered in and the months its versions arrived in. Each version adds its amounts in
the month it arrives and takes them away in the month the next one replaces it. Adding these changes up month
by month gives what was known at every month end, without a copy of the lines for each.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_kpi.functions import dates
from retail_kpi.functions.money import MONEY, money, pct
from retail_kpi.operators.cleaning import is_valid
from retail_kpi.operators.fact_sql import pct_sql
from retail_kpi.session import cut_lineage


def monthly_changes(lines: DataFrame) -> DataFrame:
    """Lines, sales and profit that each arrival month adds to or takes from each order month.

    The result has one row per pair of months, so it does not grow with the lines. Months in which only invalid lines or lines
    without an order date arrive are there too, with a null ``ordered``.
    """
    profit = F.coalesce(F.when(~F.isnan("profit"), F.col("profit")), F.lit(0.0))
    line = F.struct(F.when(is_valid(), F.trunc("order_date", "month")).alias("ordered"),
                    F.when(is_valid(), F.col("sales")).cast(MONEY).alias("sales"), F.when(is_valid(), profit).cast(MONEY).alias("profit"))
    # Only the last version within a month counts at its end; a line re-sent very often shrinks to that before the shuffle.
    last = (lines.select("row_id", "extract_ts", F.trunc(dates.utc_date(F.col("extract_ts")), "month").alias("arrived"), line.alias("line"))
            .groupBy("row_id", "arrived").agg(F.max_by("line", "extract_ts").alias("line")))
    replaced = F.lead("arrived").over(Window.partitionBy("row_id").orderBy("arrived"))
    moves = F.array(F.struct(F.col("arrived").alias("month"), F.lit(1).alias("sign")),
                    F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("sign")))
    signed = lambda name: F.sum(F.when(F.col("move.sign") > 0, F.col(f"line.{name}")).otherwise(-F.col(f"line.{name}"))).alias(name)
    return (last.withColumn("replaced", replaced).select("line", F.explode(moves).alias("move")).where("move.month IS NOT NULL")
            .groupBy("line.ordered", "move.month").agg(F.sum("move.sign").alias("lines"), signed("sales"), signed("profit")))


def month_close_restatement(lines: DataFrame) -> DataFrame:
    """Each order month's lines, revenue and profit as known at every later month end.

    ``pct_of_latest`` compares the revenue with what is known of the same order month at the last month end.
    """
    changes = cut_lineage(monthly_changes(lines))  # one row per pair of months, read three times below
    closes = changes.select(F.col("month").alias("as_of")).distinct()
    last_close = changes.agg(F.max("month")).scalar()
    so_far = Window.partitionBy("ordered").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), last_close)
    known = changes.where("ordered IS NOT NULL").select(
        "ordered", "month", until.alias("until"), *[F.sum(name).over(so_far).alias(name) for name in ("lines", "sales", "profit")])
    at_closes = (known.where("lines > 0").withColumn("as_of", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
                 .join(closes, "as_of"))
    latest = F.max(F.when(F.col("as_of") == last_close, F.col("sales"))).over(Window.partitionBy("ordered"))
    return at_closes.withColumn("latest", latest).select(
        dates.year_month(F.col("ordered")).alias("order_ym"), dates.year_month(F.col("as_of")).alias("as_of_ym"), F.col("lines").cast("long").alias("lines"),
        money("sales").alias("revenue"), money("profit").alias("profit"), pct("sales", "latest", 2).alias("pct_of_latest"))


# The plain way: for every month end, the latest version of each line that had arrived by then.
MONTH_CLOSE_RESTATEMENT_SQL = """
WITH lines AS (
    SELECT DISTINCT row_id, extract_ts, date_trunc('month', order_date) AS ordered, quantity,
           CASE WHEN NOT isnan(sales) THEN sales END AS sales,
           coalesce(CASE WHEN NOT isnan(profit) THEN profit END, 0.0) AS profit
    FROM order_lines
),
closes AS (SELECT DISTINCT date_trunc('month', extract_ts) AS as_of FROM lines),
known AS (
    SELECT as_of, lines.* FROM closes JOIN lines ON extract_ts < as_of + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY as_of, row_id ORDER BY extract_ts DESC) = 1
),
totals AS (
    SELECT ordered, as_of, count(*) AS lines, sum(CAST(sales AS DECIMAL(18,4))) AS s, sum(CAST(profit AS DECIMAL(18,4))) AS p
    FROM known WHERE sales > 0 AND quantity >= 1 AND ordered IS NOT NULL GROUP BY ALL
)
SELECT strftime(t.ordered, '%Y-%m') AS order_ym, strftime(t.as_of, '%Y-%m') AS as_of_ym, CAST(t.lines AS BIGINT) AS lines,
       CAST(round(t.s, 2) AS DOUBLE) AS revenue, CAST(round(t.p, 2) AS DOUBLE) AS profit,
       """ + pct_sql("CAST(t.s AS DOUBLE)", "CAST(latest.s AS DOUBLE)", 2) + """ AS pct_of_latest
FROM totals t LEFT JOIN totals latest ON latest.ordered = t.ordered AND latest.as_of = (SELECT max(as_of) FROM closes)
"""
