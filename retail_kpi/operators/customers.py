"""Customer analytics: lifetime figures, RFM scores, cohorts, repeat rates, concentration.

A customer is a non-null ``customer_name`` compared exactly: no trimming,
case folding or Unicode normalisation (``customer_name_variants`` audits
the spellings that this splits). Per-customer figures are aggregates with
partial aggregation, so the large account adds no skew to a shuffle;
global orderings over customers use ``ranking``'s bucketed running totals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_kpi.functions.money import exact_sum, money, round_half_up, to_double
from retail_kpi.functions.text import normal_name
from retail_kpi.operators import ranking
from retail_kpi.operators.fact_sql import FACT_SALES_CTE, money_sql, round_sql
from retail_kpi.session import cut_lineage


def _named(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("customer_name").isNotNull())


def customer_lifetime_summary(fact: DataFrame) -> DataFrame:
    """First and last order date, orders, lines, revenue and profit per customer."""
    return (_named(fact).groupBy("customer_name")
            .agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
                 F.countDistinct("order_id").cast("long").alias("orders"),
                 F.count(F.lit(1)).cast("long").alias("lines"),
                 money(exact_sum("sales")).alias("revenue"), money(exact_sum("profit")).alias("profit")))


CUSTOMER_LIFETIME_SUMMARY_SQL = FACT_SALES_CTE + f"""
SELECT customer_name, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       {money_sql('sales')} AS revenue, {money_sql('profit')} AS profit
FROM fact_sales WHERE customer_name IS NOT NULL GROUP BY customer_name
"""


def rfm_quintiles(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1..5.

    A score is ``1 + floor(5 * worse / n)`` where ``worse`` counts customers
    with a strictly worse value, so equal values score equally. The two
    global scalars (the as-of date and the customer count) are one-row
    aggregates read by the driver.
    """
    rows = _named(fact).filter(F.col("order_date").isNotNull())
    per = rows.groupBy("customer_name").agg(
        F.max("order_date").alias("last_date"),
        F.countDistinct("order_id").cast("long").alias("frequency"),
        exact_sum("sales").alias("m"))
    per = cut_lineage(per)
    stats = per.agg(F.max("last_date").alias("last"), F.count(F.lit(1)).alias("n")).first()
    if stats is None or not stats["n"]:
        return per.select(F.col("customer_name"), F.lit(None).cast("int").alias("recency_days"),
                          "frequency", to_double("m").alias("monetary"),
                          *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")]).limit(0)
    as_of = F.date_add(F.lit(stats["last"]), 1)
    n = int(stats["n"])
    scored = per.withColumn("recency_days", F.datediff(as_of, F.col("last_date")).cast("int"))
    scored = ranking.count_worse(scored, "recency_days", True, "r_worse")
    scored = ranking.count_worse(scored, "frequency", False, "f_worse")
    scored = ranking.count_worse(scored, "m", False, "m_worse")

    def score(c):
        return (F.lit(1) + F.floor(F.col(c) * F.lit(5) / F.lit(n))).cast("int")

    return scored.select("customer_name", "recency_days", "frequency", to_double("m").alias("monetary"),
                         score("r_worse").alias("r_score"), score("f_worse").alias("f_score"),
                         score("m_worse").alias("m_score"))


RFM_QUINTILES_SQL = FACT_SALES_CTE + """
, per AS (
    SELECT customer_name, max(order_date) AS last_date, count(DISTINCT order_id) AS frequency,
           sum(CAST(sales AS DECIMAL(18,4))) AS m
    FROM fact_sales WHERE customer_name IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_name
),
scored AS (
    SELECT *, CAST((SELECT max(last_date) FROM per) + 1 - last_date AS INTEGER) AS recency_days,
           count(*) OVER () AS n FROM per
)
SELECT customer_name, recency_days, CAST(frequency AS BIGINT) AS frequency, CAST(m AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                        - count(*) OVER (PARTITION BY recency_days)) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY m) - 1) / n) AS INTEGER) AS m_score
FROM scored
"""


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per first-order-month cohort and months since the cohort month.

    Lines reduce to distinct (customer, month) pairs; a window per customer
    over those few rows gives each pair its cohort, and a window per cohort
    over the counted rows gives the cohort size (its months-since-0 count),
    so the plan reads the fact once and joins nothing.
    """
    rows = _named(fact).filter(F.col("order_date").isNotNull())
    month = F.date_trunc("month", F.col("order_date")).cast("date")
    active = rows.select("customer_name", month.alias("m")).distinct()
    cohort = F.min("m").over(Window.partitionBy("customer_name"))
    since = F.months_between(F.col("m"), F.col("cohort")).cast("int")
    counts = (active.withColumn("cohort", cohort)
              .groupBy("cohort", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size)
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort_ym"), "months_since",
                    F.col("cohort_size").cast("long").alias("cohort_size"),
                    F.col("active_customers").cast("long").alias("active_customers"),
                    round_half_up(F.col("active_customers") * F.lit(100.0) / F.col("cohort_size"), 2)
                    .alias("retention_pct")))


COHORT_RETENTION_SQL = FACT_SALES_CTE + f"""
, active AS (
    SELECT DISTINCT customer_name, date_trunc('month', order_date) AS m
    FROM fact_sales WHERE customer_name IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT customer_name, min(m) AS cohort FROM active GROUP BY customer_name),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
counts AS (
    SELECT c.cohort, CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS months_since, count(*) AS active_customers
    FROM active a JOIN cohorts c USING (customer_name) GROUP BY 1, 2
)
SELECT strftime(counts.cohort, '%Y-%m') AS cohort_ym, months_since, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_customers AS BIGINT) AS active_customers,
       {round_sql('active_customers * 100.0 / cohort_size', 2)} AS retention_pct
FROM counts JOIN sizes USING (cohort)
"""


def repeat_customer_rate_by_year(fact: DataFrame) -> DataFrame:
    """Customers per year and the share with two or more orders in that year."""
    per = (_named(fact).filter(F.col("order_year").isNotNull())
           .groupBy("order_year", "customer_name").agg(F.countDistinct("order_id").alias("o")))
    return (per.groupBy("order_year")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.count_if(F.col("o") >= 2).cast("long").alias("repeat_customers"))
            .withColumn("repeat_rate_pct",
                        round_half_up(F.col("repeat_customers") * F.lit(100.0) / F.col("customers"), 2))
            .orderBy("order_year"))


REPEAT_CUSTOMER_RATE_BY_YEAR_SQL = FACT_SALES_CTE + f"""
, per AS (
    SELECT order_year, customer_name, count(DISTINCT order_id) AS o
    FROM fact_sales WHERE customer_name IS NOT NULL AND order_year IS NOT NULL GROUP BY 1, 2
)
SELECT order_year, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE o >= 2) AS BIGINT) AS repeat_customers,
       {round_sql('count(*) FILTER (WHERE o >= 2) * 100.0 / count(*)', 2)} AS repeat_rate_pct
FROM per GROUP BY order_year ORDER BY order_year
"""


def top_customers_per_region(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` customers with the most revenue in each region (null region a group).

    The ``row_number() <= k`` filter lets Spark keep only the top ``k`` per
    region in each task before the shuffle, so a big region moves ``k`` rows
    per task, not all its customers.
    """
    per = (_named(fact).groupBy("region", "customer_name")
           .agg(money(exact_sum("sales")).alias("revenue")))
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc(), F.col("customer_name").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("region", "rank", "customer_name", "revenue"))


TOP_CUSTOMERS_PER_REGION_SQL = FACT_SALES_CTE + f"""
, per AS (
    SELECT region, customer_name, {money_sql('sales')} AS revenue
    FROM fact_sales WHERE customer_name IS NOT NULL GROUP BY region, customer_name
),
ranked AS (
    SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY revenue DESC, customer_name) AS INTEGER) AS rank,
           customer_name, revenue FROM per
)
SELECT * FROM ranked WHERE rank <= 3
"""


def customer_pareto(fact: DataFrame) -> DataFrame:
    """Customers ranked by revenue with the cumulative percent of all revenue."""
    per = cut_lineage(_named(fact).groupBy("customer_name").agg(exact_sum("sales").alias("s")))
    total_row = per.agg(F.sum("s").alias("t")).first()
    total = total_row["t"] if total_row is not None else None
    ranked = ranking.running_totals(
        per, "s", [F.col("s").desc(), F.col("customer_name").asc()],
        {"rank": F.lit(1).cast("long"), "cum": F.col("s")}, descending=True)
    share = (F.lit(100.0) * to_double("cum") / F.lit(float(total))) if total else F.lit(None).cast(T.DoubleType())
    return ranked.select("customer_name", F.col("rank").cast("long").alias("rank"), to_double("s").alias("revenue"),
                         share.alias("cumulative_share_pct"))


CUSTOMER_PARETO_SQL = FACT_SALES_CTE + """
, per AS (
    SELECT customer_name, sum(CAST(sales AS DECIMAL(18,4))) AS s
    FROM fact_sales WHERE customer_name IS NOT NULL GROUP BY customer_name
)
SELECT customer_name, CAST(row_number() OVER (ORDER BY s DESC, customer_name) AS BIGINT) AS rank,
       CAST(s AS DOUBLE) AS revenue,
       100.0 * CAST(sum(s) OVER (ORDER BY s DESC, customer_name ROWS UNBOUNDED PRECEDING) AS DOUBLE)
             / NULLIF(CAST(sum(s) OVER () AS DOUBLE), 0) AS cumulative_share_pct
FROM per
"""


def multi_segment_customers(fact: DataFrame) -> DataFrame:
    """Customers recorded under two or more distinct non-null segments."""
    per = _named(fact).groupBy("customer_name").agg(
        F.countDistinct("segment").cast("int").alias("segment_count"),
        F.array_sort(F.collect_set("segment")).alias("segments"),
        F.count(F.lit(1)).cast("long").alias("lines"))
    return per.filter(F.col("segment_count") >= 2)


MULTI_SEGMENT_CUSTOMERS_SQL = FACT_SALES_CTE + """
SELECT customer_name, CAST(count(DISTINCT segment) AS INTEGER) AS segment_count,
       list_sort(list_distinct(list(segment))) AS segments, CAST(count(*) AS BIGINT) AS lines
FROM fact_sales WHERE customer_name IS NOT NULL GROUP BY customer_name
HAVING count(DISTINCT segment) >= 2
"""


def customer_name_variants(fact: DataFrame) -> DataFrame:
    """Groups of name spellings equal after NFC, case folding and white-space cleanup.

    Lines and exact sales sums are first aggregated per exact spelling, and
    only the distinct spellings pass through the Python normaliser.
    """
    per = _named(fact).groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("sales").alias("s"))
    normal = per.withColumn("normal_name", normal_name(F.col("customer_name")))
    return (normal.groupBy("normal_name")
            .agg(F.array_sort(F.collect_list("customer_name")).alias("variants"),
                 F.sum("n").cast("long").alias("lines"), money(F.sum("s")).alias("revenue"))
            .filter(F.size("variants") >= 2))


def new_vs_returning_by_month(fact: DataFrame) -> DataFrame:
    """Per month: customers ordering for the first time and returning ones, with their revenue.

    Lines reduce first to (customer, month) sums; a window per customer over
    those few rows finds the customer's first month, so a large account
    never puts its lines through one window partition.
    """
    rows = _named(fact).filter(F.col("order_date").isNotNull())
    per = (rows.groupBy("customer_name", F.col("order_ym"))
           .agg(exact_sum("sales").alias("s")))
    first = F.min("order_ym").over(Window.partitionBy("customer_name"))
    tagged = per.withColumn("is_new", F.col("order_ym") == first)
    return (tagged.groupBy("order_ym")
            .agg(F.count_if(F.col("is_new")).cast("long").alias("new_customers"),
                 F.count_if(~F.col("is_new")).cast("long").alias("returning_customers"),
                 F.coalesce(money(F.sum(F.when(F.col("is_new"), F.col("s")))), F.lit(0.0)).alias("new_revenue"),
                 F.coalesce(money(F.sum(F.when(~F.col("is_new"), F.col("s")))), F.lit(0.0))
                 .alias("returning_revenue"))
            .orderBy("order_ym"))


NEW_VS_RETURNING_BY_MONTH_SQL = FACT_SALES_CTE + """
, per AS (
    SELECT customer_name, order_ym, sum(CAST(sales AS DECIMAL(18,4))) AS s
    FROM fact_sales WHERE customer_name IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
),
tagged AS (SELECT *, order_ym = min(order_ym) OVER (PARTITION BY customer_name) AS is_new FROM per)
SELECT order_ym, CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_customers,
       coalesce(CAST(round(sum(s) FILTER (WHERE is_new), 2) AS DOUBLE), 0.0) AS new_revenue,
       coalesce(CAST(round(sum(s) FILTER (WHERE NOT is_new), 2) AS DOUBLE), 0.0) AS returning_revenue
FROM tagged GROUP BY order_ym ORDER BY order_ym
"""
