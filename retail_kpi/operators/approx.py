"""Approximate and sampled summaries for very large histories.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, whose
sketches are also mergeable across partitions, files and runs) and
quantiles the Greenwald–Khanna summaries of ``percentile_approx``: both
are partial aggregates of bounded size per task, so they never shuffle
the raw values. The revenue sample is a Bernoulli draw decided by a hash of the
line key and a seed, so it is the same at any parallelism.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_kpi.functions.money import exact_sum, money, pct, round_half_up, to_double

# Log2 of the sketch's bucket count: 2^16 buckets, a relative standard error of about 0.4%.
SKETCH_LG_K = 16
# Rank accuracy of the quantile summaries: error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10000


def approx_distinct(c: str):
    """Sketched number of distinct non-null values of column ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), SKETCH_LG_K))


def approx_kpi_summary(fact: DataFrame) -> DataFrame:
    """``kpi_summary`` with sketched distinct counts of orders and customers."""
    t = fact.agg(exact_sum("sales").alias("s"), exact_sum("profit").alias("p"),
                 approx_distinct("order_id").alias("o"),
                 approx_distinct("customer_name").alias("c"))
    return t.select(money("s").alias("total_revenue"), money("p").alias("total_profit"),
                    pct("p", "s", 2).alias("profit_margin_pct"),
                    F.col("o").cast("long").alias("total_orders"),
                    round_half_up(F.try_divide(to_double("s"), F.col("o").cast("double")), 2).alias("avg_order_value"),
                    F.col("c").cast("long").alias("unique_customers"))


def approx_fulfillment_quantiles(fact: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of fulfilment days per ship mode, with exact line counts."""
    q = F.percentile_approx("fulfillment_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (fact.filter(F.col("fulfillment_days").isNotNull()).groupBy("ship_mode")
            .agg(q.alias("q"), F.count(F.lit(1)).cast("long").alias("lines"))
            .select("ship_mode", F.col("q")[0].cast("int").alias("median_days"),
                    F.col("q")[1].cast("int").alias("p90_days"), "lines"))


def approx_order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Exact order count and approximate 50th, 90th and 99th percentiles of order value."""
    orders = (fact.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(to_double(exact_sum("sales")).alias("v")))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (orders.agg(F.count(F.lit(1)).cast("long").alias("orders"), q.alias("q"))
            .select("orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_top_customers(fact: DataFrame, share: float = 0.002) -> DataFrame:
    """Customers holding at least ``share`` of the named lines, with their line counts.

    The counts come from one partial aggregate per customer (map-side
    combined, so the largest account costs one row per task); they are
    exact, which is within any error bound. The total is read from the
    aggregated counts.
    """
    per = (fact.filter(F.col("customer_name").isNotNull())
           .groupBy("customer_name").agg(F.count(F.lit(1)).cast("long").alias("lines")))
    total = per.agg(F.sum("lines").alias("n")).first()["n"] or 0
    return per.filter(F.col("lines") >= F.lit(share * total))


def approx_customers_by_month(fact: DataFrame) -> DataFrame:
    """Sketched distinct customers and exact lines per month."""
    return (fact.groupBy("order_ym")
            .agg(approx_distinct("customer_name").cast("long").alias("customers"),
                 F.count(F.lit(1)).cast("long").alias("lines")))


def bernoulli_keep(fraction: float, seed: int, *key_cols: str):
    """True for a row kept by a Bernoulli(fraction) draw hashed from the key and seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return u < F.lit(fraction)


def sampled_revenue_by_region(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Revenue per region estimated from a ``fraction`` sample of lines (scaled up by 1/fraction)."""
    kept = fact.filter(bernoulli_keep(fraction, seed, "row_id", "extract_ts"))
    return (kept.groupBy("region")
            .agg(F.count(F.lit(1)).cast("long").alias("sampled_lines"),
                 (to_double(exact_sum("sales")) / F.lit(fraction)).alias("est_revenue")))
