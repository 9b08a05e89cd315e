"""Streaming jobs: each takes a stream of order lines and starts a query with a checkpoint.

Every job keeps its progress in ``checkpoint``; a restart with the same
checkpoint resumes where it stopped. File sinks commit each micro-batch
atomically with its progress, so rows are neither lost nor repeated;
``foreachBatch`` sinks write per batch id and overwrite on a replay, which
makes them idempotent.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_kpi.functions import dates
from retail_kpi.functions.money import exact_sum, money, pct, round_half_up
from retail_kpi.operators import kpis
from retail_kpi.plans import current_lines
from retail_kpi.streaming.feed import clean_stream, distinct_lines


def _start(stream: DataFrame, checkpoint: str, trigger: dict | None, **sink) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    fmt = sink.pop("format", None)
    mode = sink.pop("outputMode", "append")
    writer = writer.outputMode(mode)
    if "foreachBatch" in sink:
        return writer.foreachBatch(sink["foreachBatch"]).start()
    return writer.format(fmt).start(sink["path"])


def fact_append(lines: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append cleaned fact rows to the Parquet table at ``path`` as lines arrive."""
    return _start(clean_stream(lines), checkpoint, trigger, format="parquet", path=path)


def loss_alerts(lines: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """One alert row per cleaned loss-making line, delivered once into ``path``."""
    alerts = clean_stream(lines).filter(F.col("profit") < 0).select(
        "row_id", "extract_ts", "order_id", "customer_name", "sales", "discount", "profit")
    return _start(alerts, checkpoint, trigger, format="parquet", path=path)


def late_lines(lines: DataFrame, path: str, checkpoint: str, days: int = 30, trigger=None) -> StreamingQuery:
    """Divert distinct lines arriving more than ``days`` days after their order date into ``path``."""
    delay = dates.delay_days(F.col("order_date"), F.col("extract_ts"))
    late = (distinct_lines(lines).filter(F.col("order_date").isNotNull())
            .select("row_id", "extract_ts", "order_id", "order_date", delay.alias("delay_days"))
            .filter(F.col("delay_days") > days))
    return _start(late, checkpoint, trigger, format="parquet", path=path)


def monthly_trend(lines: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Republish revenue and profit per month into ``path`` after each micro-batch.

    The aggregation state (one row per month) lives in the checkpoint; no
    line is dropped for lateness, since only copies are watermarked.
    """
    per = (clean_stream(lines).groupBy("order_ym")
           .agg(exact_sum("sales").alias("s"), exact_sum("profit").alias("p")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select("order_ym", money("s").alias("revenue"), money("p").alias("profit"))
         .orderBy(kpis.asc("order_ym")).write.mode("overwrite").parquet(path))

    return _start(per, checkpoint, trigger, outputMode="complete", foreachBatch=publish)


def kpi_summary(lines: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Republish the headline figures into ``path`` after each micro-batch, with exact distinct counts.

    The cleaned lines feed two branches of one query. One carries each
    line's sales and profit. The other emits each order id and customer
    name the first time it is seen: a dedupe whose state holds exactly the
    distinct keys an exact count needs, spread over the state store's
    partitions by key. A complete-mode aggregate adds both up into three rows
    (sums, orders, customers), which each micro-batch turns into the one
    published row.
    """
    clean = clean_stream(lines)
    keys = clean.select(F.explode(F.array(
        F.struct(F.lit("orders").alias("kind"), F.col("order_id").alias("key")),
        F.struct(F.lit("customers").alias("kind"), F.col("customer_name").alias("key")))).alias("k")).select("k.*")
    first_seen = keys.filter(F.col("key").isNotNull()).dropDuplicates(["kind", "key"])
    money_type = "decimal(18,4)"
    counted = first_seen.select("kind", F.lit(1).cast("long").alias("n"),
                                F.lit(None).cast(money_type).alias("sales"), F.lit(None).cast(money_type).alias("profit"))
    summed = clean.select(F.lit("sums").alias("kind"), F.lit(0).cast("long").alias("n"),
                          F.col("sales").cast(money_type).alias("sales"), F.col("profit").cast(money_type).alias("profit"))
    totals = counted.unionByName(summed).groupBy("kind").agg(
        F.sum("n").alias("n"), F.sum("sales").alias("s"), F.sum("profit").alias("p"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        row = batch.agg(
            F.max(F.when(F.col("kind") == "sums", F.col("s"))).alias("s"),
            F.max(F.when(F.col("kind") == "sums", F.col("p"))).alias("p"),
            F.coalesce(F.max(F.when(F.col("kind") == "orders", F.col("n"))), F.lit(0)).alias("total_orders"),
            F.coalesce(F.max(F.when(F.col("kind") == "customers", F.col("n"))), F.lit(0)).alias("unique_customers"))
        summary = row.select(
            money("s").alias("total_revenue"), money("p").alias("total_profit"),
            pct("p", "s", 2).alias("profit_margin_pct"), F.col("total_orders").cast("long").alias("total_orders"),
            round_half_up(F.try_divide(F.col("s").cast("double"), F.col("total_orders").cast("double")), 2)
            .alias("avg_order_value"), F.col("unique_customers").cast("long").alias("unique_customers"))
        summary.write.mode("overwrite").parquet(path)

    return _start(totals, checkpoint, trigger, outputMode="complete", foreachBatch=publish)


def hourly_intake(lines: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Lines, distinct orders and sales per UTC hour of arrival, each hour written once complete.

    Per (hour, order) partial counts are reduced first; a second windowed
    aggregation then counts orders per hour. Both are appended when the
    watermark passes the hour, so each hour is emitted exactly once.
    """
    good_sales = F.when(F.col("sales").isNotNull(), F.col("sales"))
    per_order = (lines.withWatermark("extract_ts", "0 seconds")
                 .groupBy(F.window("extract_ts", "1 hour").alias("w"), "order_id")
                 .agg(F.count(F.lit(1)).alias("n"), exact_sum(good_sales).alias("s")))
    per_hour = (per_order.groupBy(F.window(F.window_time("w"), "1 hour").alias("h"))
                .agg(F.sum("n").cast("long").alias("lines"),
                     F.count("order_id").cast("long").alias("orders"),
                     F.coalesce(money(F.sum("s")), F.lit(0.0)).alias("sales")))
    out = per_hour.select(F.col("h.start").alias("window_start"), "lines", "orders", "sales")
    return _start(out, checkpoint, trigger, format="parquet", path=path)


def current_lines_merge(lines: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Merge each micro-batch into the stored current-lines table, once per stream and batch id.

    Batch ids start anew with every checkpoint, so the id that Spark keeps in the
    checkpoint tells the batches of several streams into one table apart.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        current_lines.merge_into(spark, table, batch, source_id=f"{stream}-{batch_id}")

    return _start(lines, checkpoint, trigger, foreachBatch=merge)
