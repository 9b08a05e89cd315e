"""Loads that must keep every row: several streams into one table, files with other column orders, empty tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from retail_kpi.operators import cleaning
from retail_kpi.plans import current_lines, load
from retail_kpi.schema import LINE_COLUMNS, ORDER_LINE_SCHEMA
from retail_kpi.sources import feed, tables
from retail_kpi.streaming import jobs


def test_two_streams_and_a_new_checkpoint_merge_into_one_table(spark, small_dir, scratch):
    lines = tables.order_lines(spark, small_dir).select(*ORDER_LINE_SCHEMA.names).limit(300).cache()
    table = os.path.join(scratch, "current")
    for part in range(3):
        source = os.path.join(scratch, f"source-{part}")
        lines.where(F.col("row_id") % 3 == part).write.parquet(source)
        stream = spark.readStream.schema(ORDER_LINE_SCHEMA).parquet(source)
        jobs.current_lines_merge(stream, table, os.path.join(scratch, f"checkpoint-{part}"), {"availableNow": True}).awaitTermination()
    stored = current_lines.read_current(spark, table)
    assert stored.select("row_id").distinct().count() == lines.select("row_id").distinct().count()


def test_each_file_binds_by_its_own_header(spark, scratch):
    values = dict.fromkeys(LINE_COLUMNS, "")
    values |= {"row_id": "1", "order_id": "SO-1", "region": "North", "city": "Bergen", "quantity": "2", "sales": "10.5", "profit": "1.5"}
    for name, columns in (("a.csv", LINE_COLUMNS), ("b.csv", LINE_COLUMNS[::-1])):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(",".join(columns) + "\n" + ",".join(values[c] for c in columns) + "\n")
    rows = feed.read_sales_csv(spark, scratch).select("region", "city", "sales", "profit").collect()
    assert [tuple(r) for r in rows] == [("North", "Bergen", 10.5, 1.5)] * 2


def test_an_empty_fact_table_reads_back(spark, scratch):
    folder = os.path.join(scratch, "fact")
    fact = cleaning.build_fact(spark.createDataFrame([], ORDER_LINE_SCHEMA))
    load.write_fact(fact, folder)
    assert load.read_fact(spark, folder).columns == fact.columns
