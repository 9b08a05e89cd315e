"""The fact-table load: raw lines or text files → cleaned ``fact_sales`` → views.

``fact_sales`` is replaced in full on each load. It is laid out by
``order_year`` folders; rows are range-partitioned on ``order_date`` (with
``row_id`` to split busy days) and sorted by date, region and category
within files, so Parquet min/max statistics skip files for date, region
and category filters. A rerun writes the same rows, so a load stopped part
way is repaired by running it again.
"""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpi.functions.money import MONEY, exact_sum, money
from retail_kpi.operators import cleaning
from retail_kpi.operators.dimensions import VIEW_SQL
from retail_kpi.schema import DERIVED_COLUMNS, FACT_SCHEMA, LINE_COLUMNS, MEASURE_COLUMNS
from retail_kpi.session import work_folder
from retail_kpi.sources import feed
from retail_kpi.sources.tables import nan_to_null

log = logging.getLogger(__name__)

# Columns that identify exact copies of a line in the text feed.
FEED_COPY_KEY = ("row_id", "source_file")

LAYOUT_SORT = ["order_year", "order_date", "region", "category"]


def write_fact(fact: DataFrame, path: str) -> None:
    """Replace the stored fact table at ``path`` with already cleaned rows."""
    lines = fact.drop(*DERIVED_COLUMNS).repartitionByRange(F.col("order_date"), F.col("row_id"))  # what derives from a line needs no shuffle
    (cleaning.add_derived_columns(lines).sortWithinPartitions(*LAYOUT_SORT)
     .write.mode("overwrite").partitionBy("order_year").parquet(path))


def write_fact_from_lines(raw: DataFrame, path: str, copy_key=cleaning.COPY_KEY) -> None:
    """Clean raw lines and replace the stored fact table at ``path``, with one shuffle.

    Copies agree in every column, so deduplicating on (order_date, copy
    key) is the same as on the copy key alone; a range partitioning on
    exactly those columns then serves both the dedupe and the date layout.
    """
    key = ["order_date", *copy_key]
    valid = nan_to_null(cleaning.filter_valid_sales(raw), MEASURE_COLUMNS)
    ranged = valid.repartitionByRange(*[F.col(c) for c in key])
    fact = cleaning.add_derived_columns(cleaning.fill_missing_measures(ranged.dropDuplicates(key)))
    fact.sortWithinPartitions(*LAYOUT_SORT).write.mode("overwrite").partitionBy("order_year").parquet(path)


def read_fact(spark: SparkSession, path: str, columns=None, like: DataFrame | None = None) -> DataFrame:
    """The stored fact table with its columns in table order (the layout column moves back in place).

    A table without rows has no files to take its columns from. It gets those of ``like``, or else of a load from the order-line feed.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        df = spark.createDataFrame([], like.schema if like is not None else FACT_SCHEMA)
    if columns is None:
        others = [c for c in df.columns if c not in LINE_COLUMNS + DERIVED_COLUMNS]
        columns = LINE_COLUMNS + others + DERIVED_COLUMNS
    return df.select(*columns)


def register_views(spark: SparkSession, fact: DataFrame) -> None:
    """Register ``fact_sales`` and its three dimension views, replacing earlier ones."""
    fact.createOrReplaceTempView("fact_sales")
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {sql}")


def store_totals(spark: SparkSession, path: str, rows_in: int, rows_out: int) -> None:
    """Store and log how many rows a load of the table at ``path`` read, kept and dropped.

    The row is kept as JSON in a folder beside the table, named like it with ``_report`` at the end.
    """
    totals = {"rows_in": rows_in, "rows_out": rows_out, "rows_dropped": rows_in - rows_out}
    row = spark.range(1).select(*[F.lit(n).alias(name) for name, n in totals.items()])
    row.write.mode("overwrite").json(f"{path.rstrip('/')}_report")
    log.info("%s: %d rows in, %d out, %d dropped", path, *totals.values())


def load_fact_sales(spark: SparkSession, raw: DataFrame, path: str, copy_key=cleaning.COPY_KEY) -> DataFrame:
    """Clean ``raw`` into ``fact_sales`` at ``path``, register the views, and report the rows in, out and dropped.

    Returns the detailed cleaning report, which is only computed when it is read.
    """
    write_fact_from_lines(raw, path, copy_key)
    fact = read_fact(spark, path, like=cleaning.add_derived_columns(raw))
    register_views(spark, fact)
    store_totals(spark, path, raw.count(), fact.count())  # both counts come from file footers where the rows are stored as Parquet
    return cleaning.cleaning_report(raw, copy_key)


def etl_feed_to_fact(spark: SparkSession, text: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Text lines → parse → quarantine bad rows → clean → ``fact_sales``; returns the stored report by file.

    ``text`` must carry a ``source_file`` column: with ``row_id`` it identifies copies of a delivered line. The text is
    parsed once, into typed rows in the work folder, from which the quarantine, the table and the report are made.
    """
    delivered = text.withColumn("delivered", F.struct(*LINE_COLUMNS))
    rows = feed.parse_feed(delivered).withColumn("delivered", F.when(F.size(feed.FAILED) > 0, F.col("delivered")))
    staged_path = work_folder(spark, "parsed_feed")
    rows.write.parquet(staged_path)
    staged = spark.read.schema(rows.schema).parquet(staged_path)
    extras = [c for c in text.columns if c not in LINE_COLUMNS]
    (staged.where(F.size(feed.FAILED) > 0).select("delivered.*", *extras, feed.FAILED, F.col(feed.FAILED)[0].alias("failed_column"))
     .write.mode("overwrite").parquet(quarantine_path))
    parsed = staged.where(F.size(feed.FAILED) == 0).drop("delivered", feed.FAILED)
    load_fact_sales(spark, parsed, path, FEED_COPY_KEY)
    report = report_by_file(staged, read_fact(spark, path, like=cleaning.add_derived_columns(parsed)))
    report_path = f"{path.rstrip('/')}_report_by_file"
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.schema(report.schema).parquet(report_path)


def report_by_file(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """What the load did with the rows of each delivered file.

    ``staged`` holds the parsed rows with their ``failed_columns``. Only invalid rows are searched for copies; copies of valid ones are what is
    missing from the table.
    """
    counts = ["rows_in", "unparsed_rows", "invalid_rows", "rows_out"]
    zero = lambda *names: [F.lit(0).cast("long").alias(name) for name in names]
    n = F.count(F.lit(1))
    no_sales = F.lit(None).cast(MONEY).alias("sales")
    arrived = staged.groupBy("source_file").agg(n.alias("rows_in"), F.count_if(F.size(feed.FAILED) > 0).alias("unparsed_rows"))
    invalid = (staged.where((F.size(feed.FAILED) == 0) & ~cleaning.is_valid()).select(*FEED_COPY_KEY).distinct()
               .groupBy("source_file").agg(n.alias("invalid_rows")))
    loaded = fact.groupBy("source_file").agg(n.alias("rows_out"), exact_sum("sales").alias("sales"))
    parts = (arrived.select("source_file", *counts[:2], *zero(*counts[2:]), no_sales)
             .unionByName(invalid.select("source_file", "invalid_rows", *zero("rows_in", "unparsed_rows", "rows_out"), no_sales))
             .unionByName(loaded.select("source_file", "rows_out", *zero(*counts[:3]), "sales")))
    rows_in, unparsed, invalid_rows, rows_out = (F.sum(name) for name in counts)
    return parts.groupBy("source_file").agg(
        rows_in.alias("rows_in"), unparsed.alias("unparsed_rows"), (rows_in - unparsed - invalid_rows - rows_out).alias("duplicate_rows"),
        invalid_rows.alias("invalid_rows"), rows_out.alias("rows_out"), F.coalesce(money(F.sum("sales")), F.lit(0.0)).alias("revenue"))


# Each count as the difference between two steps of the load.
LOAD_REPORT_BY_FILE_SQL = f"""
WITH parsed AS ({feed.LOAD_SALES_FEED_SQL}),
loaded AS ({feed.ETL_FEED_TO_FACT_SQL}),
files AS (SELECT source_file, count(*) AS n FROM line_feed GROUP BY source_file),
p AS (SELECT source_file, count(*) AS n FROM parsed GROUP BY source_file),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM parsed) GROUP BY source_file),
l AS (SELECT source_file, count(*) AS n, CAST(round(sum(CAST(sales AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue FROM loaded GROUP BY source_file)
SELECT source_file, CAST(files.n AS BIGINT) AS rows_in, CAST(files.n - coalesce(p.n, 0) AS BIGINT) AS unparsed_rows,
       CAST(coalesce(p.n, 0) - coalesce(d.n, 0) AS BIGINT) AS duplicate_rows, CAST(coalesce(d.n, 0) - coalesce(l.n, 0) AS BIGINT) AS invalid_rows,
       CAST(coalesce(l.n, 0) AS BIGINT) AS rows_out, coalesce(l.revenue, 0.0) AS revenue
FROM files LEFT JOIN p USING (source_file) LEFT JOIN d USING (source_file) LEFT JOIN l USING (source_file)
"""
