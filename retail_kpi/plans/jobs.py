"""Jobs over a data folder that store what they produce.

Each job writes into a new folder under the cluster's checkpoint folder
(``spark.checkpoint.dir``) and returns the stored result read back.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpi.operators import cleaning, conform, generate, quality, snapshot
from retail_kpi.plans import catalog, current_lines, incremental, load, sql, star
from retail_kpi.plans.reports import fact_from_tables
from retail_kpi.session import work_folder
from retail_kpi.sources import feed, tables
from retail_kpi.sources.writers import write_sales_csv

log = logging.getLogger(__name__)

# A caller's statement over the stored table and a view, with a positional parameter.
EXAMPLE_SQL = """
SELECT d.order_year, f.region, ROUND(SUM(f.sales), 2) AS revenue, COUNT(*) AS lines
FROM fact_sales f
JOIN (SELECT DISTINCT order_date, order_year FROM dim_date) d ON f.order_date = d.order_date
WHERE f.quantity >= ?
GROUP BY d.order_year, f.region
"""


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed of ``folder`` into a new ``fact_sales`` table and return the stored rows."""
    path = work_folder(spark, "fact_sales")
    load.load_fact_sales(spark, tables.order_lines(spark, folder), path)
    return load.read_fact(spark, path)


def etl_feed_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the text feed of ``folder``, quarantine bad rows, load ``fact_sales`` and return it."""
    base, text = work_folder(spark, "feed_load"), tables.line_feed(spark, folder)
    path = f"{base}/fact_sales"
    load.etl_feed_to_fact(spark, text, path, f"{base}/quarantine")
    return load.read_fact(spark, path, like=cleaning.add_derived_columns(feed.load_sales_feed(text)))


def load_report_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load the text feed of ``folder`` into ``fact_sales`` and return the stored report of what became of each file's rows."""
    base = work_folder(spark, "feed_load")
    return load.etl_feed_to_fact(spark, tables.line_feed(spark, folder), f"{base}/fact_sales", f"{base}/quarantine")


def publish_fact_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order lines of ``folder`` as the catalog table ``fact_sales`` with its three views."""
    return catalog.publish_fact_catalog(spark, tables.order_lines(spark, folder), f"{spark.conf.get('spark.sql.warehouse.dir')}/published_sales")


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order lines of ``folder`` as a star schema and return its keyed fact lines."""
    return star.build_star_schema(spark, tables.order_lines(spark, folder), work_folder(spark, "star"))["fact_sales"]


def customer_identity_map(spark: SparkSession, folder: str) -> DataFrame:
    """Store one canonical name for each spelling of a customer's name, for reports that merge split customers."""
    path = work_folder(spark, "customer_names")
    names = conform.customer_identity_map(fact_from_tables(spark, folder, ["customer_name"]))
    names.write.parquet(path)
    return spark.read.schema(names.schema).parquet(path)


def conform_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store the conformed fact table, which has each line once, under one name per customer and the right region per city."""
    path, lines = work_folder(spark, "conformed_sales"), tables.raw_order_lines(spark, folder)
    load.write_fact(conform.conform_fact_sales(lines, tables.territories(spark, folder)), path)
    stored = load.read_fact(spark, path)
    load.store_totals(spark, path, lines.count(), stored.count())
    return stored


def load_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines of the text feed; rows with unparsable values are stored in ``quarantine`` instead."""
    text = tables.line_feed(spark, folder)
    base = work_folder(spark, "sales_feed")
    feed.quarantine(text).write.parquet(f"{base}/quarantine")
    lines = feed.load_sales_feed(text)
    lines.write.parquet(f"{base}/lines")
    return spark.read.schema(lines.schema).parquet(f"{base}/lines")


def run_sql_over_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact table, then run ``EXAMPLE_SQL`` over it with a bound parameter."""
    path = work_folder(spark, "fact_sales")
    load.write_fact_from_lines(tables.raw_order_lines(spark, folder), path)
    return sql.run_sql(spark, path, EXAMPLE_SQL, params=[1])


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row snapshot of the seven served KPIs, also stored as one JSON document in ``document``."""
    base = work_folder(spark, "snapshot")
    found = snapshot.dashboard_snapshot(fact_from_tables(spark, folder))
    found.write.parquet(f"{base}/row")
    stored = spark.read.schema(found.schema).parquet(f"{base}/row")
    snapshot.write_snapshot(stored, f"{base}/document")
    return stored


def serve_kpi_json(spark: SparkSession, folder: str) -> DataFrame:
    """JSON records of the seven endpoints, served from the stored fact table."""
    path = work_folder(spark, "fact_sales")
    load.write_fact_from_lines(tables.raw_order_lines(spark, folder), path)
    return snapshot.serve_kpi_json(load.read_fact(spark, path))


def upsert_latest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole feed into a new current-lines table and return it."""
    table = work_folder(spark, "current_lines")
    current_lines.merge_into(spark, table, tables.raw_order_lines(spark, folder))
    return current_lines.read_current(spark, table)


def incremental_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run over a new fact table (everything has arrived), returning the loaded rows."""
    table = work_folder(spark, "fact_incremental")
    incremental.run_incremental_load(spark, tables.order_lines(spark, folder), table)
    return incremental.read_loaded_fact(spark, table)


def generate_order_lines(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Generate as many synthetic orders as the feed of ``folder`` holds, write them as CSV, read them back.

    The order count is taken from the data so the job grows with it; the
    lookup tables of ``folder`` supply products, territories and ship modes. The numbers of lines and orders
    and the first and last order date are logged.
    """
    n_orders = tables.order_lines(spark, folder).agg(F.countDistinct("order_id")).first()[0]
    lines = generate.generate_order_lines(spark, tables.product_catalog(spark, folder),
                                          tables.territories(spark, folder), tables.ship_modes(spark, folder),
                                          n_orders=int(n_orders), seed=seed)
    path, typed = work_folder(spark, "generated_lines"), work_folder(spark, "generated_typed")
    write_sales_csv(lines, path)
    parsed = feed.parse_feed(feed.read_text_csv(spark, path, multi_line=False))
    parsed.write.parquet(typed)  # the text is parsed once; the check, the report and the caller read its typed rows
    rows = spark.read.schema(parsed.schema).parquet(typed)
    bad = rows.where(F.size(feed.FAILED) > 0).first()
    if bad:
        raise ValueError(f"unparsable value in column {bad[feed.FAILED][0]} of {path}")
    written = rows.drop(feed.FAILED)
    report = quality.profile_sales(written).first()
    log.info("%s: %d lines, %d orders, from %s to %s", path, *report)
    return written
