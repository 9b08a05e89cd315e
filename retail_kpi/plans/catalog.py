"""``fact_sales`` and its dimension views as catalog objects that other sessions and tools open by name.

Each load writes a new folder and then points the table at it, which changes nothing but the catalog. Queries that are still
reading the folder before finish undisturbed, and the views name the table, so they follow it. With a lasting metastore
(``spark.sql.catalogImplementation=hive``) the objects outlive the application; Spark's default catalog keeps them for all of its sessions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpi.operators import cleaning
from retail_kpi.operators.dimensions import VIEW_SQL
from retail_kpi.plans import store
from retail_kpi.plans.load import LAYOUT_SORT
from retail_kpi.schema import FACT_COLUMNS, FACT_SCHEMA


def publish_fact_catalog(spark: SparkSession, lines: DataFrame, location: str, database: str = "default") -> DataFrame:
    """Clean raw order lines and publish them as ``fact_sales`` with its three views.

    ``location`` is the folder under which each load keeps its files. Returns one row per object: ``name``, ``kind``, ``row_count`` and
    ``column_names``, as found when the object is read by name.
    """
    table, folder = f"`{database}`.fact_sales", store.new_folder(location, "fact")
    fact = cleaning.build_fact(lines).select(*FACT_COLUMNS)
    fact.repartitionByRange("order_date", "row_id").sortWithinPartitions(*LAYOUT_SORT).write.parquet(folder)
    if spark.catalog.tableExists(table) and spark.table(table).schema == FACT_SCHEMA:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in FACT_SCHEMA)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    for name, query in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {query.replace('FROM fact_sales', f'FROM {table}')}")
    return describe_catalog(spark, database)


def describe_catalog(spark: SparkSession, database: str = "default") -> DataFrame:
    """Name, kind, row count and columns of the four published objects."""
    found = None
    for name in ("fact_sales", *VIEW_SQL):
        rows = spark.table(f"`{database}`.{name}")
        kind = "table" if name == "fact_sales" else "view"
        one = rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count", F.array(*map(F.lit, rows.columns)).alias("column_names"))
        found = one if found is None else found.unionByName(one)
    return found
