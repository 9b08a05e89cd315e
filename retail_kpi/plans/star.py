"""The fact table as a star schema: keyed lines and three dimensions, stored together.

Dimensions get keys of their own, because their natural columns may be null and repeat across rows. Each load writes all four tables into a new
folder and makes them visible by one commit, so a reader never sees lines of one load with dimensions of another.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpi.operators import cleaning
from retail_kpi.operators.dimensions import CUSTOMER_COLUMNS, DATE_COLUMNS, PRODUCT_COLUMNS
from retail_kpi.operators.lookups import sized_broadcast
from retail_kpi.plans import store
from retail_kpi.schema import FACT_COLUMNS

KEYED = {"product": PRODUCT_COLUMNS, "customer": CUSTOMER_COLUMNS}
KEYS = ["product_key", "customer_key", "date_key"]
MEASURES = [c for c in FACT_COLUMNS if c not in PRODUCT_COLUMNS + CUSTOMER_COLUMNS + DATE_COLUMNS + ["row_id", "extract_ts"]]


def date_key(order_date: str = "order_date") -> F.Column:
    """A date as the number ``yyyymmdd``, and 0 for a missing date."""
    d = F.col(order_date)
    return F.coalesce(F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d), F.lit(0)).cast("long")


def _value_key(columns: list[str]) -> F.Column:
    """A number that follows from the values. Hashing passes over nulls, so their places count too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _with_key(lines: DataFrame, dimension: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Look up the key of each line's values; null equals null."""
    renamed = dimension.select(key, *[F.col(c).alias(f"{key}_{c}") for c in columns])
    same = [F.col(c).eqNullSafe(F.col(f"{key}_{c}")) for c in columns]
    return lines.join(sized_broadcast(renamed), same).drop(*[f"{key}_{c}" for c in columns])


def _store_dimension(lines: DataFrame, columns: list[str], key: str, path: str) -> DataFrame:
    """Store the distinct values of the lines under keys of their own; returns the lines with the key in place of the values.

    Keys are computed from the values, so the lines need no join. Should two rows of the dimension
    get the same key, all rows are numbered instead, and the lines look their numbers up.
    """
    spark, rows = lines.sparkSession, lines.select(*columns).distinct()
    rows.withColumn(key, _value_key(columns)).write.parquet(path)
    if spark.read.parquet(path).groupBy(key).count().where("count > 1").isEmpty():
        return lines.withColumn(key, _value_key(columns)).drop(*columns)
    rows.withColumn(key, F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    return _with_key(lines, spark.read.parquet(path), columns, key).drop(*columns)


def build_star_schema(spark: SparkSession, lines: DataFrame, table: str) -> dict[str, DataFrame]:
    """Load raw order lines into the star schema at ``table``, replacing its four tables together.

    Returns the tables as ``fact_sales``, ``dim_product``, ``dim_customer`` and ``dim_date``.
    """
    folder = store.new_folder(table, "star")
    valid = cleaning.filter_valid_sales(lines)  # copies don't change the distinct values, so these need no dedupe
    keyed = valid
    for name, columns in KEYED.items():
        keyed = _store_dimension(keyed, columns, f"{name}_key", f"{folder}/dim_{name}")
    dates = cleaning.add_date_parts(valid.select("order_date").distinct())
    dates.select(*DATE_COLUMNS, date_key().alias("date_key")).write.parquet(f"{folder}/dim_date")
    # Copies are dropped last: by then keys have taken the place of most text, and less is shuffled.
    fact = cleaning.build_fact(keyed).withColumn("date_key", date_key())
    fact.select("row_id", "extract_ts", *KEYS, *MEASURES).write.parquet(f"{folder}/fact_sales")
    done = store.commits(spark, table)
    store.commit(spark, table, {"seq": done[-1]["seq"] + 1 if done else 0, "folder": folder})
    return read_star_schema(spark, table)


def read_star_schema(spark: SparkSession, table: str) -> dict[str, DataFrame]:
    """The four tables of the last complete load."""
    folder = store.commits(spark, table)[-1]["folder"]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in ("fact_sales", "dim_product", "dim_customer", "dim_date")}


def joined_star(tables: dict[str, DataFrame]) -> DataFrame:
    """The plain fact rows, put together again from the four tables."""
    fact = tables["fact_sales"]
    for name in ("product", "customer", "date"):
        fact = fact.join(tables[f"dim_{name}"], f"{name}_key")
    return fact.select(*FACT_COLUMNS)
