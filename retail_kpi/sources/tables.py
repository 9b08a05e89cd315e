"""Read the stored tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside the folder
passed by the caller. Reads are lazy, so Catalyst pushes filters and column
pruning into the Parquet scan of every query built on them.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpi.schema import MEASURE_COLUMNS, ORDER_LINE_COLUMNS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def nan_to_null(df: DataFrame, columns=MEASURE_COLUMNS) -> DataFrame:
    """Turn NaN into null in the given double columns.

    A NaN is a missing measurement; Spark would otherwise treat NaN > 0 as
    true and keep it through ``coalesce``.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in present})


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order-line feed: 17 columns in table order, NaN read as null."""
    return nan_to_null(read_table(spark, folder, "order_lines").select(*ORDER_LINE_COLUMNS))


def raw_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line feed exactly as stored, NaN kept."""
    return read_table(spark, folder, "order_lines").select(*ORDER_LINE_COLUMNS)


def line_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines as delivered in delimited text files: every column text."""
    return read_table(spark, folder, "line_feed")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_catalog")


def territories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "territories")


def ship_modes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ship_modes")
