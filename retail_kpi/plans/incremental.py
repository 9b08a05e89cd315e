"""Scheduled incremental loads of newly arrived order lines into a fact table.

Each run reads the committed high-water mark (the greatest ``extract_ts``
loaded), takes the feed rows after it, cleans them as the full load does
and writes them into a new folder; a commit file then records the folder
and the new mark together. Exact copies share ``extract_ts`` and so always
meet in one run. A run stopped before its commit leaves no rows visible and
the next run takes the same rows again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpi.operators import cleaning
from retail_kpi.plans import store
from retail_kpi.schema import FACT_COLUMNS, FACT_SCHEMA


def high_water_mark(spark: SparkSession, table: str):
    """The greatest ``extract_ts`` committed so far (an ISO string), or None."""
    done = [c for c in store.commits(spark, table) if c.get("mark")]
    return done[-1]["mark"] if done else None


def run_incremental_load(spark: SparkSession, feed: DataFrame, table: str, until=None) -> dict:
    """One scheduled run; returns ``{"rows_read", "rows_appended", "mark"}``.

    ``until`` optionally bounds the run to rows that had arrived by that
    instant (a timestamp string), as a run at that time would see them.
    """
    mark = high_water_mark(spark, table)
    rows = feed
    if mark is not None:
        rows = rows.filter(F.col("extract_ts") > F.to_timestamp(F.lit(mark)))
    if until is not None:
        rows = rows.filter(F.col("extract_ts") <= F.to_timestamp(F.lit(until)))
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.date_format(F.max("extract_ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("m")).first()
    if not stats["n"]:
        return {"rows_read": 0, "rows_appended": 0, "mark": mark}
    folder = store.new_folder(table, "load")
    cleaning.build_fact(rows).write.parquet(folder)
    appended = spark.read.parquet(folder).count()
    done = store.commits(spark, table)
    seq = (done[-1]["seq"] + 1) if done else 0
    store.commit(spark, table, {"seq": seq, "folder": folder, "mark": stats["m"],
                                "rows_read": int(stats["n"]), "rows_appended": int(appended)})
    return {"rows_read": int(stats["n"]), "rows_appended": int(appended), "mark": stats["m"]}


def read_loaded_fact(spark: SparkSession, table: str) -> DataFrame:
    """The fact rows of every committed run."""
    folders = [c["folder"] for c in store.commits(spark, table)]
    if not folders:
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.parquet(*folders).select(*FACT_COLUMNS)
