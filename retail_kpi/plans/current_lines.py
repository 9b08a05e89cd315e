"""A stored table of the current version of every order line, maintained by merges.

A merge appends the incoming lines as they are, each with a number of its own, and never
rewrites what is stored. Then it compares the ids and instants of all stored lines, a small part of
their columns, and stores the numbers of the outdated ones: older versions, and copies. A commit
file names the folders of lines and that of the outdated numbers. Merging the same
input twice changes nothing for readers, and a merge stopped before its commit leaves the previous
table in place, so rerunning it loses nothing. Outdated lines, and the lists
of outdated numbers that later merges replace, stay on disk until an operator removes them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_kpi.operators.lookups import sized_broadcast
from retail_kpi.plans import store
from retail_kpi.schema import ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA

NUMBER = T.StructType([T.StructField("_number", T.LongType())])
STORED = T.StructType([*ORDER_LINE_SCHEMA.fields, *NUMBER.fields])
PART_BITS = 33  # Spark numbers the rows of each partition from a multiple of 2 ** 33
MAX_SENT = 2_000_000  # so many outdated numbers are sent to all tasks, which then need no shuffle of the lines


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The committed current-lines table (empty before the first merge)."""
    done = store.commits(spark, table)
    if not done:
        return spark.createDataFrame([], ORDER_LINE_SCHEMA).select(*ORDER_LINE_COLUMNS)
    lines = spark.read.schema(STORED).parquet(*done[-1]["lines"])
    outdated = spark.read.schema(NUMBER).parquet(done[-1]["outdated"])
    return lines.join(sized_broadcast(outdated, MAX_SENT), "_number", "left_anti").select(*ORDER_LINE_COLUMNS)


def merge_into(spark: SparkSession, table: str, incoming: DataFrame, source_id: str | None = None) -> int:
    """Merge ``incoming`` into the stored table and commit; returns the commit sequence number.

    With ``source_id`` (for instance a micro-batch id) a delivery already
    committed under that id is not merged again.
    """
    done = store.commits(spark, table)
    if source_id is not None:
        for record in done:
            if record.get("source") == source_id:
                return record["seq"]
    last = done[-1] if done else {"seq": -1, "lines": [], "parts": 0}
    folder, outdated = store.new_folder(table, "lines"), store.new_folder(table, "outdated")
    number = F.monotonically_increasing_id() + F.lit(last["parts"] << PART_BITS)
    incoming.select(*ORDER_LINE_COLUMNS, number.alias("_number")).write.parquet(folder)
    folders = [*last["lines"], folder]
    # Of equal instants, the line that was stored first stays.
    newest_first = Window.partitionBy("row_id").orderBy(F.desc_nulls_last("extract_ts"), "_number")
    versions = spark.read.schema(STORED).parquet(*folders).select("row_id", "extract_ts", "_number")
    versions.withColumn("place", F.row_number().over(newest_first)).where("place > 1").select("_number").write.parquet(outdated)
    highest = spark.read.schema(NUMBER).parquet(folder).agg(F.max("_number")).first()[0]
    parts = last["parts"] if highest is None else (highest >> PART_BITS) + 1
    store.commit(spark, table, {"seq": last["seq"] + 1, "source": source_id, "lines": folders, "outdated": outdated, "parts": parts})
    return last["seq"] + 1
