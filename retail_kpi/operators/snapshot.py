"""The dashboard snapshot document and the per-endpoint JSON records.

Seven KPI results are combined without joins: each result row is tagged
with its result name and position, the tagged rows are unioned, and one
global aggregate gathers each result into an array ordered by position.
The arrays hold one element per group of a KPI (months, regions, ...), so
the document's size does not grow with the number of lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_kpi.operators import kpis
from retail_kpi.session import cut_lineage

# Snapshot keys, in document order.
SNAPSHOT_KEYS = ["summary", "monthly_trend", "by_region", "by_category", "top_customers", "segment_mix",
                 "discount_impact"]


def served_results(fact: DataFrame) -> list:
    """(snapshot key, endpoint, result, sort order) for the seven served KPIs."""
    asc, desc = kpis.asc, kpis.desc
    return [
        ("summary", "summary", kpis.kpi_summary(fact), []),
        ("monthly_trend", "monthly-trend", kpis.monthly_trend(fact), [asc("order_ym")]),
        ("by_region", "by-region", kpis.revenue_by_region(fact), [desc("revenue"), asc("region")]),
        ("by_category", "by-category", kpis.revenue_by_category(fact),
         [desc("revenue"), asc("category"), asc("sub_category")]),
        ("top_customers", "top-customers", kpis.top_customers(fact),
         [desc("revenue"), asc("customer_name"), asc("segment")]),
        ("segment_mix", "segment-mix", kpis.segment_mix(fact), [desc("revenue"), asc("segment")]),
        ("discount_impact", "discount-impact", kpis.discount_impact(fact).drop("line_items"),
         [desc("revenue"), asc("discount_band")]),
    ]


def _positioned(result: DataFrame, order) -> DataFrame:
    """The result with ``position`` 1..n in its order; windows over one KPI's few rows."""
    if not order:
        return result.withColumn("position", F.lit(1))
    return result.withColumn("position", F.row_number().over(Window.orderBy(*order)))


# Fact columns the served KPIs read.
SERVED_COLUMNS = ["order_id", "order_ym", "customer_name", "segment", "region", "category", "sub_category",
                  "quantity", "discount", "sales", "profit", "profit_margin"]


def dashboard_snapshot(fact: DataFrame, materialise: bool = True) -> DataFrame:
    """One row: the summary struct and six arrays of result structs, each in its result's order.

    With ``materialise`` the columns the seven KPIs read are checkpointed
    once, so the fact rows are computed once rather than per KPI.
    """
    if materialise:
        fact = cut_lineage(fact.select(*SERVED_COLUMNS))
    results = served_results(fact)
    types = {key: payload_type(result) for key, _, result, _ in results}
    tagged = None
    for key, _, result, order in results:
        payload = F.struct(*[F.col(c) for c in result.columns])
        part = _positioned(result, order).select(
            F.lit(key).alias("key"), F.col("position"),
            *[(payload if k == key else F.lit(None).cast(types[k])).alias(k) for k in SNAPSHOT_KEYS])
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs = []
    for key, _, result, _ in results:
        if key == "summary":
            aggs.append(F.first(F.col(key), ignorenulls=True).alias(key))
            continue
        pairs = F.array_sort(F.collect_list(F.when(F.col("key") == key, F.struct(F.col("position"), F.col(key).alias("row")))))
        aggs.append(F.transform(pairs, lambda x: x["row"]).alias(key))
    return tagged.agg(*aggs).select(*SNAPSHOT_KEYS)


def payload_type(result: DataFrame) -> T.StructType:
    """The struct type of one result row."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in result.schema.fields])


def snapshot_json(snapshot: DataFrame) -> DataFrame:
    """The snapshot as one JSON document (one string column ``value``), nulls written as null."""
    return snapshot.select(json_record(SNAPSHOT_KEYS).alias("value"))


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write the snapshot document as one JSON text file in the folder ``path``."""
    snapshot_json(snapshot).coalesce(1).write.mode("overwrite").text(path)


def json_record(columns) -> Column:
    """One JSON object of the given columns, keyed by name in that order; nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def to_json_records(result: DataFrame) -> DataFrame:
    """Each row of ``result`` as a JSON object in the column ``record``."""
    return result.select(json_record(result.columns).alias("record"))


def serve_kpi_json(fact: DataFrame) -> DataFrame:
    """One JSON record per result row of each endpoint: (endpoint, position, record)."""
    out = None
    for _, endpoint, result, order in served_results(fact):
        part = _positioned(result, order).select(F.lit(endpoint).alias("endpoint"),
                                                 F.col("position").cast("int").alias("position"),
                                                 json_record(result.columns).alias("record"))
        out = part if out is None else out.unionByName(part)
    return out
