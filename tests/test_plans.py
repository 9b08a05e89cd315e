"""Stored-table jobs: full load, incremental runs with a stopped run, merges of re-sent lines, SQL, snapshot."""

import datetime as dt
import json

from pyspark.sql import functions as F

from retail_kpi.functions.text import normal_form
from retail_kpi.operators import cleaning, snapshot, versions
from retail_kpi.plans import current_lines, incremental, load, sql, store
from retail_kpi.schema import FACT_COLUMNS
from tests.rows import edge_lines, frame


def test_load_writes_views_and_report(spark, scratch):
    raw = frame(spark, edge_lines())
    report = load.load_fact_sales(spark, raw, scratch + "/fact").first()
    stored = load.read_fact(spark, scratch + "/fact")
    assert stored.columns == FACT_COLUMNS and stored.count() == report.rows_out == 8
    assert spark.table("dim_customer").count() == 4
    assert sorted(stored.collect()) == sorted(cleaning.build_fact(raw).collect())
    got = sql.run_sql(spark, scratch + "/fact", "SELECT count(*) AS n FROM fact_sales WHERE quantity >= ?", [2])
    assert got.first().n == 4


def test_incremental_runs_equal_full_load(spark, scratch):
    raw = frame(spark, edge_lines())
    table = scratch + "/inc"
    incremental.run_incremental_load(spark, raw, table, until="2024-02-01T10:00:00Z")
    # Rows written by a run that stopped before its commit must stay invisible.
    cleaning.build_fact(raw).write.parquet(store.new_folder(table, "load"))
    second = incremental.run_incremental_load(spark, raw, table)
    again = incremental.run_incremental_load(spark, raw, table)
    assert second["rows_read"] == 1 and again["rows_read"] == 0
    got = incremental.read_loaded_fact(spark, table)
    assert sorted(got.collect()) == sorted(cleaning.build_fact(raw).select(*FACT_COLUMNS).collect())


def test_current_lines_merge_is_idempotent(spark, scratch):
    raw = frame(spark, edge_lines())
    table = scratch + "/cur"
    early = raw.filter(F.col("extract_ts") < F.lit(dt.datetime(2024, 12, 1)))
    current_lines.merge_into(spark, table, raw.filter(F.col("extract_ts") >= F.lit(dt.datetime(2024, 12, 1))), "b1")
    current_lines.merge_into(spark, table, early, "b0")
    current_lines.merge_into(spark, table, early, "b0")
    got = {r.row_id: r.profit for r in current_lines.read_current(spark, table).collect()}
    assert len(got) == 11 and got[4] == -25.0
    assert len(store.commits(spark, table)) == 2


def test_a_merge_appends_its_lines_and_rewrites_none(spark, scratch, monkeypatch):
    raw = frame(spark, edge_lines()).cache()
    table = scratch + "/cur"
    for _ in range(3):
        current_lines.merge_into(spark, table, raw)
    stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").schema("order_id string").parquet(table + "/data")
    assert stored.where("order_id IS NOT NULL").count() == 3 * raw.where("order_id IS NOT NULL").count()
    expected = sorted(map(str, versions.latest_versions(raw).select(*raw.columns).collect()))  # as text, since NaN differs from itself
    for sent in (current_lines.MAX_SENT, 0):  # with 0, the lines are shuffled to leave out outdated ones
        monkeypatch.setattr(current_lines, "MAX_SENT", sent)
        assert sorted(map(str, current_lines.read_current(spark, table).select(*raw.columns).collect())) == expected


def test_snapshot_document(spark, scratch):
    fact = cleaning.build_fact(frame(spark, edge_lines()))
    snapshot.write_snapshot(snapshot.dashboard_snapshot(fact), scratch + "/snap")
    doc = json.loads(spark.read.text(scratch + "/snap").first()[0])
    assert list(doc) == snapshot.SNAPSHOT_KEYS
    assert [m["order_ym"] for m in doc["monthly_trend"]] == ["2024-01", "2024-02", "2024-04", "2024-12"]
    assert doc["summary"]["total_orders"] == 5 and "line_items" not in doc["discount_impact"][0]
    served = snapshot.serve_kpi_json(fact).filter("endpoint = 'by-region'").orderBy("position").collect()
    assert json.loads(served[0].record)["region"] == "West"


def test_normal_form():
    # Made-up spellings of one name: decomposed accent, upper case, stray spaces.
    assert normal_form("Zoë  Ray ") == normal_form("ZOË RAY") == "zoë ray"


def test_name_variants_group_spellings(spark):
    from retail_kpi.operators import customers
    # Made-up spellings of one customer: precomposed, decomposed, and upper case with a trailing space.
    composed, decomposed, shouted = "Zo\u00eb Ray", "Zoe\u0308 Ray", "ZO\u00cb RAY "
    base = edge_lines()[0]
    rows = [tuple((name if i == 5 else (rid if i == 0 else v)) for i, v in enumerate(base))
            for rid, name in [(1, composed), (2, composed), (3, decomposed), (4, shouted)]]
    rows.append(tuple(("Bo Li" if i == 5 else (5 if i == 0 else v)) for i, v in enumerate(base)))
    got = customers.customer_name_variants(cleaning.build_fact(frame(spark, rows))).collect()
    assert len(got) == 1 and got[0].normal_name == "zo\u00eb ray"
    assert got[0].variants == sorted([composed, decomposed, shouted]) and got[0].lines == 4
    assert got[0].revenue == 400.0
