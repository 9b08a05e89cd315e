"""The conformed lines, customer names, star schema and catalog objects on small hand-built tables."""

import unicodedata

from pyspark.sql import functions as F

from retail_kpi.operators import cleaning, conform
from retail_kpi.plans import catalog, load, star
from retail_kpi.schema import FACT_COLUMNS
from retail_kpi.sources import feed
from tests.rows import TS, edge_lines, frame, line

TERRITORIES = [("Brightwater", "East"), ("Redcliff", "West"), ("Saltmarsh", "South")]


def territories(spark):
    return spark.createDataFrame(TERRITORIES, "city string, region string")


def test_one_name_per_customer(spark):
    """Made-up spellings: the most common tidy one wins, then the greatest by code point."""
    split = unicodedata.normalize("NFD", "Zoë Ray")
    spellings = ["Zoë Ray ", "Zoë  Ray", split, "ZOË RAY", "ZOË RAY", "ANN LEE", "Ann Lee", "Ann Leë", None, "STRASSE", "Straße", "Straße"]
    fact = cleaning.build_fact(frame(spark, [line(i, customer=name) for i, name in enumerate(spellings)]))
    found = {r[0]: r[1] for r in conform.customer_identity_map(fact).collect()}
    assert found == {"Zoë Ray ": "Zoë Ray", "Zoë  Ray": "Zoë Ray", split: "Zoë Ray", "ZOË RAY": "Zoë Ray", "ANN LEE": "Ann Lee", "Ann Lee": "Ann Lee",
                     "Ann Leë": "Ann Leë", "STRASSE": "Straße", "Straße": "Straße"}


def test_conformed_lines(spark):
    rows = [
        line(1, customer="BO LI", region="West", city="Brightwater  "), line(2, customer="Bo Li"), line(3, customer="Bo Li", city="Nowhere", region="North"),
        line(4, sales=10.0), line(4, sales=20.0, extract_ts=TS(2024, 3, 1)), line(4, sales=20.0, extract_ts=TS(2024, 3, 1)),
        line(5, sales=10.0), line(5, sales=float("nan"), extract_ts=TS(2024, 3, 1)),                # now invalid: gone
        line(6, customer=None, city=None, region=None), line(7, city="Redcliff", region=None),
    ]
    lines = frame(spark, rows)
    found = conform.conform_fact_sales(lines, territories(spark))
    assert found.columns == FACT_COLUMNS
    assert {r.row_id: (r.customer_name, r.city, r.region, r.sales) for r in found.collect()} == {
        1: ("Bo Li", "Brightwater", "East", 100.0), 2: ("Bo Li", "Brightwater", "East", 100.0), 3: ("Bo Li", "Nowhere", "North", 100.0),
        4: ("Zoë Ray", "Brightwater", "East", 20.0), 6: (None, None, None, 100.0), 7: ("Zoë Ray", "Redcliff", "West", 100.0)}
    fact = cleaning.build_fact(lines)
    assert {(r.row_id, r.proposed_region) for r in conform.region_fixups(fact, territories(spark)).collect()} == {(1, "East"), (7, "West")}
    fixed = conform.with_fixed_regions(fact, territories(spark))
    assert fixed.columns == fact.columns and conform.region_fixups(fixed, territories(spark)).count() == 0


def test_star_schema_gives_back_the_fact_rows(spark, scratch):
    rows = edge_lines() + [line(20, order_date=None, customer=None, category=None, product=None), line(21, order_date=None, city=None)]
    table = scratch + "/star"
    star.build_star_schema(spark, frame(spark, rows[:3]), table)
    tables = star.build_star_schema(spark, frame(spark, rows), table)      # replaces the four tables
    assert sorted(star.joined_star(tables).collect(), key=str) == sorted(cleaning.build_fact(frame(spark, rows)).collect(), key=str)
    assert tables["fact_sales"].where("product_key IS NULL OR customer_key IS NULL OR date_key IS NULL").count() == 0
    for name in ("product", "customer", "date"):
        dimension = tables[f"dim_{name}"]
        assert dimension.select(f"{name}_key").distinct().count() == dimension.count() == dimension.drop(f"{name}_key").distinct().count()


def test_star_keys_need_no_join_unless_two_rows_get_the_same(spark, scratch, monkeypatch):
    lines = frame(spark, edge_lines() + [line(20, customer=None, segment="x"), line(21, customer="x", segment=None)])
    looked_up, look_up = [], star._with_key
    monkeypatch.setattr(star, "_with_key", lambda *args: looked_up.append(args[-1]) or look_up(*args))
    expected = sorted(cleaning.build_fact(lines).collect(), key=str)
    assert sorted(star.joined_star(star.build_star_schema(spark, lines, scratch + "/hashed")).collect(), key=str) == expected
    assert looked_up == []
    monkeypatch.setattr(star, "_value_key", lambda columns: F.length(columns[-1]).cast("long"))
    assert sorted(star.joined_star(star.build_star_schema(spark, lines, scratch + "/numbered")).collect(), key=str) == expected
    assert looked_up == ["product_key", "customer_key"]


def test_catalog_objects_outlive_their_session(spark, scratch):
    spark.range(1).createOrReplaceTempView("fact_sales")                     # a temporary view of that name doesn't disturb
    catalog.publish_fact_catalog(spark.newSession(), frame(spark, edge_lines()), scratch)
    other = spark.newSession()
    assert other.table("fact_sales").columns == FACT_COLUMNS and other.table("fact_sales").count() == 8
    assert other.table("dim_customer").count() == 4
    catalog.publish_fact_catalog(spark, frame(spark, edge_lines()[:1]), scratch)
    assert other.newSession().table("fact_sales").count() == other.newSession().table("dim_date").count() == 1
    found = catalog.publish_fact_catalog(spark, frame(spark, []), scratch).collect()
    assert [(r["name"], r["kind"], r["row_count"]) for r in found] == [("fact_sales", "table", 0), ("dim_product", "view", 0), ("dim_customer", "view", 0), ("dim_date", "view", 0)]
    assert found[0].column_names == FACT_COLUMNS


def test_feed_load_accounts_for_every_row(spark, scratch):
    """Made-up deliveries: a copy, an unparsable date, invalid lines, and a file of which nothing is left."""
    good = {"row_id": "1", "order_id": "A", "order_date": "2024-01-31", "sales": "10.5", "quantity": "1"}
    rows = [("a.csv", good), ("a.csv", good), ("a.csv", good | {"row_id": "2", "order_date": "31/01/2024"}), ("a.csv", good | {"row_id": "3", "sales": "0"}),
            ("a.csv", good | {"row_id": "3", "sales": "0"}), ("a.csv", good | {"row_id": "4"}), ("b.csv", good | {"quantity": "NA"})]
    text = spark.createDataFrame([(*[values.get(c, "") for c in feed.LINE_COLUMNS], file) for file, values in rows],
                                 ", ".join(f"{c} string" for c in [*feed.LINE_COLUMNS, "source_file"]))
    report = load.etl_feed_to_fact(spark, text, scratch + "/fact", scratch + "/quarantine")
    columns = ["source_file", "rows_in", "unparsed_rows", "duplicate_rows", "invalid_rows", "rows_out", "revenue"]
    assert sorted(map(tuple, report.select(columns).collect())) == [("a.csv", 6, 1, 2, 1, 2, 21.0), ("b.csv", 1, 0, 0, 1, 0, 0.0)]
    assert tuple(spark.read.json(scratch + "/fact_report").select("rows_in", "rows_out", "rows_dropped").first()) == (6, 2, 4)
    assert [r.order_date for r in spark.read.parquet(scratch + "/quarantine").collect()] == ["31/01/2024"]
    load.etl_feed_to_fact(spark, text.where(F.col("source_file") == "b.csv"), scratch + "/none", scratch + "/quarantine")
    stored = load.read_fact(spark, scratch + "/none", like=cleaning.add_derived_columns(feed.load_sales_feed(text)))
    assert stored.count() == 0 and "source_file" in stored.columns and "extract_ts" not in stored.columns
