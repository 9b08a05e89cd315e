"""Run reference SQL with DuckDB over a data folder and compare with Spark rows."""

import math
import os

import duckdb

TABLES = ["order_lines", "line_feed", "product_catalog", "territories", "ship_modes"]


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    return [tuple(norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)
