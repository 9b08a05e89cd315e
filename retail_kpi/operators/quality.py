"""Data-quality audits of the raw feed and of the fact lines.

Raw audits read every delivered row, copies and invalid rows included,
with NaN counted as missing where a report says so.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_kpi.functions import dates
from retail_kpi.functions.money import money
from retail_kpi.operators.cleaning import COPY_KEY
from retail_kpi.operators.fact_sql import FACT_SALES_CTE
from retail_kpi.operators.lookups import sized_broadcast
from retail_kpi.schema import LINE_COLUMNS
from retail_kpi.sources.tables import nan_to_null


def profile_sales(raw: DataFrame) -> DataFrame:
    """Line count, distinct orders, first and last order date of the raw feed."""
    return raw.agg(F.count(F.lit(1)).cast("long").alias("lines"),
                   F.countDistinct("order_id").cast("long").alias("orders"),
                   F.min("order_date").alias("first_order_date"),
                   F.max("order_date").alias("last_order_date"))


PROFILE_SALES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM order_lines
"""


def _column_profile(raw: DataFrame, field: T.StructField) -> DataFrame:
    """The profile of one column, as one row. Grouping treats -0.0 as 0.0, and all NaN values as one."""
    value, n = F.col("value"), F.col("n")
    nan = F.isnan(value) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else F.lit(False)
    counted = raw.select(F.col(field.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(*[F.coalesce(figure, F.lit(0)).cast("long").alias(name) for name, figure in {
        "rows": F.sum(n),
        "nulls": F.sum(F.when(value.isNull(), n)),
        "nans": F.sum(F.when(nan, n)),
        "distinct_values": F.count_if(value.isNotNull() & ~nan)}.items()]).select(F.lit(field.name).alias("column_name"), "*")


def data_quality_profile(raw: DataFrame) -> DataFrame:
    """Rows, nulls, NaN values and distinct values of every column of the raw table.

    Each column is counted on its own, so a task holds the distinct values of one column at a time. A
    columnar table is still read once in all, since each count reads only its column.
    """
    return reduce(DataFrame.unionByName, [_column_profile(raw, field) for field in raw.schema.fields])


def data_quality_profile_sql(columns: dict) -> str:
    """Reference SQL for the profile of ``order_lines`` with the given column types."""
    parts = []
    for name, kind in columns.items():
        nan = f"isnan({name})" if kind == "double" else "false"
        parts.append(
            f"SELECT '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS nulls, "
            f"CAST(count(*) FILTER (WHERE {nan}) AS BIGINT) AS nans, "
            f"CAST(count(DISTINCT CASE WHEN NOT coalesce({nan}, false) THEN {name} END) AS BIGINT) AS distinct_values "
            f"FROM order_lines")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE_SQL = data_quality_profile_sql(
    {c: ("double" if c in ("discount", "sales", "profit") else "other") for c in LINE_COLUMNS + ["extract_ts"]})


def negative_fulfillment_lines(fact: DataFrame) -> DataFrame:
    """Fact lines that ship before their order date."""
    return (fact.filter(F.col("fulfillment_days") < 0)
            .select("row_id", "extract_ts", "order_id", "order_date", "ship_date", "ship_mode", "fulfillment_days"))


NEGATIVE_FULFILLMENT_LINES_SQL = FACT_SALES_CTE + """
SELECT row_id, extract_ts, order_id, order_date, ship_date, ship_mode, fulfillment_days
FROM fact_sales WHERE fulfillment_days < 0
"""


def reference_conformance(fact: DataFrame, territories: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each mismatch of a fact line against the territory and product lookups.

    Issues: 'unknown city', 'region mismatch', 'unknown sub_category',
    'category mismatch'; one output row per (line, issue) with the
    offending value.
    """
    terr = sized_broadcast(territories.select("city", F.col("region").alias("_known_region"),
                                              F.lit(True).alias("_city_known")))
    cat = sized_broadcast(catalog.select("sub_category", F.col("category").alias("_known_category"),
                                         F.lit(True).alias("_sub_known")))
    rows = (fact.select("row_id", "extract_ts", "city", "region", "sub_category", "category")
            .join(terr, "city", "left").join(cat, "sub_category", "left"))
    city_known = F.coalesce(F.col("_city_known"), F.lit(False))
    sub_known = F.coalesce(F.col("_sub_known"), F.lit(False))

    def issue(cond, label, value):
        return F.when(cond, F.struct(F.lit(label).alias("issue"), F.col(value).cast("string").alias("value")))

    issues = F.array(
        issue(~city_known, "unknown city", "city"),
        issue(city_known & ~F.col("region").eqNullSafe(F.col("_known_region")), "region mismatch", "region"),
        issue(~sub_known, "unknown sub_category", "sub_category"),
        issue(sub_known & ~F.col("category").eqNullSafe(F.col("_known_category")), "category mismatch", "category"),
    )
    found = rows.select("row_id", "extract_ts", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
    return found.select("row_id", "extract_ts", "i.issue", "i.value")


REFERENCE_CONFORMANCE_SQL = FACT_SALES_CTE + """
, joined AS (
    SELECT f.row_id, f.extract_ts, f.city, f.region, f.sub_category, f.category,
           t.city IS NOT NULL AS city_known, t.region AS known_region,
           c.sub_category IS NOT NULL AS sub_known, c.category AS known_category
    FROM fact_sales f
    LEFT JOIN territories t ON f.city = t.city
    LEFT JOIN product_catalog c ON f.sub_category = c.sub_category
)
SELECT row_id, extract_ts, 'unknown city' AS issue, city AS value FROM joined WHERE NOT city_known
UNION ALL
SELECT row_id, extract_ts, 'region mismatch', region FROM joined
 WHERE city_known AND region IS DISTINCT FROM known_region
UNION ALL
SELECT row_id, extract_ts, 'unknown sub_category', sub_category FROM joined WHERE NOT sub_known
UNION ALL
SELECT row_id, extract_ts, 'category mismatch', category FROM joined
 WHERE sub_known AND category IS DISTINCT FROM known_category
"""


def extract_latency_profile(raw: DataFrame) -> DataFrame:
    """How late raw lines reach the feed, per order month: lines, >7 days, >30 days, worst delay."""
    rows = raw.filter(F.col("order_date").isNotNull()).select(
        dates.year_month(F.col("order_date")).alias("order_ym"),
        dates.delay_days(F.col("order_date"), F.col("extract_ts")).alias("d"))
    return (rows.groupBy("order_ym")
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.count_if(F.col("d") > 7).cast("long").alias("late_lines"),
                 F.count_if(F.col("d") > 30).cast("long").alias("very_late_lines"),
                 F.max("d").cast("int").alias("max_delay_days"))
            .orderBy("order_ym"))


EXTRACT_LATENCY_PROFILE_SQL = """
WITH rows AS (
    SELECT strftime(order_date, '%Y-%m') AS order_ym,
           CAST(floor((epoch(extract_ts) - epoch(CAST(order_date AS TIMESTAMP))) / 86400) AS INTEGER) AS d
    FROM order_lines WHERE order_date IS NOT NULL
)
SELECT order_ym, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE d > 7) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE d > 30) AS BIGINT) AS very_late_lines, CAST(max(d) AS INTEGER) AS max_delay_days
FROM rows GROUP BY order_ym ORDER BY order_ym
"""


def resend_corrections(raw: DataFrame) -> DataFrame:
    """Consecutive versions of a re-sent line that differ, with old and new profit and sales.

    The lines are shuffled once, by line. Copies are dropped and versions paired with their predecessor in that order.
    """
    compared = [c for c in LINE_COLUMNS if c != "row_id"]
    versions = raw.repartition("row_id").dropDuplicates(list(COPY_KEY))
    by_arrival = Window.partitionBy("row_id").orderBy("extract_ts")
    paired = versions.select("*", *[F.lag(c).over(by_arrival).alias(f"_old_{c}") for c in [*compared, "extract_ts"]])
    prev = paired.filter(F.col("_old_extract_ts").isNotNull())
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in compared]),
                       lambda x: x.isNotNull())
    return (prev.withColumn("changed_columns", changed)
            .filter(F.size("changed_columns") > 0)
            .select("row_id", F.col("_old_extract_ts").alias("old_extract_ts"),
                    F.col("extract_ts").alias("new_extract_ts"),
                    F.col("_old_profit").alias("old_profit"), F.col("profit").alias("new_profit"),
                    F.col("_old_sales").alias("old_sales"), F.col("sales").alias("new_sales"),
                    "changed_columns"))


def _resend_sql() -> str:
    compared = [c for c in LINE_COLUMNS if c != "row_id"]
    lags = ", ".join(f"lag({c}) OVER w AS old_{c}" for c in compared + ["extract_ts"])
    flags = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in compared)
    return FACT_SALES_CTE + f"""
, paired AS (SELECT *, {lags} FROM distinct_lines WINDOW w AS (PARTITION BY row_id ORDER BY extract_ts)),
diffs AS (SELECT *, list_filter([{flags}], lambda x: x IS NOT NULL) AS changed_columns
          FROM paired WHERE old_extract_ts IS NOT NULL)
SELECT row_id, old_extract_ts, extract_ts AS new_extract_ts, old_profit, profit AS new_profit,
       old_sales, sales AS new_sales, changed_columns
FROM diffs WHERE len(changed_columns) > 0
"""


RESEND_CORRECTIONS_SQL = _resend_sql()


def returns_by_month(raw: DataFrame) -> DataFrame:
    """Returned lines per order month: distinct raw lines with negative quantity or negative sales.

    The fact-table load rejects these lines as invalid, so the dashboard's
    revenue is gross of returns; this report shows what was given back.
    Copies count once; NaN counts as missing.
    """
    returned = drop_copies(raw.filter((F.col("quantity") < 0) | (F.col("sales") < 0)))
    return (returned.groupBy(dates.year_month(F.col("order_date")).alias("order_ym"))
            .agg(F.count(F.lit(1)).cast("long").alias("return_lines"),
                 F.coalesce(F.sum(F.abs("quantity")), F.lit(0)).cast("long").alias("units_returned"),
                 F.coalesce(money(F.sum(F.abs(F.col("sales")).cast("decimal(18,4)"))), F.lit(0.0))
                 .alias("amount_returned"))
            .orderBy(F.col("order_ym").asc_nulls_first()))


def drop_copies(raw: DataFrame) -> DataFrame:
    """Raw lines with NaN read as null and exact copies collapsed."""
    return nan_to_null(raw).dropDuplicates(list(COPY_KEY))


RETURNS_BY_MONTH_SQL = FACT_SALES_CTE + """
SELECT strftime(order_date, '%Y-%m') AS order_ym, CAST(count(*) AS BIGINT) AS return_lines,
       CAST(coalesce(sum(abs(quantity)), 0) AS BIGINT) AS units_returned,
       coalesce(CAST(round(sum(CAST(abs(sales) AS DECIMAL(18,4))), 2) AS DOUBLE), 0.0) AS amount_returned
FROM distinct_lines WHERE quantity < 0 OR sales < 0
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
