"""Clean raw order lines into the ``fact_sales`` rows.

The load runs, in order: drop exact duplicates, keep valid lines
(``sales > 0 AND quantity >= 1``; a missing value fails), fill missing
``discount`` and ``profit`` with 0.0, then derive the date parts, the
fulfilment lag, the 4-place margin and the loss flag.

Scale notes. Exact copies of a line share its copy key (``row_id`` and
``extract_ts`` for the stored feed), and copies are equal in every column.
So the dedupe groups on that two-column key instead of on all 17 columns:
the shuffle hashes two values, and Catalyst prunes every column a query
does not read out of that shuffle. For the same reason the validity filter
may run before the dedupe (all copies of a line pass or fail together),
which shrinks the shuffle and lets the filter sit right on the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_kpi.functions import dates
from retail_kpi.functions.money import margin_4
from retail_kpi.operators.fact_sql import FACT_SALES_CTE
from retail_kpi.schema import DERIVED_COLUMNS, MEASURE_COLUMNS
from retail_kpi.sources.tables import nan_to_null

# Columns that identify exact copies in the stored order-line feed.
COPY_KEY = ("row_id", "extract_ts")


def drop_exact_duplicates(df: DataFrame, copy_key=COPY_KEY) -> DataFrame:
    """Keep one row of each set of exact copies; nulls compare equal.

    ``copy_key`` names columns on which copies, and only copies, agree; with
    ``None`` every column is compared.
    """
    if copy_key is None:
        return df.dropDuplicates()
    return df.dropDuplicates(list(copy_key))


def is_valid() -> Column:
    """``sales > 0 AND quantity >= 1`` with a missing value failing; a NaN sale counts as missing."""
    sales = F.col("sales")
    return F.coalesce((sales > 0) & ~F.isnan(sales) & (F.col("quantity") >= 1), F.lit(False))


def filter_valid_sales(df: DataFrame) -> DataFrame:
    """Keep lines with positive sales and at least one unit (a missing or NaN value fails).

    Written as a plain conjunction on the stored columns so Catalyst can
    push the bounds into the Parquet scan.
    """
    sales = F.col("sales")
    return df.filter((sales > 0) & ~F.isnan(sales) & (F.col("quantity") >= 1))


def fill_missing_measures(df: DataFrame) -> DataFrame:
    """Missing ``discount`` and ``profit`` become 0.0."""
    return df.fillna(0.0, subset=[c for c in ("discount", "profit") if c in df.columns])


def derived_columns() -> dict:
    """The 8 derived fact columns as expressions over the cleaned line."""
    d = F.col("order_date")
    return {
        "order_year": dates.order_year(d),
        "order_month": dates.order_month(d),
        "order_month_name": dates.month_name(d),
        "order_ym": dates.year_month(d),
        "order_quarter": dates.quarter_label(d),
        "fulfillment_days": dates.day_lag(F.col("ship_date"), d),
        "profit_margin": margin_4(F.col("profit"), F.col("sales")),
        "is_loss": F.col("profit") < 0,
    }


def add_date_parts(df: DataFrame) -> DataFrame:
    """Append order_year, order_month, order_month_name, order_ym and order_quarter."""
    exprs = derived_columns()
    return df.withColumns({c: exprs[c] for c in DERIVED_COLUMNS[:5]})


def add_fulfillment_days(df: DataFrame) -> DataFrame:
    """Append days from order to shipment (null when either date is missing, negative kept)."""
    return df.withColumn("fulfillment_days", derived_columns()["fulfillment_days"])


def add_profit_margin(df: DataFrame) -> DataFrame:
    """Append profit / sales rounded to 4 places, ties to even."""
    return df.withColumn("profit_margin", derived_columns()["profit_margin"])


def add_loss_flag(df: DataFrame) -> DataFrame:
    """Append is_loss = profit < 0."""
    return df.withColumn("is_loss", derived_columns()["is_loss"])


def add_derived_columns(df: DataFrame) -> DataFrame:
    """Append the derived columns, after the existing ones, whose inputs ``df`` has."""
    exprs, present = derived_columns(), set(df.columns)
    inputs = {"fulfillment_days": {"ship_date", "order_date"}, "profit_margin": {"profit", "sales"}, "is_loss": {"profit"}}
    return df.select("*", *[exprs[c].alias(c) for c in DERIVED_COLUMNS if inputs.get(c, {"order_date"}) <= present])


def build_fact(raw: DataFrame, copy_key=COPY_KEY, where: Column | None = None, columns: list | None = None) -> DataFrame:
    """Raw order lines → fact rows: the input columns unchanged, then the 8 derived ones.

    NaN in a measure counts as missing. Text passes byte for byte. ``where``
    optionally keeps only lines meeting a condition on their stored values;
    copies share those values, so it runs before the dedupe and shrinks its
    shuffle (Catalyst cannot move it there by itself).

    ``columns`` names the stored columns that the caller reads; the result has the copy key, these, and what
    derives from them. Copies are then dropped by comparing exactly these columns, which
    Spark does by hashing. Keeping the first value of a text column for each key would
    sort the lines before and after the shuffle.
    """
    lines = raw if where is None else raw.filter(where)
    valid = nan_to_null(filter_valid_sales(lines), MEASURE_COLUMNS)
    if columns is None:
        # Shuffled first, whole lines are sorted once. Looking for copies in each task before the shuffle would sort, and spill, all of them twice.
        distinct = drop_exact_duplicates(valid.repartition(*copy_key) if copy_key else valid, copy_key)
    else:
        distinct = valid.select(*dict.fromkeys([*(copy_key or raw.columns), *columns])).distinct()
    return add_derived_columns(fill_missing_measures(distinct))


def cleaning_report(raw: DataFrame, copy_key=COPY_KEY) -> DataFrame:
    """One row: rows_in, rows_out, rows_dropped, duplicate_rows, invalid_rows.

    One shuffle on the copy key counts each set of copies and its validity,
    then a global sum of those per-set figures.
    """
    lines = nan_to_null(raw, MEASURE_COLUMNS)
    key = list(copy_key) if copy_key is not None else lines.columns
    sets = (lines.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n"), F.first(is_valid()).alias("valid")))
    totals = sets.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_in"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_if(~F.col("valid")).cast("long").alias("invalid_rows"),
    )
    return totals.select(
        "rows_in",
        (F.col("distinct_rows") - F.col("invalid_rows")).alias("rows_out"),
        (F.col("rows_in") - F.col("distinct_rows") + F.col("invalid_rows")).alias("rows_dropped"),
        (F.col("rows_in") - F.col("distinct_rows")).alias("duplicate_rows"),
        "invalid_rows",
    )


def invalid_reason() -> Column:
    """Why a line fails validation: the first of four reasons that applies."""
    return (F.when(F.col("sales").isNull() | F.isnan("sales"), "sales missing")
            .when(F.col("sales") <= 0, "sales not positive")
            .when(F.col("quantity").isNull(), "quantity missing")
            .when(F.col("quantity") < 1, "quantity below 1"))


def quarantine_invalid_lines(raw: DataFrame, copy_key=COPY_KEY) -> DataFrame:
    """Distinct lines the load rejects, unchanged (NaN shown as null), with a ``reason``."""
    lines = nan_to_null(raw, MEASURE_COLUMNS)
    rejected = lines.filter(~is_valid())
    return drop_exact_duplicates(rejected, copy_key).withColumn("reason", invalid_reason())


CLEANING_REPORT_SQL = FACT_SALES_CTE + """
, counts AS (
    SELECT (SELECT count(*) FROM lines) AS rows_in,
           (SELECT count(*) FROM distinct_lines) AS distinct_rows,
           (SELECT count(*) FROM distinct_lines WHERE NOT coalesce(sales > 0 AND quantity >= 1, false)) AS invalid_rows
)
SELECT CAST(rows_in AS BIGINT) AS rows_in, CAST(distinct_rows - invalid_rows AS BIGINT) AS rows_out,
       CAST(rows_in - distinct_rows + invalid_rows AS BIGINT) AS rows_dropped,
       CAST(rows_in - distinct_rows AS BIGINT) AS duplicate_rows, CAST(invalid_rows AS BIGINT) AS invalid_rows
FROM counts
"""

QUARANTINE_INVALID_LINES_SQL = FACT_SALES_CTE + """
SELECT *, CASE WHEN sales IS NULL THEN 'sales missing' WHEN sales <= 0 THEN 'sales not positive'
               WHEN quantity IS NULL THEN 'quantity missing' WHEN quantity < 1 THEN 'quantity below 1' END AS reason
FROM distinct_lines WHERE NOT coalesce(sales > 0 AND quantity >= 1, false)
"""
