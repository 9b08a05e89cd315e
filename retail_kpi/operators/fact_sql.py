"""Reference SQL of the fact-table load, for checking the Spark plans.

Plain SQL over the table ``order_lines`` (as run by DuckDB): the same
cleaning written the simple way, comparing all 17 columns for duplicates.
Every reference query of a fact-based report starts with ``FACT_SALES_CTE``
and then reads ``fact_sales``.
"""

# NaN becomes null; exact duplicates go; invalid lines go; nulls fill; 8 columns derive.
FACT_SALES_CTE = """
WITH lines AS (
    SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_name,
           segment, region, city, category, sub_category, product_name, quantity,
           CASE WHEN NOT isnan(discount) THEN discount END AS discount,
           CASE WHEN NOT isnan(sales) THEN sales END AS sales,
           CASE WHEN NOT isnan(profit) THEN profit END AS profit,
           extract_ts
    FROM order_lines
),
distinct_lines AS (SELECT DISTINCT * FROM lines),
valid_lines AS (SELECT * FROM distinct_lines WHERE sales > 0 AND quantity >= 1),
fact_sales AS (
    SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_name,
           segment, region, city, category, sub_category, product_name, quantity,
           coalesce(discount, 0.0) AS discount, sales,
           coalesce(profit, 0.0) AS profit, extract_ts,
           CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(month(order_date) AS INTEGER) AS order_month,
           strftime(order_date, '%b') AS order_month_name,
           strftime(order_date, '%Y-%m') AS order_ym,
           'Q' || CAST(quarter(order_date) AS VARCHAR) AS order_quarter,
           CAST(ship_date - order_date AS INTEGER) AS fulfillment_days,
           round_even(coalesce(profit, 0.0) / sales * 10000.0, 0) / 10000.0 + 0.0 AS profit_margin,
           coalesce(profit, 0.0) < 0 AS is_loss
    FROM valid_lines
)
"""


def money_sql(col: str) -> str:
    """SQL for ``round(exact sum, 2)`` as a double."""
    return f"CAST(round(sum(CAST({col} AS DECIMAL(18,4))), 2) AS DOUBLE)"


def sum_sql(col: str) -> str:
    """SQL for the exact sum as an unrounded double."""
    return f"CAST(sum(CAST({col} AS DECIMAL(18,4))) AS DOUBLE)"


def round_sql(expr: str, places: int) -> str:
    """SQL for rounding a double half away from zero, as ``round_half_up`` does."""
    scale = float(10 ** places)
    return f"(round(({expr}) * {scale}) / {scale} + 0.0)"


def pct_sql(part: str, whole: str, places: int) -> str:
    """SQL for ``round(part * 100 / whole, places)``, null when whole is 0."""
    return round_sql(f"({part}) * 100.0 / NULLIF({whole}, 0)", places)


def mean_pct_sql(col: str) -> str:
    """SQL for ``round(mean(col) * 100, 2)`` with an exact sum."""
    mean = f"CAST(sum(CAST({col} AS DECIMAL(18,4))) AS DOUBLE) / NULLIF(CAST(count({col}) AS DOUBLE), 0)"
    return round_sql(f"({mean}) * 100.0", 2)

# Reference SQL of the cleaned fact rows themselves.
FACT_SALES_SQL = FACT_SALES_CTE + "SELECT * FROM fact_sales"
