"""Column lists and Spark schemas of the order-line feed and the fact table."""

from pyspark.sql import types as T

# The 16 business columns of an order line, in table order.
LINE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_name", "segment", "region", "city", "category",
    "sub_category", "product_name", "quantity", "discount", "sales", "profit",
]

# Stored order lines carry the delivery instant as a 17th column.
ORDER_LINE_COLUMNS = LINE_COLUMNS + ["extract_ts"]

# Columns the fact-table load derives, in output order.
DERIVED_COLUMNS = [
    "order_year", "order_month", "order_month_name", "order_ym",
    "order_quarter", "fulfillment_days", "profit_margin", "is_loss",
]

FACT_COLUMNS = ORDER_LINE_COLUMNS + DERIVED_COLUMNS

LINE_TYPES = {
    "row_id": T.LongType(),
    "order_id": T.StringType(),
    "order_date": T.DateType(),
    "ship_date": T.DateType(),
    "ship_mode": T.StringType(),
    "customer_name": T.StringType(),
    "segment": T.StringType(),
    "region": T.StringType(),
    "city": T.StringType(),
    "category": T.StringType(),
    "sub_category": T.StringType(),
    "product_name": T.StringType(),
    "quantity": T.IntegerType(),
    "discount": T.DoubleType(),
    "sales": T.DoubleType(),
    "profit": T.DoubleType(),
    "extract_ts": T.TimestampType(),
}

DERIVED_TYPES = {
    "order_year": T.IntegerType(),
    "order_month": T.IntegerType(),
    "order_month_name": T.StringType(),
    "order_ym": T.StringType(),
    "order_quarter": T.StringType(),
    "fulfillment_days": T.IntegerType(),
    "profit_margin": T.DoubleType(),
    "is_loss": T.BooleanType(),
}

MEASURE_COLUMNS = ["discount", "sales", "profit"]


def struct_of(columns, types):
    """A nullable StructType for ``columns`` taking types from ``types``."""
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


ORDER_LINE_SCHEMA = struct_of(ORDER_LINE_COLUMNS, LINE_TYPES)
LINE_SCHEMA = struct_of(LINE_COLUMNS, LINE_TYPES)
FACT_SCHEMA = struct_of(FACT_COLUMNS, {**LINE_TYPES, **DERIVED_TYPES})
