"""The discount bands of the margin reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, in the order their conditions are tested.
NO_DISCOUNT = "No discount"
LOW = "Low (<=15%)"
MEDIUM = "Medium (16-30%)"
HIGH = "High (>30%)"


def discount_band(discount: Column) -> Column:
    """First match wins on the stored double: = 0, <= 0.15, <= 0.30, else high.

    A negative discount is Low; 0.3000001 and 1.2 are High. A null discount
    falls to High, which the fact-table load prevents by filling it with 0.
    """
    return (F.when(discount == 0, NO_DISCOUNT)
            .when(discount <= 0.15, LOW)
            .when(discount <= 0.30, MEDIUM)
            .otherwise(HIGH))


DISCOUNT_BAND_SQL = (
    "CASE WHEN discount = 0 THEN 'No discount' "
    "WHEN discount <= 0.15 THEN 'Low (<=15%)' "
    "WHEN discount <= 0.30 THEN 'Medium (16-30%)' "
    "ELSE 'High (>30%)' END"
)
