"""Writers for order lines as delimited text."""

from pyspark.sql import DataFrame


def write_sales_csv(lines: DataFrame, path: str) -> None:
    """Write order lines as a folder of CSV part files with a header, ISO dates and doubled quotes."""
    (lines.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("dateFormat", "yyyy-MM-dd").option("emptyValue", "").csv(path))
