"""The order-line feed as a stream, and its cleaning.

Exact copies share ``extract_ts`` and the feed arrives in ``extract_ts``
order, so copies arrive within moments of each other. The dedupe keys on
(``row_id``, ``extract_ts``) under a watermark on ``extract_ts``: its state
for a key is dropped once the watermark has passed that instant, so state
stays bounded by the lines of the last ``copy_window``.
"""

from pyspark.sql import DataFrame, SparkSession

from retail_kpi.operators import cleaning
from retail_kpi.schema import MEASURE_COLUMNS, ORDER_LINE_SCHEMA
from retail_kpi.sources.tables import nan_to_null

# How long after a line's extract instant an exact copy of it may still arrive.
COPY_WINDOW = "1 hour"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     keep_nan: bool = False) -> DataFrame:
    """Parquet files of order lines arriving in ``path``, as a stream; NaN is read as null unless ``keep_nan``."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(path)
    return lines if keep_nan else nan_to_null(lines, MEASURE_COLUMNS)


def distinct_lines(lines: DataFrame, copy_window: str = COPY_WINDOW) -> DataFrame:
    """Drop exact copies, also across micro-batches, with state bounded by ``copy_window``."""
    return lines.withWatermark("extract_ts", copy_window).dropDuplicates(list(cleaning.COPY_KEY))


def clean_stream(lines: DataFrame, copy_window: str = COPY_WINDOW) -> DataFrame:
    """The fact-table cleaning on a stream: valid lines, copies dropped, nulls filled, columns derived."""
    valid = cleaning.filter_valid_sales(lines)
    return cleaning.add_derived_columns(cleaning.fill_missing_measures(distinct_lines(valid, copy_window)))
