"""Joins against the small lookup tables, broadcast only behind a size check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is sent whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def sized_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``lookup`` marked for broadcast if it holds at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows. A larger lookup is
    returned unmarked, so Spark picks a shuffled join for it.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
