"""Exact money sums and the rounding rules of the KPI reports.

Money columns hold doubles with two decimals. Summing doubles gives results
that change with the partitioning, so every sum here is taken over a
DECIMAL cast of the stored value, which is exact and order independent, and
only the final figure is turned back into a double.

Two rounding rules are used:

* report figures round half away from zero (``round_half_up``);
* the per-line margin rounds to 4 places with ties to even, computed as
  ``rint(x * 1e4) / 1e4`` on the double, the way array libraries round.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scale of the exact sum: 4 places keeps every 2-place value exact and
# leaves room for 4-place fractions such as the line margin.
MONEY = T.DecimalType(18, 4)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c) -> Column:
    """Exact sum of a money column, as a DECIMAL (null over no values)."""
    return F.sum(_col(c).cast(MONEY))


def money(c, places: int = 2) -> Column:
    """A DECIMAL sum rounded half away from zero, as a double."""
    return F.round(_col(c), places).cast(T.DoubleType())


def to_double(c) -> Column:
    """A DECIMAL sum as an unrounded double."""
    return _col(c).cast(T.DoubleType())


def round_half_up(x, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    Computed as ``round(x * 10^p) / 10^p`` so that the result is the same
    double other SQL engines produce for the same expression.
    """
    scale = float(10 ** places)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def pct(part, whole, places: int) -> Column:
    """``round(part * 100 / whole, places)`` over two exact sums; null when whole is 0 or null."""
    ratio = F.try_divide(to_double(part) * F.lit(100.0), to_double(whole))
    return round_half_up(ratio, places)


def ratio(part, whole) -> Column:
    """Unrounded ``part / whole`` of two exact sums; null when whole is 0 or null."""
    return F.try_divide(to_double(part), to_double(whole))


def margin_4(profit, sales) -> Column:
    """Per-line margin ``profit / sales`` rounded to 4 places, ties to even.

    ``rint`` rounds ties to even; adding 0.0 turns a negative zero into 0.0.
    """
    return F.rint(F.try_divide(_col(profit), _col(sales)) * F.lit(10000.0)) / F.lit(10000.0) + F.lit(0.0)


def mean_pct(c) -> Column:
    """``round(mean(c) * 100, 2)`` for a 4-place fraction, with an exact sum."""
    mean = F.try_divide(F.sum(_col(c).cast(MONEY)).cast(T.DoubleType()),
                        F.count(_col(c)).cast(T.DoubleType()))
    return round_half_up(mean * F.lit(100.0), 2)
