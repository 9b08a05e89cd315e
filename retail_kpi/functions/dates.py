"""Calendar parts of the order date and feed delays, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_year(d: Column) -> Column:
    return F.year(d)


def order_month(d: Column) -> Column:
    return F.month(d)


def month_name(d: Column) -> Column:
    """English three-letter month name, 'Jan'..'Dec'."""
    return F.date_format(d, "MMM")


def year_month(d: Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(d, "yyyy-MM")


def quarter_label(d: Column) -> Column:
    """'Q1'..'Q4', null for a null date."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def day_lag(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later``; may be negative."""
    return F.datediff(later, earlier)


def delay_days(order_date: Column, extract_ts: Column) -> Column:
    """Whole days from ``order_date`` at 00:00 UTC to the instant ``extract_ts``, rounded down.

    Uses epoch seconds so the result does not depend on the session time zone.
    """
    seconds = F.unix_seconds(extract_ts) - F.unix_date(order_date).cast("long") * F.lit(86400)
    return F.floor(seconds / F.lit(86400)).cast("int")


def iso_weekday(d: Column) -> Column:
    """ISO day of week, 1 Monday .. 7 Sunday."""
    return F.weekday(d) + F.lit(1)


def utc_date(instant: Column) -> Column:
    """The calendar date of an instant in UTC, whatever the session time zone is."""
    seconds = F.unix_seconds(instant)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / F.lit(86400)).cast("int"))
