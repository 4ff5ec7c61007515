"""Posting date and calendar week functions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_DATE_KEY = 0


def posting_date(text: Column | str) -> Column:
    """Parse the date prefix of an ISO timestamp, ignoring its offset; null unless it is a valid yyyy-MM-dd date."""
    date_str = F.substring(text, 1, 10)
    return F.when(
        date_str.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date_str.try_cast("date")
    )


def format_iso_date(date: Column) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return date.cast("string")


def date_key(date: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key, or ``MISSING_DATE_KEY`` if it is null."""
    # Extracting year, month and day separately would make Spark evaluate the date expression three times.
    return F.coalesce(
        F.replace(format_iso_date(date), F.lit("-")).cast("int"),
        F.lit(MISSING_DATE_KEY),
    )


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks between two Mondays."""
    return (F.datediff(end, start) / 7).cast("int")
