"""Calendar periods in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_quarter(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC quarter."""
    return trunc(utc_date(timestamp), "quarter")
