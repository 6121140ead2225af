"""UTC date and time arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

_EPOCH_WEEKDAY = 3  # 1970-01-01 was a Thursday (Monday = 0).


def period_start(epoch_seconds: Column, period_seconds: int) -> Column:
    """Truncate ``epoch_seconds`` to the start of its epoch-aligned period of length ``period_seconds``."""
    return epoch_seconds - F.pmod(epoch_seconds, period_seconds)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int"))


def monday_of(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.pmod(F.unix_date(date) + _EPOCH_WEEKDAY, 7))


def duration_seconds(start_column: str, end_column: str) -> Column:
    """Return the seconds between two columns, or null if either is null or the duration is negative."""
    seconds = F.col(end_column) - F.col(start_column)
    return F.when(seconds >= 0, seconds)
