"""Column expressions for `timestamp_ntz` values that are independent of the session time zone.

`timestampdiff` and `date_format` convert to the session time zone first, which shifts timestamps that
fall in a daylight-saving gap. Interval arithmetic and plain casts do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, make_dt_interval, rpad, unix_date, when

from wakeline.functions.numeric import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def days_interval(days: int | Column) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return make_dt_interval(lit(days))


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in seconds, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in fractional hours, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast(
        "double"
    ) / 3600


def microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` as an exact number of microseconds."""
    return ((as_column(end) - as_column(start)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def calendar_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def period_number(timestamp: ColumnOrName, length_days: int) -> Column:
    """Return the index of the timestamp's tumbling window of `length_days` days, counted from the Unix epoch."""
    return floor(unix_date(calendar_date(timestamp)) / length_days)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS`, appending six fractional digits unless they are all zero."""
    text = as_column(timestamp).cast("string")
    return when(
        text.contains("."), rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    ).otherwise(text)
