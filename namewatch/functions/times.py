"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_number(instant: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(instant)
    period_micros = F.lit(to_microseconds(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    hour = timedelta(hours=1)
    return F.timestamp_micros(period_number(instant, hour) * to_microseconds(hour))


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_number(instant, timedelta(days=1)).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(day, F.weekday(day))
