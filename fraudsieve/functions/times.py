"""Device clock readings, written ``dd-MM-yyyy HH:mm`` in UTC.

The text is taken apart by position instead of with a datetime pattern, so results depend on
neither the session's time zone nor its parser policy nor ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_sub,
    dayofweek,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from fraudsieve.functions.columns import ColumnOrName, as_column

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR
MICROS_PER_MINUTE = 60_000_000

_STARTS_WITH_DATE = r"\A\d\d-\d\d-(?!0000)\d{4}"
_ENDS_WITH_TIME = r"\A.{10} (?:[01]\d|2[0-3]):[0-5]\d\z"


def event_date(clock: ColumnOrName = "timestamp") -> Column:
    """The date in the first ten characters, if it is real and zero-padded."""
    clock = as_column(clock)
    iso = concat_ws("-", clock.substr(7, 4), clock.substr(4, 2), clock.substr(1, 2))
    return when(clock.rlike(_STARTS_WITH_DATE), iso.try_cast("date"))


def event_minute(clock: ColumnOrName = "timestamp") -> Column:
    """Minutes since 1970, if the whole text is a real, zero-padded date and time."""
    clock = as_column(clock)
    minutes = (
        unix_date(event_date(clock)).cast("bigint") * MINUTES_PER_DAY
        + clock.substr(12, 2).try_cast("int") * MINUTES_PER_HOUR
        + clock.substr(15, 2).try_cast("int")
    )
    return when(clock.rlike(_ENDS_WITH_TIME), minutes)


def event_time(clock: ColumnOrName = "timestamp") -> Column:
    """The reading as an instant."""
    return epoch_minute_to_timestamp(event_minute(clock))


def hour_of_day(clock: ColumnOrName = "timestamp") -> Column:
    """The hour, 0 to 23. It needs both a readable date and a readable time."""
    return (pmod(event_minute(clock), MINUTES_PER_DAY) / MINUTES_PER_HOUR).cast("int")


def day_of_week(clock: ColumnOrName = "timestamp") -> Column:
    """The weekday, from Sunday 1 to Saturday 7. It needs only a readable date."""
    return dayofweek(event_date(clock))


def week_start(date: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return date_sub(date, weekday(date))


def epoch_minute_to_timestamp(minute: ColumnOrName) -> Column:
    """The instant at which a minute since 1970 begins."""
    return timestamp_micros(as_column(minute) * MICROS_PER_MINUTE)


def timestamp_to_epoch_minute(instant: ColumnOrName) -> Column:
    """The minute since 1970 that an instant falls in."""
    micros = unix_micros(instant)
    return call_function(
        "div", micros - pmod(micros, MICROS_PER_MINUTE), lit(MICROS_PER_MINUTE)
    )
