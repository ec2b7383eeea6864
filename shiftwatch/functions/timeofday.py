"""Clock-time parsing and wall-clock arithmetic as Spark column expressions.

Wall-clock values are ``timestamp_ntz``. Field extraction on ``timestamp_ntz``
does not depend on the session time zone, so these expressions give the same
result in any session.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftwatch.config import DAY_US, HOUR_US

# A well-formed opening time: exactly HH:MM:SS with hours 00-24, no blanks.
CLOCK_TIME_PATTERN = r"^([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]\z"
# Latest clock time allowed; '24:00:00' means midnight at the end of the day.
LATEST_CLOCK_TIME = "24:00:00"


def is_clock_time(c: Column) -> Column:
    """True when ``c`` is a well-formed 'HH:MM:SS' not above '24:00:00'; False for NULL."""
    ok = c.rlike(CLOCK_TIME_PATTERN) & (c <= F.lit(LATEST_CLOCK_TIME))
    return F.coalesce(ok, F.lit(False))


def clock_time_us(c: Column) -> Column:
    """Microseconds since midnight of a well-formed 'HH:MM:SS' string (NULL otherwise)."""
    secs = (
        F.substring(c, 1, 2).cast("long") * 3600
        + F.substring(c, 4, 2).cast("long") * 60
        + F.substring(c, 7, 2).cast("long")
    )
    return F.when(is_clock_time(c), secs * 1_000_000)


def time_of_day_us(ts: Column) -> Column:
    """Microseconds since the wall-clock midnight of a ``timestamp_ntz``."""
    seconds = F.date_part(F.lit("SECOND"), ts)  # decimal(8,6): seconds with fraction
    return (
        F.hour(ts).cast("long") * HOUR_US
        + F.minute(ts).cast("long") * 60_000_000
        + (seconds * 1_000_000).cast("long")
    )


def add_us(ts: Column, us: Column | int) -> Column:
    """``ts`` plus ``us`` microseconds, for ``timestamp_ntz`` values."""
    us_col = us if isinstance(us, Column) else F.lit(us)
    return ts + F.make_dt_interval(secs=us_col.cast("decimal(20,0)") / 1_000_000)


def diff_us(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds for two ``timestamp_ntz`` values.

    Uses whole days between the dates plus the difference of the times of day,
    which never passes through the session time zone.
    """
    days = F.datediff(F.to_date(later), F.to_date(earlier)).cast("long")
    return days * DAY_US + time_of_day_us(later) - time_of_day_us(earlier)


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the whole hour, for ``timestamp_ntz`` values."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def day_start(ts: Column) -> Column:
    """Midnight of the date of ``ts`` as ``timestamp_ntz``."""
    return F.to_date(ts).cast("timestamp_ntz")


EPOCH = "1970-01-01 00:00:00"


def epoch_us(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` read as UTC."""
    return diff_us(ts, F.lit(EPOCH).cast("timestamp_ntz"))


def instant_of_utc(ts: Column) -> Column:
    """The ``timestamp`` instant of a UTC wall-clock ``timestamp_ntz`` (any session zone)."""
    return F.timestamp_micros(epoch_us(ts))


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock ``timestamp_ntz`` of a ``timestamp`` instant (any session zone)."""
    return add_us(F.lit(EPOCH).cast("timestamp_ntz"), F.unix_micros(instant))
