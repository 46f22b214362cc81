"""Calendar expressions for date and ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.columns import ColumnOrName, column, translate

GRANULARITIES = ("DAY", "WEEK", "MONTH")
SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}

# 1970-01-05, the first Monday after the Unix epoch, in epoch days.
_FIRST_MONDAY_EPOCH_DAY = 4


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_time_range(time: ColumnOrName, start: date | None, end: date | None) -> Column:
    """Check ``start <= time < end``, comparing the column directly to allow predicate pushdown."""
    after_start = column(time) >= timestamp_ntz_literal(start) if start else F.lit(True)
    return (
        after_start & (column(time) < timestamp_ntz_literal(end))
        if end
        else after_start
    )


def is_known_as_of(time: ColumnOrName, as_of: datetime | None) -> Column:
    """Check whether ``time`` is at or before ``as_of``; always true if ``as_of`` is None."""
    return column(time) <= timestamp_ntz_literal(as_of) if as_of else F.lit(True)


def in_lookback_window(
    time: ColumnOrName, as_of: datetime | None, days: float
) -> Column:
    """Check whether ``time`` is within the lookback window of ``days`` days ending at ``as_of``, inclusive."""
    return in_time_range(
        time, (as_of or AS_OF) - timedelta(days=days), None
    ) & is_known_as_of(time, as_of)


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(time).cast("date")


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def bucket_start(time: ColumnOrName, granularity: str) -> Column:
    """Truncate a timestamp to the first date of its day, week or month. Weeks start on Monday."""
    if granularity.upper() not in GRANULARITIES:
        raise ValueError(
            f"granularity must be one of {', '.join(GRANULARITIES)}, not {granularity!r}"
        )
    return (
        day_of(time)
        if granularity.upper() == "DAY"
        else F.trunc(day_of(time), granularity)
    )


def floor_minutes(time: ColumnOrName, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    minute_of_day = F.hour(time) * 60 + F.minute(time)
    midnight = day_of(time).cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)


def floor_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return floor_minutes(time, 60)


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, dropping fractional seconds."""
    days = F.unix_date(day_of(time)).cast("bigint")
    return days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def duration_seconds(text: ColumnOrName) -> Column:
    """Parse a duration such as ``5 minutes`` or ``1 Hour`` into seconds; null for any other format."""
    pattern = rf"(?i)\A([0-9]+) ({'|'.join(SECONDS_PER_UNIT)})s?\z"
    count = F.regexp_extract(text, pattern, 1).try_cast("bigint")
    return F.try_multiply(
        count, translate(F.lower(F.regexp_extract(text, pattern, 2)), SECONDS_PER_UNIT)
    )


def is_weekday(day: ColumnOrName) -> Column:
    """Check whether the date falls on Monday through Friday."""
    return F.weekday(day) < 5


def weekday_number(day: ColumnOrName) -> Column:
    """Return a sequential day index that skips weekends. Saturday and Sunday map to the preceding Friday."""
    weeks = F.floor((F.unix_date(day) - _FIRST_MONDAY_EPOCH_DAY) / 7)
    return (weeks * 5 + F.least(F.weekday(day), F.lit(4))).cast("int")


def add_weekdays(day: ColumnOrName, count: int) -> Column:
    """Add ``count`` weekdays (Monday through Friday) to a date."""
    index = weekday_number(day) + count
    return F.date_from_unix_date(
        (F.floor(index / 5) * 7 + F.pmod(index, 5) + _FIRST_MONDAY_EPOCH_DAY).cast(
            "int"
        )
    )
