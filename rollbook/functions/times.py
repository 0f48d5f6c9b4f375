"""Arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


def current_day(time_zone: str = settings.TIME_ZONE) -> date:
    """Return the current date in the given time zone."""
    return datetime.now(ZoneInfo(time_zone)).date()


def timestamp_literal(dt: datetime | None) -> Column:
    """Build a UTC timestamp literal. Plain ``lit`` treats naive datetimes as system local time."""
    if dt is not None and dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt and dt.isoformat()).cast("timestamp_ntz")


def change_time_zone(ts: ColumnOrName, to_zone: str, from_zone: str = "UTC") -> Column:
    """Convert a timestamp between time zones, using the offset in effect at that instant."""
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), ts)


def local_date(utc_ts: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to a date in the given time zone."""
    return change_time_zone(utc_ts, time_zone).cast("date")


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in the given unit, rounded down."""
    duration = as_column(end) - as_column(start)
    units = F.call_function("div", duration, F.lit(unit))
    return F.when(F.lit(unit) * units > duration, units - 1).otherwise(units)


def since_epoch(utc_ts: ColumnOrName, unit: timedelta) -> Column:
    """Convert a UTC timestamp to time since the Unix epoch in the given unit, rounded down."""
    return elapsed(timestamp_literal(EPOCH), utc_ts, unit)


def start_of_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero
    )
