"""UTC calendar helpers that do not depend on the session time zone.

Every grouping by day or hour in this package means the UTC day or hour of
an instant. These expressions derive it from epoch seconds, so results are
the same whatever ``spark.sql.session.timeZone`` a caller's session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
SECONDS_PER_DAY = 86400


def as_utc(value) -> dt.datetime:
    """A Python value (datetime, date or ISO text) as an aware UTC datetime.

    Naive datetimes and zone-less text are taken to be UTC already.
    """
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def as_date(value) -> dt.date:
    """A Python value (date, datetime or ISO text) as a calendar date."""
    if isinstance(value, dt.datetime):
        return as_utc(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def ts_lit(value) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(as_utc(value))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of an instant."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def hour_start(ts: Column) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def year_month(ts: Column) -> Column:
    """Partition key year * 100 + month of the UTC date of an instant."""
    day = utc_date(ts)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def plus_years(ts: Column, years: int) -> Column:
    """Add calendar years to an instant, keeping the UTC time of day.

    Month and day are kept, except that 29 February becomes 28 February when
    the target year is not a leap year.
    """
    day = F.lit(SECONDS_PER_DAY * 1_000_000)
    time_of_day = F.pmod(F.unix_micros(ts), day)
    shifted_day = F.add_months(utc_date(ts), 12 * years)
    return F.timestamp_micros(F.unix_date(shifted_day).cast("long") * day + time_of_day)


def shift_years(value, years: int) -> dt.datetime:
    """Python twin of :func:`plus_years` for literals (negative years allowed)."""
    moment = as_utc(value)
    year = moment.year + years
    day = moment.day
    if moment.month == 2 and day == 29 and not _is_leap(year):
        day = 28
    return moment.replace(year=year, day=day)


def _is_leap(year: int) -> bool:
    return year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)


def day_bounds(start, end) -> tuple[dt.datetime, dt.datetime]:
    """Instants [start 00:00, end + 1 day 00:00) covering two inclusive UTC dates."""
    first = as_date(start)
    last = as_date(end)
    low = dt.datetime(first.year, first.month, first.day, tzinfo=UTC)
    high = dt.datetime(last.year, last.month, last.day, tzinfo=UTC) + dt.timedelta(days=1)
    return low, high


#: Seconds from the epoch whose microseconds still fit into a timestamp.
_EPOCH_SECONDS = 9_223_372_036_854


def epoch_time(seconds: Column) -> Column:
    """The instant so many seconds after the epoch; null where no timestamp can hold it."""
    return F.when(seconds.between(-_EPOCH_SECONDS, _EPOCH_SECONDS), F.timestamp_seconds(seconds))


def parse_event_time(text: Column) -> Column:
    """Event time written as ISO-8601 text or as integer epoch seconds; anything else gives null."""
    trimmed = F.trim(text)
    seconds = F.when(trimmed.rlike(r"^-?\d+$"), trimmed.try_cast("long"))
    return F.coalesce(epoch_time(seconds), parse_iso_time(text))


def parse_iso_time(text: Column) -> Column:
    """Event time written as ISO-8601 text.

    Accepts a ``T`` or a space between date and time, a ``Z`` or a numeric
    offset, or no zone at all (taken as UTC). Anything else gives null, a
    time of day without a date included.
    """
    trimmed = F.trim(text)
    has_zone = trimmed.rlike(r"[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?\s*([Zz]|[+-]\d{2}(:?\d{2})?)$")
    zoned = F.when(has_zone, trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(trimmed.rlike(r"^\d{4}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(zoned))
