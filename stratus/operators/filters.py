"""Row filters on observations.

Time filters compare the event time with literal bounds, so Catalyst pushes
them into the Parquet scan; when the table carries the ``yyyymm`` partition
column they also add a partition predicate, so whole months are pruned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import as_utc, day_bounds, ts_lit
from stratus.sources.tables import PARTITION_KEY


def _month_key(moment: dt.datetime) -> int:
    return moment.year * 100 + moment.month


def prune_months(df: DataFrame, low=None, high=None) -> DataFrame:
    """Add ``yyyymm`` bounds implied by an event-time range, if partitioned."""
    if PARTITION_KEY not in df.columns:
        return df
    if low is not None:
        df = df.where(F.col(PARTITION_KEY) >= _month_key(as_utc(low)))
    if high is not None:
        df = df.where(F.col(PARTITION_KEY) <= _month_key(as_utc(high)))
    return df


def for_city(df: DataFrame, city: str, column: str = "city") -> DataFrame:
    """Rows of one city, compared exactly (case-sensitive, no trimming)."""
    return df.where(F.col(column) == F.lit(city))


def since(df: DataFrame, as_of, interval: dt.timedelta, column: str = "timestamp") -> DataFrame:
    """Rows strictly after ``as_of - interval``; later rows, even future ones, pass."""
    low = as_utc(as_of) - interval
    return prune_months(df.where(F.col(column) > ts_lit(low)), low=low)


def since_yesterday(df: DataFrame, as_of, column: str = "timestamp") -> DataFrame:
    """Rows at or after 00:00 UTC of the day before ``as_of``'s UTC date."""
    day = as_utc(as_of).date() - dt.timedelta(days=1)
    low = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return prune_months(df.where(F.col(column) >= ts_lit(low)), low=low)


def between_dates(df: DataFrame, start, end, column: str = "timestamp") -> DataFrame:
    """Rows whose UTC date lies in [start, end], both inclusive."""
    low, high = day_bounds(start, end)
    if high <= low:
        return df.where(F.lit(False))
    filtered = df.where((F.col(column) >= ts_lit(low)) & (F.col(column) < ts_lit(high)))
    return prune_months(filtered, low=low, high=high - dt.timedelta(microseconds=1))


def between_instants(df: DataFrame, start, end, column: str) -> DataFrame:
    """Rows with ``start <= column < end``."""
    low, high = as_utc(start), as_utc(end)
    return df.where((F.col(column) >= ts_lit(low)) & (F.col(column) < ts_lit(high)))
