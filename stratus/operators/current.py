"""Current weather: latest readings per city, fresh-reading snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import hour_start
from stratus.operators.filters import for_city, since
from stratus.operators.latest import latest_per_key
from stratus.schemas import CURRENT_WEATHER_NAMES, RAW_NAMES, SNAPSHOT_NAMES

FRESH = dt.timedelta(hours=1)


def _current_columns(latest: DataFrame) -> DataFrame:
    return latest.withColumnRenamed("timestamp", "observation_time").select(*CURRENT_WEATHER_NAMES)


def latest_per_city(obs: DataFrame) -> DataFrame:
    """Each city's latest reading however old, in the current-weather shape."""
    return _current_columns(latest_per_key(obs.select(*RAW_NAMES), ["city"], columns=RAW_NAMES))


def current_all_cities(obs: DataFrame, as_of) -> DataFrame:
    """Latest reading of every city that reported within the hour before ``as_of``."""
    return latest_per_city(since(obs, as_of, FRESH))


def current_weather(obs: DataFrame, as_of, city: str | None = None) -> DataFrame:
    """One city's latest reading ever (no freshness filter), or, when
    ``city`` is null or empty, every fresh city."""
    if not city:
        return current_all_cities(obs, as_of)
    return latest_per_city(for_city(obs, city))


def _snapshot_columns(df: DataFrame) -> list:
    return [
        F.col("temperature").alias("current_temp"),
        F.col("humidity").alias("current_humidity"),
        F.col("pressure").alias("current_pressure"),
        F.col("wind_speed").alias("current_wind_speed"),
        F.col("timestamp").alias("last_updated"),
    ]


def current_snapshot(insert: DataFrame, as_of) -> DataFrame:
    """Snapshot of one insert: per city, its latest reading that is fresh at
    ``as_of``, among the inserted rows only."""
    fresh = since(insert.select(*RAW_NAMES), as_of, FRESH)
    latest = latest_per_key(fresh, ["city"], columns=RAW_NAMES)
    return latest.select("city", *_snapshot_columns(latest))


def snapshots_per_insert(obs: DataFrame) -> DataFrame:
    """The snapshot log hourly inserts append: for each UTC hour of
    ``ingested_at``, the snapshot of that hour's rows as of the hour's end.

    A row is fresh for its own insert when its event time is after the
    insert hour's start. ``insert_hour`` identifies the insert.
    """
    tagged = obs.select(*RAW_NAMES).withColumn("insert_hour", hour_start(F.col("ingested_at")))
    fresh = tagged.where(F.col("timestamp") > F.col("insert_hour"))
    # (insert hour, city) keys grow with the data: use the grouped plan.
    latest = latest_per_key(fresh, ["insert_hour", "city"], columns=["insert_hour", *RAW_NAMES], key_limit=0)
    return latest.select("insert_hour", "city", *_snapshot_columns(latest))


def current_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per city, the snapshot with the greatest ``last_updated``; on ties,
    the one appended by the latest insert."""
    ranked = F.struct("last_updated", "insert_hour", *SNAPSHOT_NAMES[1:-1])
    best = snapshots.groupBy("city").agg(F.max(ranked).alias("_best"))
    return best.select("city", *[F.col(f"_best.{c}").alias(c) for c in SNAPSHOT_NAMES[1:]])
