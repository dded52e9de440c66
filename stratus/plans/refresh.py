"""Bring the daily history and the hourly rollup up to date after an insert.

Only the cities and UTC dates that the insert touched are computed again, from all their rows stored by
then, and stored as a part of the table. For each day the newest part counts, so all other days stay as they are and a
refresh that is repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.time import as_utc, ts_lit, utc_date
from stratus.operators.daily import history_table
from stratus.operators.filters import between_dates, between_instants
from stratus.operators.joins import broadcast_if_small
from stratus.operators.rollups import hourly_rollup
from stratus.plans import parts

HISTORY_SCHEMA = ("city string, date date, avg_temp double, min_temp double, max_temp double, total_precipitation double, "
                  "avg_humidity double, avg_wind_speed double, sunrise_time timestamp, sunset_time timestamp, weather_conditions string, "
                  "days_with_rain int, days_with_snow int, days_with_storm int, updated_at timestamp")
ROLLUP_SCHEMA = ("city string, date date, hour int, avg_temperature double, avg_humidity double, total_precipitation double, "
                 "wind_speed_avg double, weather_conditions array<string>, record_count long, created_at timestamp")
#: A day is replaced as a whole in both tables.
DAY = ["city", "date"]


def rows_of_touched_days(obs: DataFrame, batch_start, batch_end) -> DataFrame:
    """All rows stored before ``batch_end`` of the (city, UTC date) pairs that the insert touched.

    The insert is what was written in [batch_start, batch_end). The span of its dates goes to the scan as a
    time range, so months that it did not touch are not read.
    """
    day = utc_date(F.col("timestamp"))
    touched = between_instants(obs, batch_start, batch_end, "ingested_at").select("city", day.alias("date")).distinct().checkpoint(eager=True)
    span = touched.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    stored = obs.where(F.col("ingested_at") < ts_lit(batch_end))
    if span.first is None:
        return stored.where(F.lit(False))
    pairs = broadcast_if_small(touched.select(F.col("city").alias("_city"), F.col("date").alias("_date")))
    return between_dates(stored, span.first, span.last).join(
        pairs, F.col("city").eqNullSafe(F.col("_city")) & (day == F.col("_date")), "left_semi")


def refresh_aggregates(obs: DataFrame, batch_start, batch_end, history_path: str, rollup_path: str) -> DataFrame:
    """Refresh both tables after one insert; returns the history rows it replaced."""
    spark = obs.sparkSession
    rows = rows_of_touched_days(obs, batch_start, batch_end)
    part = int(as_utc(batch_end).timestamp() * 1_000_000)
    parts.write_part(history_table(rows, batch_end), history_path, part)
    parts.write_part(hourly_rollup(rows, batch_end), rollup_path, part)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{history_path}/parts/{parts.PART}={part}")


def newest_days(rows: DataFrame) -> DataFrame:
    """Of each (city, date) the rows of its newest part."""
    newest = rows.groupBy(*DAY).agg(F.max(parts.PART).alias("_newest")).select(
        F.col("city").alias("_city"), F.col("date").alias("_date"), "_newest")
    return rows.join(newest, F.col("city").eqNullSafe(F.col("_city")) & (F.col("date") == F.col("_date"))
                     & (F.col(parts.PART) == F.col("_newest"))).drop("_city", "_date", "_newest")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return newest_days(parts.read_parts(spark, path, HISTORY_SCHEMA)).drop(parts.PART)


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return newest_days(parts.read_parts(spark, path, ROLLUP_SCHEMA)).drop(parts.PART)


def compact_aggregates(spark: SparkSession, history_path: str, rollup_path: str) -> None:
    """Drop days that newer parts replaced; to be called between refreshes."""
    parts.compact(spark, history_path, HISTORY_SCHEMA, newest_days)
    parts.compact(spark, rollup_path, ROLLUP_SCHEMA, newest_days)
