"""Hourly rollups and their merge.

A rollup row per (city, UTC date, UTC hour) keeps means, the sorted distinct
conditions and a row count. Rollups of separate inserts merge into the
rollup of all rows: counts add, means combine weighted by count, condition
sets unite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import hour_start, ts_lit, utc_date, utc_hour
from stratus.schemas import HOURLY_ROLLUP_NAMES

ROLLUP_KEYS = ["city", "date", "hour"]


def _rollup_measures() -> list:
    return [
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.lit(0.0).alias("total_precipitation"),
        F.avg("wind_speed").alias("wind_speed_avg"),
        F.sort_array(F.collect_set("weather_description")).alias("weather_conditions"),
        F.count("*").alias("record_count"),
    ]


def _with_hour_keys(obs: DataFrame) -> DataFrame:
    ts = F.col("timestamp")
    return obs.withColumns({"date": utc_date(ts), "hour": utc_hour(ts)})


def hourly_rollup(obs: DataFrame, created_at) -> DataFrame:
    """One rollup row per (city, UTC date, UTC hour) of the given rows."""
    return (_with_hour_keys(obs).groupBy(*ROLLUP_KEYS).agg(*_rollup_measures())
            .withColumn("created_at", ts_lit(created_at))
            .select(*HOURLY_ROLLUP_NAMES))


def rollups_per_insert(obs: DataFrame) -> DataFrame:
    """The rollup each hourly insert adds: rows grouped by the UTC hour of
    ``ingested_at`` and rolled up on their own, stamped at the hour's end.

    Rows combine on each task before the shuffle, so copies of one reading
    within an insert collapse early; :func:`merge_hourly` then shuffles only
    rollup rows.
    """
    insert_hour = hour_start(F.col("ingested_at"))
    keyed = _with_hour_keys(obs).withColumn("_insert", insert_hour)
    rolled = keyed.groupBy("_insert", *ROLLUP_KEYS).agg(*_rollup_measures())
    return (rolled.withColumn("created_at", F.col("_insert") + F.expr("INTERVAL 1 HOUR"))
            .select(*HOURLY_ROLLUP_NAMES))


def merge_hourly(parts: DataFrame, weighted: bool = True) -> DataFrame:
    """Collapse rollup rows sharing (city, date, hour).

    With ``weighted`` (the default) means are weighted by ``record_count``;
    otherwise the five numeric columns are summed as a summing table would.
    """
    n = F.col("record_count")
    if weighted:
        def mean(c):
            # A key seen in one part keeps its mean bit for bit.
            combined = F.sum(F.col(c) * n) / F.sum(n)
            return F.when(F.count("*") == 1, F.max(c)).otherwise(combined).alias(c)
    else:
        def mean(c):
            return F.sum(c).alias(c)
    merged = parts.groupBy(*ROLLUP_KEYS).agg(
        mean("avg_temperature"),
        mean("avg_humidity"),
        F.sum("total_precipitation").alias("total_precipitation"),
        mean("wind_speed_avg"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("weather_conditions")))).alias("weather_conditions"),
        F.sum(n).cast("long").alias("record_count"),
        F.max("created_at").alias("created_at"),
    )
    return merged.select(*HOURLY_ROLLUP_NAMES)
