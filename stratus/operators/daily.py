"""Per-city, per-UTC-day aggregates over observations.

All of them group by (city, date) with hash or object-hash aggregation that
combines partially on each map task, so a hot city costs no more than one
partial row per task and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import as_utc, ts_lit, utc_date
from stratus.functions.weather import (
    exact_sums, humidity_category, mean_half_up, mentions, temperature_category, total_sums,
)
from stratus.operators.filters import between_dates, for_city, since


def daily_fact(obs: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Daily mart: measures, dominant condition, count and two categories.

    ``dominant_condition`` is the most frequent description, the smallest by
    code point on ties. Categories are taken from the unrounded means.
    """
    daily = obs.groupBy("city", utc_date(F.col(time_col)).alias("date")).agg(
        F.avg("temperature").alias("avg_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("pressure").alias("avg_pressure"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.mode("weather_description", deterministic=True).alias("dominant_condition"),
        F.count("*").alias("observations_count"),
    )
    return daily.withColumns({
        "temperature_category": temperature_category(F.col("avg_temp")),
        "humidity_category": humidity_category(F.col("avg_humidity")),
    })


def daily_history(obs: DataFrame, by_city: bool = True) -> DataFrame:
    """Mean, minimum and maximum temperature and mean humidity per UTC date."""
    keys = ["city"] if by_city else []
    return obs.groupBy(*keys, utc_date(F.col("timestamp")).alias("date")).agg(
        F.avg("temperature").alias("avg_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.lit(0.0).alias("total_precipitation"),
    )


def city_stats(obs: DataFrame, pattern: str = "rain") -> DataFrame:
    """Statistics per city over the given rows.

    Two stages: a (city, date) aggregation shrinks the data to one row per
    city-day, then a city aggregation derives distinct-day counts, the
    extreme days and the mean without any distinct aggregate. Temperatures
    are summed as exact decimals, so the half-up rounding of the mean is the
    same however the rows are split across tasks.
    """
    per_day = obs.groupBy("city", utc_date(F.col("timestamp")).alias("date")).agg(
        *exact_sums(F.col("temperature")),
        F.min("temperature").alias("t_min"),
        F.max("temperature").alias("t_max"),
        F.count_if(mentions(F.col("weather_description"), pattern)).alias("rainy"),
    )
    per_city = per_day.groupBy("city").agg(
        F.count("*").alias("days_analyzed"),
        *total_sums(),
        F.min(F.struct("t_min", "date")).getField("date").alias("coldest_day"),
        F.min(F.struct((-F.col("t_max")).alias("neg_max"), "date")).getField("date").alias("warmest_day"),
        F.sum("rainy").alias("rainy_days"),
        F.count_if(F.col("rainy") > 0).alias("distinct_rainy_days"),
    )
    return per_city.select(
        "city",
        F.col("days_analyzed").cast("long").alias("days_analyzed"),
        mean_half_up().alias("avg_temperature"),
        "coldest_day", "warmest_day",
        F.col("rainy_days").cast("long").alias("rainy_days"),
        F.col("distinct_rainy_days").cast("long").alias("distinct_rainy_days"),
    )


def city_history(obs: DataFrame, city: str, start=None, end=None, as_of=None,
                 days: int = 30) -> DataFrame:
    """Daily history of one city over [start, end], in date order.

    Missing dates default to ``as_of``'s UTC date minus ``days`` and
    ``as_of``'s UTC date. An unknown city or an empty range gives no rows.
    """
    if start is None or end is None:
        if as_of is None:
            raise ValueError("give start and end, or as_of to derive them")
        today = as_utc(as_of).date()
        start = today - dt.timedelta(days=days) if start is None else start
        end = today if end is None else end
    rows = between_dates(for_city(obs, city), start, end)
    return daily_history(rows, by_city=False).orderBy("date")


def recent_city_stats(obs: DataFrame, as_of, city: str | None = None, days: int = 30,
                      pattern: str = "rain") -> DataFrame:
    """Statistics over readings after ``as_of - days`` (no upper bound), for
    one city, or for every city in one pass when ``city`` is None."""
    rows = obs if city is None else for_city(obs, city)
    return city_stats(since(rows, as_of, dt.timedelta(days=days)), pattern)


def history_table(obs: DataFrame, as_of) -> DataFrame:
    """Daily history rows: measures, sun times, modal condition and weather flags."""
    desc = F.col("weather_description")
    return obs.groupBy("city", utc_date(F.col("timestamp")).alias("date")).agg(
        F.avg("temperature").alias("avg_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.lit(0.0).alias("total_precipitation"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.min("sunrise").alias("sunrise_time"),
        F.max("sunset").alias("sunset_time"),
        F.mode(desc, deterministic=True).alias("weather_conditions"),
        F.max(mentions(desc, "rain").cast("int")).alias("days_with_rain"),
        F.max(mentions(desc, "snow").cast("int")).alias("days_with_snow"),
        F.max(mentions(desc, "storm").cast("int")).alias("days_with_storm"),
        ts_lit(as_of).alias("updated_at"),
    )


def list_cities(obs: DataFrame) -> DataFrame:
    """Distinct city names, exactly as stored, in code point order."""
    return obs.select("city").distinct().orderBy("city")
