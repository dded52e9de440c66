"""Frost and heat alerts: the periods in which a city stayed freezing or hot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.time import year_month
from stratus.operators.quality import TEMPERATURE_RANGE

#: Degrees Celsius: freezing lies below the first, hot from the second upwards.
FREEZING_BELOW, HOT_FROM = 0, 30
FREEZING, HOT, MILD = "freezing", "hot", "mild"
ALERT_NAMES = ["city", "category", "started_at", "ended_at", "readings", "extreme_temperature"]


def highest_readings(parsed: DataFrame) -> DataFrame:
    """One reading per city and event time, the highest; rows without either or with an impossible temperature are left out."""
    usable = F.col("city").isNotNull() & F.col("timestamp").isNotNull() & F.col("temperature").between(*TEMPERATURE_RANGE)
    return parsed.where(usable).groupBy("city", "timestamp").agg(F.max("temperature").alias("temperature"))


def temperature_alerts(readings: DataFrame) -> DataFrame:
    """Longest unbroken runs of freezing or hot readings per city.

    ``readings`` has one row per ``city`` and ``timestamp``. ``ended_at`` is the time of the city's next
    reading after the run, null if there is none. Readings are put in order within a city's month; what the months
    before and after add is carried over in one row per city and month, so no task sorts a city's whole history.
    """
    category = (F.when(F.col("temperature") < FREEZING_BELOW, FREEZING)
                .when(F.col("temperature") >= HOT_FROM, HOT).otherwise(MILD))
    rows = readings.select("city", "timestamp", "temperature", category.alias("category"), year_month(F.col("timestamp")).alias("month"))
    months = Window.partitionBy("city").orderBy("month")
    edges = (rows.groupBy("city", "month")
             .agg(F.min("timestamp").alias("first_at"), F.max_by("category", "timestamp").alias("last_category"))
             .select("city", "month", F.lag("last_category").over(months).alias("category_before"),
                     F.lead("first_at").over(months).alias("time_after")))
    times = Window.partitionBy("city", "month").orderBy("timestamp")
    before = F.coalesce(F.lag("category").over(times), "category_before")
    ordered = (rows.join(edges, ["city", "month"])
               .withColumn("start", F.when(~before.eqNullSafe(F.col("category")), F.col("timestamp")))
               .withColumn("next_at", F.coalesce(F.lead("timestamp").over(times), "time_after"))
               .withColumn("start", F.last("start", ignorenulls=True).over(times)))
    pieces = ordered.groupBy("city", "month", "category", "start").agg(
        F.count("*").alias("readings"), F.min("temperature").alias("lowest"), F.max("temperature").alias("highest"),
        F.max("next_at").alias("next_at"), F.bool_or(F.col("next_at").isNull()).alias("is_last"))
    # A month's first piece may continue the run that began last before it.
    carried = (pieces.groupBy("city", "month").agg(F.max("start").alias("start"))
               .select("city", "month", F.max("start").over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("start_before")))
    runs = (pieces.where(F.col("category") != MILD).join(carried, ["city", "month"])
            .groupBy("city", "category", F.coalesce("start", "start_before").alias("started_at"))
            .agg(F.sum("readings").alias("readings"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
                 F.max("next_at").alias("next_at"), F.bool_or("is_last").alias("is_last")))
    return runs.select(
        "city", "category", "started_at", F.when(~F.col("is_last"), F.col("next_at")).alias("ended_at"), "readings",
        F.when(F.col("category") == FREEZING, F.col("lowest")).otherwise(F.col("highest")).alias("extreme_temperature"))
