"""Daily rain and snow from landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import utc_date, utc_hour
from stratus.operators.responses import classify_responses


def daily_precipitation(responses: DataFrame) -> DataFrame:
    """Rain, snow and their sum in millimetres per requested (city, country) and UTC date.

    A response tells what fell within an hour, so one counts per place and UTC hour of its reading: the latest,
    then the one with more rain, then more snow. Landing a response again changes nothing. Amounts that are
    absent or not numbers are 0, and hours without a good response are left out of the sums;
    ``hours_observed`` counts the others.
    """
    when = F.timestamp_seconds("_body.dt")
    reading = F.struct(F.col("_body.dt").alias("dt"), *[F.coalesce(F.col(f"_body.{kind}.1h"), F.lit(0.0)).alias(kind)
                                                         for kind in ("rain", "snow")])
    good = classify_responses(responses).where(F.col("reject_reason").isNull())
    hours = (good.select("city", "country", utc_date(when).alias("date"), utc_hour(when).alias("hour"), reading.alias("reading"))
             .groupBy("city", "country", "date", "hour").agg(F.max("reading").alias("reading")))
    return (hours.groupBy("city", "country", "date")
            .agg(F.count("*").alias("hours_observed"), F.sum("reading.rain").alias("rain"), F.sum("reading.snow").alias("snow"))
            .withColumn("total_precipitation", F.col("rain") + F.col("snow")))
