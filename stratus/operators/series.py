"""An even hourly series per place from readings taken at odd times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR, MICROS = 3_600_000_000, 1_000_000
#: Least length of the stretches of time that a place's readings are compared in.
STRETCH = dt.timedelta(days=30)
MEASURES = ["temperature", "humidity", "pressure", "wind_speed"]


def _on_line(before: Column, after: Column, share: Column) -> Column:
    """The value at ``share`` of the way; rounding never takes it past either end."""
    value = before + share * (after - before)
    return F.when(value.isNotNull(), F.greatest(F.least(value, F.greatest(before, after)), F.least(before, after)))


def hourly_series(clean: DataFrame, max_gap: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Values at each full UTC hour, on the line between the readings around it.

    ``clean`` holds one row per place and time. Hours whose two readings lie more than ``max_gap`` apart
    are left out. A reading on the hour stands for itself, with a gap of 0. A measure that either reading lacks is null.

    A place's readings are compared within stretches of time, so that one busy place spreads over many
    tasks. Each stretch also sees the readings up to ``max_gap`` after its end.
    """
    gap = max_gap // dt.timedelta(microseconds=1)
    stretch = max(STRETCH, max_gap) // dt.timedelta(microseconds=1)
    part = F.floor(F.col("at") / F.lit(stretch))
    begins_early = F.pmod("at", F.lit(stretch)) <= gap
    seen = (clean.select("city", "country", F.unix_micros("timestamp").alias("at"), *[F.col(m).cast("double") for m in MEASURES])
            .withColumn("part", F.explode(F.when(begins_early, F.array(part, part - 1)).otherwise(F.array(part)))))
    in_order = Window.partitionBy("city", "country", "part").orderBy("at")
    pairs = (seen.withColumn("next", F.lead(F.struct("at", *MEASURES)).over(in_order))
             .where(F.col("part") == part))
    near = F.coalesce(F.col("next.at") - F.col("at") <= gap, F.lit(False))
    first = F.ceil(F.col("at") / F.lit(HOUR))
    last = F.when(near, F.ceil(F.col("next.at") / F.lit(HOUR)) - 1).otherwise(F.floor(F.col("at") / F.lit(HOUR)))
    hours = pairs.withColumn("hour", F.explode(F.when(first <= last, F.sequence(first, last)))).withColumn("hour", F.col("hour") * HOUR)
    exact = F.col("hour") == F.col("at")
    share = (F.col("hour") - F.col("at")) / (F.col("next.at") - F.col("at"))
    return hours.select(
        "city", "country", F.timestamp_micros("hour").alias("hour"),
        *[F.when(exact, F.col(m)).otherwise(_on_line(F.col(m), F.col(f"next.{m}"), share)).alias(m) for m in MEASURES],
        F.when(exact, 0.0).otherwise((F.col("next.at") - F.col("at")) / MICROS).alias("gap_seconds"))
