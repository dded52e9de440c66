"""Keep the hourly rollup current while observations are appended.

The raw table is read as a stream. Each micro-batch adds up its own rows per (city, UTC date, UTC hour) and
appends these partial sums as a part of the rollup table; readers fold the parts. Late rows simply add to
their group, no state is kept between batches, and nothing that was written is touched again. A batch that is
replayed after a crash replaces its own part, so it neither loses nor recounts rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.functions.time import ts_lit, utc_date, utc_hour
from stratus.operators.rollups import ROLLUP_KEYS
from stratus.plans import parts
from stratus.schemas import HOURLY_ROLLUP_NAMES

#: Averages and the columns whose sums and counts give them.
MEANS = {"avg_temperature": "temperature", "avg_humidity": "humidity", "wind_speed_avg": "wind_speed"}
PART_SCHEMA = ("city string, date date, hour int, "
               + "".join(f"{c}_sum double, {c}_count long, " for c in MEANS.values())
               + "weather_conditions array<string>, record_count long, created_at timestamp")


def partial_sums(obs: DataFrame, created_at) -> DataFrame:
    """Sums, counts and conditions per (city, date, hour) of some rows."""
    ts = F.col("timestamp")
    return (obs.withColumns({"date": utc_date(ts), "hour": utc_hour(ts)}).groupBy(*ROLLUP_KEYS).agg(
        *[a for c in MEANS.values() for a in (F.sum(F.col(c).cast("double")).alias(f"{c}_sum"), F.count(c).alias(f"{c}_count"))],
        F.collect_set("weather_description").alias("weather_conditions"), F.count("*").alias("record_count"),
        ts_lit(created_at).alias("created_at")))


def fold_sums(rows: DataFrame) -> DataFrame:
    """One row per (city, date, hour) from any number of partial sums."""
    return rows.groupBy(*ROLLUP_KEYS).agg(
        *[F.sum(f"{c}_{kind}").alias(f"{c}_{kind}") for c in MEANS.values() for kind in ("sum", "count")],
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("weather_conditions")))).alias("weather_conditions"),
        F.sum("record_count").alias("record_count"), F.max("created_at").alias("created_at"), F.max(parts.PART).alias(parts.PART))


class RollupParts:
    """``foreachBatch`` sink that stores each batch's partial sums under its batch id."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, observations: DataFrame, batch_id: int) -> None:
        parts.write_part(partial_sums(observations, dt.datetime.now(dt.timezone.utc)), self.path, batch_id)


def start_hourly_rollup(observations: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    writer = (observations.writeStream.foreachBatch(RollupParts(table_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_rollup(spark: SparkSession, table_path: str) -> DataFrame:
    """The rollup of all observations that were streamed so far."""
    means = {name: F.col(f"{c}_sum") / F.when(F.col(f"{c}_count") > 0, F.col(f"{c}_count")) for name, c in MEANS.items()}
    return (fold_sums(parts.read_parts(spark, table_path, PART_SCHEMA))
            .withColumns({**means, "total_precipitation": F.lit(0.0)}).select(*HOURLY_ROLLUP_NAMES))


def compact_rollup(spark: SparkSession, table_path: str) -> None:
    """Fold the parts that have piled up; to be called while the stream is stopped."""
    parts.compact(spark, table_path, PART_SCHEMA, fold_sums)
