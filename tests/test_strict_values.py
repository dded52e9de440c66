"""Values that look right but are not: wrong JSON types, times without a date, fractions of a second."""

from __future__ import annotations

import datetime as dt
import json

from conftest import raw_frame, raw_row
from pyspark.sql import functions as F

from stratus.functions.time import parse_event_time, plus_years
from stratus.plans.models import build_models


def test_times_need_a_date_and_lifetimes_keep_fractions(spark):
    row = spark.sql("select '12:30:00' as t, timestamp'2024-03-01 10:00:00.5Z' as s").select(
        parse_event_time(F.col("t")).alias("t"), plus_years(F.col("s"), 2).alias("s")).first()
    assert row.t is None
    assert row.s == dt.datetime(2026, 3, 1, 10, 0, 0, 500_000)


def test_staging_follows_new_readings_and_its_tests_are_published(spark, scratch):
    folder = f"{scratch}/raw"
    raw_frame(spark, [raw_row("A", "2024-02-01 10:00:00", 1)]).write.parquet(folder)
    build_models(spark.read.parquet(folder), "2024-02-01 12:00:00", f"{scratch}/mart", "stg_live", "mart_live")
    raw_frame(spark, [raw_row("A", "2024-02-01 11:00:00", 7), raw_row("B", "2024-02-01 11:00:00", 8)]).write.mode("append").parquet(folder)
    spark.catalog.refreshTable("stg_live")
    assert spark.table("stg_live_tests").count() == 6
    assert {r.city: r.temperature for r in spark.table("stg_live").collect()} == {"A": 7.0, "B": 8.0}
