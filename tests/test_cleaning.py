"""Clean observations, daily precipitation and published messages against rows written by hand."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from test_responses import FETCHED, variant
from conftest import raw_frame, raw_row
from stratus.operators.precipitation import daily_precipitation
from stratus.plans.cleaning import clean_observations
from stratus.schemas import RESPONSE_SCHEMA
from stratus.sources.tables import read_observations, stream_observations
from stratus.streaming.publish import start_publishing


def test_clean_table(spark):
    locations = spark.createDataFrame([("Kazan", "RU"), ("KAZAN", "RU"), ("Perm", "RU"), ("Perm", "US"), ("Ёлка", "RU")],
                                      "city string, country string")
    noon, later = "2024-02-01 12:00:00", "2024-02-01 13:00:00"
    rows = [
        raw_row("Kazan", noon, 1), raw_row("KAZAN", noon, 2), raw_row("kazan ", noon, 3),
        raw_row("Perm", noon, 4, ingested_at=noon), raw_row("\tPERM", noon, 5, ingested_at=later), raw_row("perm", noon, 4.5, ingested_at=later),
        raw_row("Perm", later, 6, country="US"), raw_row("Perm", later, 7, country="KZ"), raw_row("Omsk", noon, 8),
        raw_row("Perm", later, 51), raw_row("Perm", later, 1, humidity=101), raw_row("ёлка\u00a0", later, -50, humidity=0), raw_row("Omsk", noon, 99),
    ]
    table = clean_observations(raw_frame(spark, rows), locations)
    # An equal name wins; else capitals come first by code point. Of one write time the warmer row is greater.
    assert sorted((r.city, r.country, r.temperature) for r in table.clean.collect()) == [
        ("KAZAN", "RU", 3.0), ("Kazan", "RU", 1.0), ("Perm", "RU", 5.0), ("Perm", "US", 6.0), ("Ёлка", "RU", -50.0)]
    assert sorted((r.reason, r.temperature) for r in table.set_aside.collect()) == [
        ("out_of_range", 1.0), ("out_of_range", 51.0), ("unknown_location", 7.0), ("unknown_location", 8.0), ("unknown_location", 99.0)]
    again = clean_observations(table.clean, locations)
    assert again.set_aside.count() == 0 and sorted(again.clean.collect()) == sorted(table.clean.collect())


def test_precipitation_counts_one_response_an_hour(spark):
    hour = 1704110400  # 2024-01-01 12:00 UTC
    bodies = [variant(dt=hour, rain={"1h": 0.5}), variant(dt=hour + 60, rain={"1h": 0.25}), variant(dt=hour + 60, rain={"1h": 0.25}, snow={"1h": 2}),
              variant(dt=hour + 3600, rain={"1h": "9"}, snow=None), variant(dt=hour + 7200, rain=[1]), variant(dt=hour + 43200, snow={"3h": 1, "1h": 1.5}),
              variant(dt=hour, main=..., rain={"1h": 100})]
    # Made-up answers, all landed twice, and once for another place.
    rows = [(i + 100 * k, city, "RU", "en", 200, b, FETCHED) for k, city in enumerate(["Kazan", "Kazan", "Perm"]) for i, b in enumerate(bodies[k // 2:])]
    found = {(r.city, r.date.day): tuple(r)[3:] for r in daily_precipitation(spark.createDataFrame(rows, RESPONSE_SCHEMA)).collect()}
    assert found == {(c, d): v for c in ("Kazan", "Perm") for d, v in ((1, (3, 0.25, 2.0, 2.25)), (2, (1, 0.0, 1.5, 1.5)))}
