import datetime as dt

from pyspark.sql import functions as F

from conftest import ts
from stratus.functions import (
    fahrenheit, humidity_category, is_daytime, parse_event_time, plus_years,
    round_half_up, shift_years, temp_category, temperature_category, utc_date,
    utc_hour, year_month,
)


def test_temperature_classes_put_cut_points_in_the_upper_class(spark):
    df = spark.createDataFrame([(v,) for v in [-0.01, 0.0, 9.99, 10.0, 20.0, 29.99, 30.0, 50.25, -273.15]], "t double")
    got = [(r.t, r.reading, r.daily) for r in df.select(
        "t", temp_category(F.col("t")).alias("reading"), temperature_category(F.col("t")).alias("daily")).collect()]
    assert got == [
        (-0.01, "freezing", "Freezing"), (0.0, "cold", "Cold"), (9.99, "cold", "Cold"), (10.0, "cool", "Cool"),
        (20.0, "warm", "Warm"), (29.99, "warm", "Warm"), (30.0, "hot", "Hot"), (50.25, "hot", "Hot"),
        (-273.15, "freezing", "Freezing"),
    ]


def test_humidity_classes(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 29.9, 30.0, 59.9, 60.0, 120.0]], "h double")
    got = [r[0] for r in df.select(humidity_category(F.col("h"))).collect()]
    assert got == ["Dry", "Dry", "Comfortable", "Comfortable", "Humid", "Humid"]


def test_fahrenheit_and_rounding(spark):
    df = spark.createDataFrame([(-5.0, 6.25), (100.0, 1.005), (37.0, -2.5)], "c double, m double")
    got = [(r.f, r.r) for r in df.select(fahrenheit(F.col("c")).alias("f"), round_half_up(F.col("m")).alias("r")).collect()]
    assert got[0] == (23.0, 6.25)
    assert got[1][0] == 212.0
    assert got[2] == (98.6, -2.5)


def test_daytime_is_strict_and_false_on_placeholders(spark):
    rise, sset, epoch = ts("2024-01-01 06:00:00"), ts("2024-01-01 18:00:00"), ts("1970-01-01 00:00:00")
    rows = [(rise, rise, sset), (sset, rise, sset), (ts("2024-01-01 12:00:00"), rise, sset),
            (ts("2024-01-01 12:00:00"), epoch, epoch), (ts("2024-01-01 12:00:00"), None, sset)]
    df = spark.createDataFrame(rows, "t timestamp, r timestamp, s timestamp")
    assert [r[0] for r in df.select(is_daytime(F.col("t"), F.col("r"), F.col("s"))).collect()] == [
        False, False, True, False, False]


def test_utc_calendar_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(ts("2024-03-31 23:30:00"),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Vladivostok")
        row = df.select(utc_date(F.col("t")), utc_hour(F.col("t")), year_month(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(row) == (dt.date(2024, 3, 31), 23, 202403)


def test_adding_years_maps_29_february_to_28_february(spark):
    df = spark.createDataFrame([(ts("2024-02-29 10:00:00"),), (ts("2024-03-01 00:00:01"),)], "t timestamp")
    got = [r[0] for r in df.select(plus_years(F.col("t"), 2)).collect()]
    assert got == [dt.datetime(2026, 2, 28, 10, 0), dt.datetime(2026, 3, 1, 0, 0, 1)]
    assert shift_years("2024-02-29 10:00:00", 2) == ts("2026-02-28 10:00:00")
    assert shift_years("2026-02-28 12:00:00", -2) == ts("2024-02-28 12:00:00")


def test_event_time_forms(spark):
    texts = ["2024-05-08T00:26:35+03:00", "2024-05-07T21:26:35Z", "2024-05-07 21:26:35",
             "2024-05-07T21:26:35", "1715117195", " 2024-05-07 21:26:35Z ", "yesterday", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_event_time(F.col("s"))).collect()]
    expected = dt.datetime(2024, 5, 7, 21, 26, 35)
    assert got == [expected] * 6 + [None, None, None]
