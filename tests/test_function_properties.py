"""Column expressions checked against plain-Python versions on random inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus.functions import (
    humidity_category, plus_years, shift_years, temp_category, utc_date, utc_hour, year_month,
)

UTC = dt.timezone.utc
INSTANTS = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2090, 12, 31))
LEAP_DAYS = st.builds(lambda y, s: dt.datetime(y, 2, 29) + dt.timedelta(seconds=s),
                      st.sampled_from([1972, 2000, 2024, 2028, 2096]), st.integers(0, 86399))


def _python_class(value, cuts, names):
    for bound, name in zip(cuts, names):
        if value < bound:
            return name
    return names[-1]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(INSTANTS, LEAP_DAYS), min_size=50, max_size=80))
def test_calendar_expressions_match_python(spark, moments):
    rows = [(m.replace(tzinfo=UTC),) for m in moments]
    df = spark.createDataFrame(rows, "t timestamp").select(
        "t", plus_years(F.col("t"), 2).alias("p"), utc_date(F.col("t")).alias("d"),
        utc_hour(F.col("t")).alias("h"), year_month(F.col("t")).alias("m"))
    for row in df.collect():
        moment = row.t.replace(tzinfo=UTC)
        assert row.p.replace(tzinfo=UTC) == shift_years(moment, 2)
        assert (row.d, row.h, row.m) == (moment.date(), moment.hour, moment.year * 100 + moment.month)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-300, max_value=300, allow_nan=False), min_size=50, max_size=80))
def test_categories_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double").select(
        "v", temp_category(F.col("v")).alias("t"), humidity_category(F.col("v")).alias("h"))
    for row in df.collect():
        assert row.t == _python_class(row.v, [0, 10, 20, 30], ["freezing", "cold", "cool", "warm", "hot"])
        assert row.h == _python_class(row.v, [30, 60], ["Dry", "Comfortable", "Humid"])
