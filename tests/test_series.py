"""The hourly series against rows written by hand and a plain reading of random times."""

import datetime as dt
import random

import pytest

from conftest import UTC
from stratus.operators.series import hourly_series

SCHEMA = "city string, country string, timestamp timestamp, temperature double, humidity int, pressure int, wind_speed double, gap_seconds int"
START = dt.datetime(2024, 1, 30, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)


def series(spark, readings, **options):
    rows = [(city, "RU", at, value, 50, 1000, value, 7) for city, at, value in readings]
    found = hourly_series(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).collect()
    assert len({(r.city, r.hour) for r in found}) == len(found)
    return {(r.city, r.hour.replace(tzinfo=UTC)): (r.temperature, r.gap_seconds) for r in found}


def test_short_gaps_are_bridged_and_long_ones_left_open(spark):
    readings = [("A", START + 0.5 * HOUR, 0.0), ("A", START + 2.5 * HOUR, 4.0), ("A", START + 4 * HOUR, 7.0), ("A", START + 10 * HOUR, 1.0),
                ("A", START + 16.1 * HOUR, 9.0), ("B", START + 3 * HOUR, 5.0), ("C", START + 3.2 * HOUR, 5.0)]
    want = {1: (1.0, 7200), 2: (3.0, 7200), 3: (5.0, 5400), 4: (7.0, 0), **{4 + i: (7.0 - i, 21600) for i in range(1, 6)}, 10: (1.0, 0)}
    found = series(spark, readings)
    assert found.pop(("B", START + 3 * HOUR)) == (5.0, 0)
    assert found == {("A", START + i * HOUR): pytest.approx(v) for i, v in want.items()}
    assert series(spark, []) == {}


@pytest.mark.parametrize("gap_hours", [0, 6, 2000])
def test_series_equals_a_plain_reading(spark, gap_hours):
    rng = random.Random(gap_hours)
    times = {}
    for city in "AB":
        seconds = {rng.choice([rng.randrange(200 * 86400), 3600 * rng.randrange(4800)]) for _ in range(900)}
        times[city] = sorted((START + dt.timedelta(seconds=s), rng.uniform(-9, 9)) for s in seconds)
    want, gap = {}, gap_hours * HOUR
    for city, known in times.items():
        exact = dict(known)
        for i in range(4801):
            hour = START + i * HOUR
            if hour in exact:
                want[city, hour] = (exact[hour], 0)
                continue
            before, after = max((k for k in known if k[0] < hour), default=None), min((k for k in known if k[0] > hour), default=None)
            if before and after and after[0] - before[0] <= gap:
                width = after[0] - before[0]
                want[city, hour] = (before[1] + (after[1] - before[1]) * ((hour - before[0]) / width), width.total_seconds())
    found = series(spark, [(c, *k) for c, known in times.items() for k in known], max_gap=gap)
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)
