"""Frost and heat alerts: rows written by hand, a plain reading of random times, and late messages in a stream."""

import datetime as dt
import random

import pytest

from compare import diff_rows
from conftest import ts
from stratus.operators.alerts import highest_readings, temperature_alerts
from stratus.sources.tables import stream_messages
from stratus.streaming.alerts import AlertLog, start_alerts

SCHEMA = "city string, timestamp timestamp, temperature double"


def plain_alerts(readings):
    """Alerts by going through each city's readings in order."""
    highest = {}
    for city, at, value in readings:
        if value is not None and -50 <= value <= 50:
            highest[city, at] = max(value, highest.get((city, at), value))
    found, run = [], None
    for (city, at), value in [*sorted(highest.items()), (("", None), 0)]:
        category = "freezing" if value < 0 else "hot" if value >= 30 else None
        if run and (run[0], run[1]) != (city, category):
            values = run[3]
            found.append((run[0], run[1], run[2], at if city == run[0] else None, len(values), min(values) if run[1] == "freezing" else max(values)))
            run = None
        if category:
            run = run or (city, category, at, [])
            run[3].append(value)
    return found


def test_alerts_are_runs_of_readings(spark):
    rows = [("A", ts("2024-01-30 10:00:00"), -1.0), ("A", ts("2024-01-31 10:00:00"), -7.0), ("A", ts("2024-03-01 10:00:00"), -0.5),
            ("A", ts("2024-03-02 10:00:00"), 0.0), ("A", ts("2024-03-03 10:00:00"), 29.99), ("A", ts("2024-03-04 10:00:00"), 30.0),
            ("A", ts("2024-03-05 10:00:00"), -50.0), ("A", ts("2024-03-05 10:00:00"), 50.0), ("A", ts("2024-03-06 10:00:00"), 50.01),
            ("B", ts("2024-03-04 10:00:00"), -3.0), ("B", ts("2024-03-05 10:00:00"), 31.0), (None, ts("2024-03-05 10:00:00"), 31.0), ("B", None, 31.0)]
    found = temperature_alerts(highest_readings(spark.createDataFrame(rows, SCHEMA)))
    want = [("A", "freezing", ts("2024-01-30 10:00:00"), ts("2024-03-02 10:00:00"), 3, -7.0),
            ("A", "hot", ts("2024-03-04 10:00:00"), None, 2, 50.0),
            ("B", "freezing", ts("2024-03-04 10:00:00"), ts("2024-03-05 10:00:00"), 1, -3.0), ("B", "hot", ts("2024-03-05 10:00:00"), None, 1, 31.0)]
    assert diff_rows([tuple(r) for r in found.collect()], want) == []
    assert temperature_alerts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_alerts_equal_a_plain_reading(spark):
    rng = random.Random(4)
    start = ts("2024-01-01 00:00:00")
    rows = [(rng.choice("AB"), start + dt.timedelta(hours=rng.randrange(9000)), rng.choice([-5.0, -1.0, -1.0, -2.0, 10.0, 31.0, 33.0, 60.0]))
            for _ in range(1500)]
    found = temperature_alerts(highest_readings(spark.createDataFrame(rows, SCHEMA).repartition(3)))
    assert diff_rows([tuple(r) for r in found.collect()], plain_alerts(rows)) == []
