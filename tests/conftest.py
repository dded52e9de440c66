from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

from stratus.schemas import RAW_SCHEMA
from stratus.session import build_session

# Timestamps collected to Python are rendered in the process time zone.
os.environ["TZ"] = "UTC"
time.tzset()

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("stratus-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratus-tests-"))
    return session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="stratus-test-")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw_row(city="A", timestamp="2024-02-01 00:00:00", temperature=0.0, humidity=50,
            weather_description="clear sky", ingested_at=None, **other):
    """A stored observation with valid constants for the columns not given."""
    when = ts(timestamp)
    values = {
        "city": city, "country": "RU", "latitude": 55.0, "longitude": 37.0,
        "temperature": float(temperature), "feels_like": float(temperature) - 1.0,
        "humidity": humidity, "pressure": 1010, "wind_speed": 3.0, "wind_direction": 90,
        "clouds": 40, "weather_description": weather_description, "icon": "01d",
        "timestamp": when, "sunrise": ts("2024-02-01 05:00:00"), "sunset": ts("2024-02-01 15:00:00"),
        "timezone": 10800, "data_source": "openweathermap",
        "ingested_at": ts(ingested_at) if ingested_at else when + dt.timedelta(minutes=5),
    }
    for key, value in other.items():
        values[key] = ts(value) if key in ("sunrise", "sunset") and isinstance(value, str) else value
    return tuple(values[f.name] for f in RAW_SCHEMA.fields)


def physical_plan(df) -> str:
    """The physical plan text, as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
