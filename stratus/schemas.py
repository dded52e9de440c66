"""Declared schemas of every table this package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored observation table, in table order.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("temperature", T.DoubleType()),
    ("feels_like", T.DoubleType()),
    ("humidity", T.IntegerType()),
    ("pressure", T.IntegerType()),
    ("wind_speed", T.DoubleType()),
    ("wind_direction", T.IntegerType()),
    ("clouds", T.IntegerType()),
    ("weather_description", T.StringType()),
    ("icon", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("sunrise", T.TimestampType()),
    ("sunset", T.TimestampType()),
    ("timezone", T.IntegerType()),
    ("data_source", T.StringType()),
    ("ingested_at", T.TimestampType()),
]
RAW_NAMES = [name for name, _ in RAW_COLUMNS]
RAW_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RAW_COLUMNS])
# The 18 columns an observation has before it is written.
OBSERVATION_NAMES = RAW_NAMES[:-1]

# Landed answers of the weather API, one per request.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The parts of a response body that become an observation.
BODY_SCHEMA = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
    # Only the first entry counts, and its fields have to be text, so the entries are kept as they were written.
    T.StructField("weather", T.VariantType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
    ])),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.DoubleType()),
        T.StructField("deg", T.IntegerType()),
    ])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
    T.StructField("dt", T.LongType()),
    T.StructField("sys", T.StructType([
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
    ])),
    T.StructField("timezone", T.IntegerType()),
    # Millimetres within an hour; absent when dry.
    T.StructField("rain", T.StructType([T.StructField("1h", T.DoubleType())])),
    T.StructField("snow", T.StructType([T.StructField("1h", T.DoubleType())])),
])

# Records of the observation topic, as a Kafka source returns them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The six fields of a message value. City and event time keep their JSON type: a city has to be
# text, and producers write times as text or numbers (see functions.parse_event_time).
MESSAGE_VALUE_SCHEMA = T.StructType([
    T.StructField("city", T.VariantType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("timestamp", T.VariantType()),
])

CURRENT_WEATHER_NAMES = [
    "city", "temperature", "feels_like", "humidity", "pressure", "wind_speed",
    "weather_description", "observation_time", "sunrise", "sunset",
]

SNAPSHOT_NAMES = [
    "city", "current_temp", "current_humidity", "current_pressure",
    "current_wind_speed", "last_updated",
]

HOURLY_ROLLUP_NAMES = [
    "city", "date", "hour", "avg_temperature", "avg_humidity",
    "total_precipitation", "wind_speed_avg", "weather_conditions",
    "record_count", "created_at",
]
