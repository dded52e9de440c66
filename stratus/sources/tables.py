"""Readers for the stored tables, batch and streaming.

Parquet is self-describing, so batch reads take the file schema and then
project and cast to the declared schema; the casts are no-ops when the types
already match and keep column pruning intact. Streaming reads always use the
declared schema, since a stream cannot infer one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schemas import MESSAGE_SCHEMA, RAW_COLUMNS, RESPONSE_SCHEMA

PARTITION_KEY = "yyyymm"


def _project(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    cols += [F.col(name) for name in keep if name in df.columns]
    return df.select(*cols)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The observation table: 19 stored columns, plus ``yyyymm`` when the
    table is partitioned by it (kept so that time filters can prune)."""
    df = spark.read.parquet(path)
    schema = T.StructType([T.StructField(n, t) for n, t in RAW_COLUMNS])
    return _project(df, schema, keep=(PARTITION_KEY,))


LOCATION_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.IntegerType()),
    T.StructField("lang", T.StringType()),
])


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """The request list: the (city, country) pairs the poller asks for."""
    return _project(spark.read.parquet(path), LOCATION_SCHEMA)


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed API responses: id, request, HTTP status, body text, landing time.

    ``fmt`` is ``parquet`` or ``json`` (one JSON record per line holding the
    same fields, the body as a string); JSON is read with the declared schema.
    """
    if fmt == "json":
        return spark.read.schema(RESPONSE_SCHEMA).json(path)
    return _project(spark.read.parquet(path), RESPONSE_SCHEMA)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Topic records with the columns a Kafka source returns."""
    return _project(spark.read.parquet(path), MESSAGE_SCHEMA)


def stream_path(path: str) -> str:
    """A path a file stream source accepts.

    File streams watch a folder; a single landed file is read through a
    one-file glob of its own name.
    """
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"{name[:-1]}[{name[-1]}]")
    return path


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed parquet files as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def stream_observations(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    schema = T.StructType([T.StructField(n, t) for n, t in RAW_COLUMNS])
    return stream_table(spark, path, schema, max_files_per_trigger)


def stream_responses(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, RESPONSE_SCHEMA, max_files_per_trigger)


def stream_messages(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "latest",
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The observation topic read from Kafka (needs the Kafka connector jar).

    Returns the same columns as :func:`stream_messages`, so every job accepts
    either source.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()
