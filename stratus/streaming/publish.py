"""Feed the observation topic: publish stored observations as messages while they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.streaming.messages import MESSAGE_FIELDS

TOPIC = "weather-data"


def observation_messages(obs: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One message per observation: ``topic``, the city as ``key`` and a JSON object of six fields as ``value``.

    These are the columns a Kafka sink takes. The event time is written in UTC to the microsecond;
    :func:`stratus.streaming.messages.parse_messages` gives the fields back as they were.
    """
    value = F.to_json(F.struct(*MESSAGE_FIELDS), {
        "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "ignoreNullFields": "false"})
    return obs.select(F.lit(topic).alias("topic"), F.col("city").cast("binary").alias("key"), value.cast("binary").alias("value"))


def start_publishing(observations: DataFrame, checkpoint: str, fmt: str = "kafka", options: dict[str, str] | None = None,
                     topic: str = TOPIC, available_now: bool = False) -> StreamingQuery:
    """Publish a stream of observations to ``fmt`` (``kafka``, or files that stand in for the topic).

    Progress lies in the checkpoint, so a restart loses no observation. A file sink holds each message once; Kafka may
    get messages of an interrupted batch again.
    """
    writer = (observation_messages(observations, topic).writeStream.format(fmt).outputMode("append")
              .options(**(options or {})).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
