"""Keep the topic's readings in a table, each once, however often and late it is resent.

Each micro-batch adds the readings that no earlier batch stored, as a part of its own. A batch that is replayed after a
crash replaces its part and compares with earlier ones only, so it neither loses nor doubles a reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.plans import parts
from stratus.streaming.messages import MESSAGE_FIELDS, parse_messages

READING_SCHEMA = "city string, temperature double, humidity int, pressure int, wind_speed double, timestamp timestamp"
SET_ASIDE_SCHEMA = "partition int, offset long, reason string"
NO_CITY, NO_EVENT_TIME = "no_city", "no_event_time"


class ReadingTable:
    """``foreachBatch`` sink for topic records; its tables lie below ``path``."""

    def __init__(self, path: str):
        self.readings, self.set_aside = f"{path}/readings", f"{path}/set_aside"

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        reason = F.when(F.col("city").isNull(), NO_CITY).when(F.col("timestamp").isNull(), NO_EVENT_TIME)
        parsed = parse_messages(messages).withColumn("reason", reason).persist()
        try:
            parts.write_part(parsed.where("reason IS NOT NULL").select("partition", "offset", "reason"), self.set_aside, batch_id)
            fresh = parsed.where("reason IS NULL").select(*MESSAGE_FIELDS).distinct()
            # Only stored readings of the same period can be equal; files without any are skipped.
            micros = F.unix_micros("timestamp")
            period = parsed.where("reason IS NULL").agg(F.min(micros), F.max(micros)).first()
            known = (parts.parts_before(spark, self.readings, READING_SCHEMA, batch_id)
                     .where(F.col("timestamp").between(*[F.timestamp_micros(F.lit(t).cast("long")) for t in period])).select(*[F.col(c).alias(f"known_{c}") for c in MESSAGE_FIELDS]))
            is_known = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in MESSAGE_FIELDS]
            parts.write_part(fresh.join(known, is_known, "left_anti"), self.readings, batch_id)
        finally:
            parsed.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return parts.read_parts(spark, self.readings, READING_SCHEMA).select(*MESSAGE_FIELDS)

    def read_set_aside(self, spark: SparkSession) -> DataFrame:
        """Place of each message without a decoded city or event time, with the ``reason``."""
        return parts.read_parts(spark, self.set_aside, SET_ASIDE_SCHEMA).drop(parts.PART)

    def compact(self, spark: SparkSession) -> None:
        """Merge the parts that have piled up; to be called while the stream is stopped."""
        parts.compact(spark, self.readings, READING_SCHEMA, lambda rows: rows.sort("timestamp"))


def start_storing(messages: DataFrame, table: ReadingTable, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    writer = messages.writeStream.foreachBatch(table).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
