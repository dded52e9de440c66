"""Keep frost and heat alerts current while messages arrive, late ones included.

Each micro-batch stores its readings, works out the alerts of the cities it touched again from the last alert
that began before its earliest reading, and appends only what changed: new alerts, and the withdrawal
of those that late readings extended, split or joined. Readers add up the changes. A batch that is replayed
after a crash replaces its own parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.alerts import ALERT_NAMES, highest_readings, temperature_alerts
from stratus.operators.joins import broadcast_if_small
from stratus.plans import parts
from stratus.streaming.messages import parse_messages

READING_SCHEMA = "city string, timestamp timestamp, temperature double"
CHANGE_SCHEMA = ("city string, category string, started_at timestamp, ended_at timestamp, readings long, "
                 "extreme_temperature double, change long")


def _standing(changes: DataFrame) -> DataFrame:
    """Alerts that were reported and not withdrawn."""
    return changes.groupBy(*ALERT_NAMES).agg(F.sum("change").alias("change")).where("change > 0").select(*ALERT_NAMES)


class AlertLog:
    """``foreachBatch`` sink for topic records; its tables lie below ``path``."""

    def __init__(self, path: str):
        self.readings, self.alerts = f"{path}/readings", f"{path}/alerts"

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        parts.write_part(highest_readings(parse_messages(messages, keep=())), self.readings, batch_id)
        readings = parts.parts_before(spark, self.readings, READING_SCHEMA, batch_id + 1)
        standing = _standing(parts.parts_before(spark, self.alerts, CHANGE_SCHEMA, batch_id))
        earliest = readings.where(F.col(parts.PART) == batch_id).groupBy("city").agg(F.min("timestamp").alias("earliest"))
        started = F.when(F.col("started_at") < F.col("earliest"), F.col("started_at"))
        since = (earliest.join(standing.select("city", "started_at"), "city", "left").groupBy("city", "earliest")
                 .agg(F.max(started).alias("started")).select("city", F.coalesce("started", "earliest").alias("since")))
        since = broadcast_if_small(since.checkpoint(eager=True))
        found = temperature_alerts(highest_readings(readings.join(since, "city").where("timestamp >= since")))
        replaced = standing.join(since, "city").where("started_at >= since").select(*ALERT_NAMES)
        changes = (found.withColumn("change", F.lit(1)).unionByName(replaced.withColumn("change", F.lit(-1)))
                   .groupBy(*ALERT_NAMES).agg(F.sum("change").alias("change")).where("change != 0"))
        parts.write_part(changes, self.alerts, batch_id)

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every report (``change`` 1) and withdrawal (-1) of an alert, with the batch (``part``) that made it."""
        return parts.read_parts(spark, self.alerts, CHANGE_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """The alerts as all messages so far have them."""
        return _standing(self.changes(spark))


def start_alerts(messages: DataFrame, log: AlertLog, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    writer = messages.writeStream.foreachBatch(log).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
