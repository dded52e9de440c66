"""Keep the current-weather table up to date from a stream of inserts.

The raw table is read as a stream of appended rows. Rows are written by
hourly inserts, so within each micro-batch the rows of every UTC hour of
``ingested_at`` form one insert: its snapshot holds, per city, the latest
reading that is fresh at the end of that hour. Snapshots are appended to the
snapshot log under the micro-batch id (a replayed batch replaces its own
folder); readers fold the log into one row per city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.current import snapshots_per_insert
from stratus.schemas import SNAPSHOT_NAMES
from stratus.streaming.sinks import BATCH_KEY, FileChangeLog


class SnapshotAppender:
    """``foreachBatch`` function appending the snapshots of a batch's inserts."""

    def __init__(self, path: str):
        self.log = FileChangeLog(path)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self.log(snapshots_per_insert(rows), batch_id)


def start_snapshots(observations: DataFrame, log_path: str, checkpoint: str,
                    available_now: bool = False) -> StreamingQuery:
    writer = (observations.writeStream.foreachBatch(SnapshotAppender(log_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Per city, the snapshot with the greatest ``last_updated``; on ties,
    the one from the latest insert, then the latest batch."""
    log = spark.read.parquet(log_path)
    ranked = F.struct("last_updated", "insert_hour", BATCH_KEY, *SNAPSHOT_NAMES[1:-1])
    best = log.groupBy("city").agg(F.max(ranked).alias("_best"))
    return best.select("city", *[F.col(f"_best.{c}").alias(c) for c in SNAPSHOT_NAMES[1:]])
