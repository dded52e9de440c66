"""Ingest landed responses continuously, gating each hourly poll run.

Responses arrive as a file stream. Every micro-batch:

1. classifies its responses once and stores them as pending rows under its
   batch id, with the rejected ones and a per-run row count (a replayed
   batch replaces its own folders);
2. finds the runs that are due: those with more responses than were judged so far that are older than the
   newest run seen, since a run is complete once the next one lands;
3. judges the due runs on all their pending rows, writes the passing
   ones to the raw table as this batch's load, and records them in the ledger that batch and
   backfill ingests use too.

Responses that land for a published run take it back: the run is judged again with them, and
:func:`stratus.plans.ingest.read_ingested` shows its newest load only. So files in any order
give the table that a backfill gives.

Writing a batch's runs as one load (``batch-N``) keeps the number of raw
table folders proportional to the number of micro-batches. A replayed
batch writes a new load, and rows of a given-up attempt are in no ledger and never shown. When a
source is drained (``available_now``), :func:`flush` judges the last runs.
Progress lives in the stream checkpoint, so a restart resumes after the
last committed batch without duplicate or missing rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.joins import broadcast_if_small
from stratus.plans.ingest import (
    DONE, REJECT_NAMES, append_ledger, classified_runs, current_loads, ledger_if_exists, ledger_rows, write_runs,
)
from stratus.streaming.sinks import BATCH_KEY


@dataclass
class IngestPaths:
    raw: str        # the raw observation table
    pending: str    # classified responses, one folder per batch
    index: str      # per batch, the runs it touched and their row counts
    ledger: str     # run reports
    rejects: str    # rejected responses with their reason, one folder per batch

    @classmethod
    def under(cls, root: str, raw: str | None = None) -> "IngestPaths":
        root = root.rstrip("/")
        return cls(raw=raw or f"{root}/raw_weather", pending=f"{root}/pending", index=f"{root}/run_index",
                   ledger=f"{root}/run_ledger", rejects=f"{root}/rejected")


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH_KEY, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_KEY).parquet(path))


def batch_load_id(batch_id: int) -> str:
    """A new id for each attempt at a batch; the ledger tells which attempt counts."""
    return f"batch-{batch_id:012d}-{uuid.uuid4().hex}"


def due_runs(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Runs of which more responses have landed than were judged, one ``run_hour`` each."""
    landed = spark.read.parquet(paths.index).groupBy("run_hour").agg(F.sum("responses").alias("landed"))
    ledger = ledger_if_exists(spark, paths.ledger)
    if ledger is None:
        return landed.select("run_hour")
    judged = broadcast_if_small(current_loads(ledger).select("run_hour", "responses"))
    return (landed.join(judged, "run_hour", "left")
            .where(F.coalesce("responses", F.lit(0)) < F.col("landed")).select("run_hour"))


def judge_runs(spark: SparkSession, paths: IngestPaths, due: DataFrame, load_id: str, written_at=None) -> None:
    """Judge the ``due`` runs on all their pending rows, write the passing ones as the load
    ``load_id`` and record the reports.

    The run index tells which batches hold rows of these runs, so only those
    batch folders of the pending table are read.
    """
    written_at = written_at or dt.datetime.now(dt.timezone.utc)
    due = broadcast_if_small(due.checkpoint(eager=True))
    # Batch ids holding due runs: bounded by the number of micro-batches.
    batches = [r[0] for r in spark.read.parquet(paths.index).join(due, "run_hour").select(BATCH_KEY).distinct().collect()]
    if not batches:
        return
    runs = spark.read.parquet(paths.pending).where(F.col(BATCH_KEY).isin(batches)).join(due, "run_hour").drop(BATCH_KEY)
    reports = write_runs(runs, due.withColumn("load_id", F.lit(load_id)), paths.raw, written_at)
    append_ledger(ledger_rows(reports, DONE, written_at), paths.ledger)


class IngestBatch:
    """The ``foreachBatch`` function of the streamed ingest."""

    def __init__(self, paths: IngestPaths):
        self.paths = paths

    def __call__(self, responses: DataFrame, batch_id: int) -> None:
        spark = responses.sparkSession
        runs = classified_runs(responses).checkpoint(eager=True)
        _overwrite_batch(runs.where(F.col("reject_reason").isNotNull())
                         .select(*REJECT_NAMES, "run_hour"),
                         self.paths.rejects, batch_id)
        _overwrite_batch(runs, self.paths.pending, batch_id)
        _overwrite_batch(runs.groupBy("run_hour").agg(F.count("*").alias("responses")), self.paths.index, batch_id)
        newest = spark.read.parquet(self.paths.index).select(F.max("run_hour").alias("newest"))
        # A run is complete once a later run has landed.
        due = due_runs(spark, self.paths).join(F.broadcast(newest), F.col("run_hour") < F.col("newest")).drop("newest")
        judge_runs(spark, self.paths, due, batch_load_id(batch_id))


def flush(spark: SparkSession, paths: IngestPaths, written_at=None) -> None:
    """Judge every run that is due, the newest included (use when the
    source is drained and no later run will arrive)."""
    judge_runs(spark, paths, due_runs(spark, paths), f"flush-{uuid.uuid4().hex}", written_at)


def start_ingest(responses: DataFrame, paths: IngestPaths, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    writer = (responses.writeStream.foreachBatch(IngestBatch(paths))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
