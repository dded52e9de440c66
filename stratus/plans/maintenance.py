"""Upkeep of the ingested raw table: expired readings go, and a month's small loads become one.

A month is rewritten as a new load beside the old ones. Only the entry in the ledger makes it count, and
takes the old loads out, so readers see a month before or after its change and an interrupted call
leaves nothing behind but files that nobody reads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.joins import broadcast_if_small
from stratus.operators.retention import is_kept
from stratus.plans.ingest import DONE, MERGE_PREFIX, MERGED, WRITTEN_BY, append_ledger, ledger_rows, read_ledger, stored_rows
from stratus.plans.storage import LOAD_KEY, sorted_slices, with_layout
from stratus.sources.tables import PARTITION_KEY


def maintain(spark: SparkSession, raw_path: str, ledger_path: str, as_of) -> DataFrame:
    """Apply the lifetime of readings at ``as_of`` and merge the loads of each month.

    Months that consist of one load without expired or replaced rows stay as they are, so a second call changes nothing. Loads
    that arrive meanwhile are kept apart until the next call. Returns one row per changed month: ``month``,
    ``merged_loads``, and the ``rows`` it held and ``kept``; a month that keeps none is gone for readers.
    """
    ledger = read_ledger(spark, ledger_path)
    # Loads that are still being written, or were given up, are not touched.
    done = broadcast_if_small(ledger.where(F.col("state").isin(DONE, MERGED)).select(LOAD_KEY).distinct().withColumn("is_done", F.lit(True)))
    rows = (stored_rows(spark, raw_path, ledger).join(done, LOAD_KEY, "left")
            .where(F.col("run_hour").isNull() | F.col("is_done")))
    stays = F.col("is_current") & is_kept(F.col("timestamp"), as_of)
    months = rows.groupBy(F.col(PARTITION_KEY).alias("month")).agg(
        F.collect_set(LOAD_KEY).alias("merged_loads"), F.count("*").alias("rows"), F.count_if(stays).alias("kept"))
    # One row per month, fixed before anything is written.
    changed = months.where((F.size("merged_loads") > 1) | (F.col("kept") < F.col("rows"))).checkpoint(eager=True)
    if changed.isEmpty():
        return changed
    load_id = f"{MERGE_PREFIX}{uuid.uuid4().hex}"
    merged = (rows.where(stays).join(broadcast_if_small(changed.select("month", "merged_loads")), F.col(PARTITION_KEY) == F.col("month"))
              .where(F.array_contains("merged_loads", F.col(LOAD_KEY)))
              .withColumn(WRITTEN_BY, F.coalesce(WRITTEN_BY, LOAD_KEY)))
    (sorted_slices(with_layout(merged, load_id, keep=["run_hour", WRITTEN_BY])).write.mode("append")
     .partitionBy(PARTITION_KEY, LOAD_KEY).parquet(raw_path))
    entries = changed.select("month", "merged_loads").withColumn("load_id", F.lit(load_id))
    append_ledger(ledger_rows(entries, MERGED, dt.datetime.now(dt.timezone.utc)), ledger_path)
    return changed
