"""Observations stored more than once under one (city, event time) key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.joins import broadcast_if_small, materialize
from stratus.schemas import RAW_NAMES

# Repeated keys are broadcast to the scan up to this many; beyond it both
# sides are shuffled on the key instead.
BROADCAST_KEY_LIMIT = 2_000_000


def duplicate_keys(obs: DataFrame, broadcast_limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Per repeated (city, timestamp): copies, distinct versions, first and
    last write time.

    First only the narrow key columns are shuffled to find the repeated keys
    (partial counts combine before the shuffle). Full rows are then fetched
    for those keys alone: through a broadcast semi-join when their number is
    within ``broadcast_limit`` (checked, not assumed), otherwise through a
    shuffle on the key. Distinct rows are then counted with map-side
    combining, so identical copies collapse on every task before any
    shuffle; a key copied a billion times costs one row per task.
    """
    rows = obs.select(*RAW_NAMES)
    repeated = materialize(rows.groupBy("city", "timestamp").count().where(F.col("count") > 1)
                           .select("city", "timestamp"))
    keys = broadcast_if_small(repeated, broadcast_limit)
    copies = rows.join(keys, ["city", "timestamp"], "left_semi")
    versions = copies.groupBy(*RAW_NAMES).agg(F.count("*").alias("n"))
    return versions.groupBy("city", "timestamp").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count("*").cast("long").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
