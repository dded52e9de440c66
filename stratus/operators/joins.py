"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on the rows of a broadcast side: bookkeeping tables here hold
# one row per hour, month or city, far below it.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``limit`` rows.

    The rows are counted, not assumed; a larger side is left to a shuffle
    join. Meant for small, already reduced sides (run lists, key sets).
    """
    return F.broadcast(df) if df.count() <= limit else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once before it is used twice.

    Checkpoints to the shared folder when ``spark.checkpoint.dir`` is set, so
    losing an executor does not recompute it; otherwise caches it.
    """
    if df.sparkSession.conf.get("spark.checkpoint.dir", None):
        return df.checkpoint(eager=True)
    cached = df.cache()
    cached.count()
    return cached
