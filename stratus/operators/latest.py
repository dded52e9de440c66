"""Latest row per key, with every value taken from that one row.

Rows are ranked by the ``order`` columns (by default the event time, then
the write time) and then by the remaining columns in table order (text by
code point), so the choice is deterministic even among repeated loads.

Two plans give the same rows:

* When the keys are few (checked by counting, e.g. cities), the newest
  value of the first order column is found per key with a hash aggregation
  over two narrow columns, that small table is broadcast, and only rows at
  their key's newest time go on to the final ranking. No full sort happens.
* Otherwise a grouped ``max`` over a struct whose leading fields are the
  ranking picks the greatest row; it aggregates partially on every task,
  so a key holding a third of all rows still sends one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.joins import materialize



# Most keys for the broadcast plan: cities number in the thousands; keys such
# as (insert hour, city) grow with the data and take the grouped plan.
KEY_LIMIT = 100_000


def _ranked_max(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    rest = [c for c in columns if c not in order and c not in keys]
    ranked = F.struct(*[F.col(c) for c in [*order, *rest]])
    latest = df.groupBy(*keys).agg(F.max(ranked).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns if c not in keys])


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[str] = ("timestamp", "ingested_at"),
                   columns: Sequence[str] | None = None,
                   key_limit: int = KEY_LIMIT) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` then by all other columns.

    ``columns`` are the value columns, in table order (default: all columns).
    ``key_limit`` bounds the number of keys for the broadcast plan; pass 0
    to always use the grouped struct maximum.
    """
    columns = list(columns or df.columns)
    if key_limit <= 0:
        return _ranked_max(df, keys, order, columns)
    first = order[0]
    newest = materialize(df.groupBy(*keys).agg(F.max(first).alias("_newest"))
                         .select(*[F.col(k).alias(f"_key_{k}") for k in keys], "_newest"))
    if newest.count() > key_limit:
        return _ranked_max(df, keys, order, columns)
    match = None
    for k in keys:
        same = F.col(k).eqNullSafe(F.col(f"_key_{k}"))
        match = same if match is None else match & same
    at_newest = (df.join(F.broadcast(newest), match)
                 .where(F.col(first).eqNullSafe(F.col("_newest")))
                 .drop(*[f"_key_{k}" for k in keys], "_newest"))
    return _ranked_max(at_newest, keys, order, columns)
