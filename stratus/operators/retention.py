"""Two-year lifetime of stored observations.

A row is kept exactly when its event time plus two calendar years is
strictly after ``as_of`` (29 February plus two years is 28 February).
Adding years is monotonic in the event time, so a slightly wider literal
lower bound is pushed into the scan first and the exact test runs only on
the rows that survive it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import plus_years, shift_years, ts_lit, year_month
from stratus.operators.filters import prune_months
from stratus.sources.tables import PARTITION_KEY

LIFETIME_YEARS = 2


def is_kept(ts: Column, as_of, years: int = LIFETIME_YEARS) -> Column:
    return plus_years(ts, years) > ts_lit(as_of)


def retained(obs: DataFrame, as_of, years: int = LIFETIME_YEARS) -> DataFrame:
    """Rows still within their lifetime at ``as_of``; repeats kept."""
    bound = shift_years(as_of, -years) - dt.timedelta(days=2)
    candidates = prune_months(obs.where(F.col("timestamp") > ts_lit(bound)), low=bound)
    return candidates.where(is_kept(F.col("timestamp"), as_of, years))


def retention_plan(obs: DataFrame, as_of, years: int = LIFETIME_YEARS) -> DataFrame:
    """Per month partition: rows held, rows expired and the action to take."""
    month = F.col(PARTITION_KEY) if PARTITION_KEY in obs.columns else year_month(F.col("timestamp"))
    counts = obs.groupBy(month.alias("yyyymm")).agg(
        F.count("*").alias("rows"),
        F.count_if(~is_kept(F.col("timestamp"), as_of, years)).alias("expired"),
    )
    action = (F.when(F.col("expired") == F.col("rows"), "drop")
              .when(F.col("expired") == 0, "keep").otherwise("rewrite"))
    return counts.select(F.col("yyyymm").cast("int"), F.col("rows").cast("long"),
                         F.col("expired").cast("long"), action.alias("action"))
