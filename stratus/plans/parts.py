"""Tables kept current by numbered parts instead of rewrites.

Every change is written as a part of its own, below ``part=<number>``; writing a part again replaces it, so a
change that is repeated after a failure counts once. Readers fold the parts together. :func:`compact`
stores the folded rows of all parts so far; a one-row entry then makes readers start from
them, so they see the table before or after, never a mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"


def write_part(df: DataFrame, path: str, part: int) -> None:
    """Store ``df`` as part number ``part``, in place of what that part held."""
    df.write.mode("overwrite").parquet(f"{path}/parts/{PART}={part}")


def _folded_up_to(spark: SparkSession, path: str) -> int | None:
    try:
        return spark.read.schema("upto long").parquet(f"{path}/folded_log").agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the last compaction and of all later parts, each with its ``part`` number."""
    upto = _folded_up_to(spark, path)
    rows = spark.read.schema(f"{schema}, {PART} long").parquet(f"{path}/parts")
    if upto is None:
        return rows
    return rows.where(F.col(PART) > upto).unionByName(spark.read.schema(f"{schema}, {PART} long").parquet(f"{path}/folded/upto={upto}"))


def parts_before(spark: SparkSession, path: str, schema: str, part: int) -> DataFrame:
    """Rows of the parts with smaller numbers; none if nothing was written yet."""
    try:
        return read_parts(spark, path, schema).where(F.col(PART) < part)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {PART} long")


def compact(spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Fold all parts so far into one; ``fold`` has to keep each row's greatest part number.

    To be called between changes, not during one.
    """
    rows = read_parts(spark, path, schema)
    upto = rows.agg(F.max(PART)).first()[0]
    if upto is None or upto == _folded_up_to(spark, path):
        return
    fold(rows).write.mode("overwrite").parquet(f"{path}/folded/upto={upto}")
    spark.range(1).select(F.lit(upto).cast("long").alias("upto")).coalesce(1).write.mode("append").parquet(f"{path}/folded_log")
