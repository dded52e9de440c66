"""Table layouts, publishing and retention on plain Parquet folders.

The raw observation table is partitioned by ``yyyymm`` (year * 100 + month of
the UTC event time) and, below it, by ``load_id``, the load that wrote the
rows. Every load overwrites only its own ``(yyyymm, load_id)`` folders
(dynamic partition overwrite), so repeating a load after a failure replaces
its rows instead of adding them twice. Readers ignore ``load_id``; time
filters prune on ``yyyymm`` and, inside a folder, on Parquet row-group
statistics, since rows are sorted by city then time and timestamps are
stored as INT64 micros.

Nothing here deletes files. Published tables get a new version folder and a
view is re-pointed at it; retention rewrites months into new folders and
re-points catalog partitions, leaving superseded files for the storage
lifecycle to reclaim.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.time import ts_lit, year_month
from stratus.functions.weather import DATA_SOURCE
from stratus.operators.retention import is_kept, retention_plan
from stratus.schemas import RAW_NAMES
from stratus.sources.tables import PARTITION_KEY

LOAD_KEY = "load_id"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def with_defaults(obs: DataFrame, written_at) -> DataFrame:
    """Fill the columns the raw table defaults when a writer leaves them out:
    ``data_source`` is the provider tag and ``ingested_at`` the write time."""
    defaults = {"data_source": F.lit(DATA_SOURCE), "ingested_at": ts_lit(written_at)}
    return obs.withColumns({c: v for c, v in defaults.items() if c not in obs.columns})


def with_layout(obs: DataFrame, load_id, keep: Sequence[str] = ()) -> DataFrame:
    """The 19 raw columns, those named in ``keep`` and the partition columns of the
    raw table; ``load_id`` is a fixed id or a column computed from ``obs``."""
    load = F.lit(load_id) if isinstance(load_id, str) else load_id
    return obs.withColumn(LOAD_KEY, load).select(
        *RAW_NAMES, *keep, year_month(F.col("timestamp")).alias(PARTITION_KEY), LOAD_KEY)


def sorted_slices(laid_out: DataFrame) -> DataFrame:
    """Rows in contiguous (month, load, city, time) slices, sorted within each.

    Range partitioning gives each task a slice of the sort order, so files
    come out sorted by city then time. The input position closes the range
    key, so even one (city, time) key copied a third of all rows is split
    across tasks instead of landing on one.
    """
    keys = [PARTITION_KEY, LOAD_KEY, "city", "timestamp"]
    return (laid_out.withColumn("_position", F.monotonically_increasing_id())
            .repartitionByRange(*keys, "_position")
            .sortWithinPartitions(*keys)
            .drop("_position"))


def write_observations(obs: DataFrame, path: str, load_id="initial") -> None:
    """Write observations into the raw table layout at ``path``."""
    (sorted_slices(with_layout(obs, load_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_KEY, LOAD_KEY).parquet(path))


def append_load(obs: DataFrame, path: str, load_id, keep: Sequence[str] = ()) -> None:
    """Write one or more small loads (e.g. poll runs) without a range shuffle."""
    laid_out = with_layout(obs, load_id, keep).sortWithinPartitions(PARTITION_KEY, LOAD_KEY, "city", "timestamp")
    (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_KEY, LOAD_KEY).parquet(path))


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw table with its 19 columns and ``yyyymm`` (for pruning)."""
    return spark.read.parquet(path).select(*RAW_NAMES, PARTITION_KEY)


def publish_table(df: DataFrame, name: str, root: str,
                  partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
    """Replace the published table ``name`` in full.

    The rows are written to a new version folder below ``root``; then the
    view ``name`` is re-pointed at it in one catalog statement, so readers
    see either the old or the new table, never a mix.
    """
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/version={uuid.uuid4().hex}"
    out = df
    if sort_by or partition_by:
        # Ranges of the partition and sort columns balance tasks even when the partition column has
        # few values (e.g. years), and each file covers a narrow range of keys.
        out = out.repartitionByRange(*partition_by, *sort_by)
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT * FROM parquet.`{version}`")
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view: it is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_raw_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the raw folder as an external catalog table with its partitions."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                        for f in spark.read.parquet(path).select(*RAW_NAMES).schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}, {PARTITION_KEY} INT, {LOAD_KEY} STRING) "
              f"USING parquet PARTITIONED BY ({PARTITION_KEY}, {LOAD_KEY}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")


def table_partitions(spark: SparkSession, name: str) -> dict[int, list[str]]:
    """Catalog partitions of a raw table: month -> load ids.

    One entry per load and month, so the listing follows the number of loads
    (hourly runs), not the data volume.
    """
    months: dict[int, list[str]] = {}
    for row in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect():
        spec = dict(part.split("=", 1) for part in row[0].split("/"))
        months.setdefault(int(spec[PARTITION_KEY]), []).append(spec[LOAD_KEY])
    return months


def apply_retention(spark: SparkSession, name: str, as_of, rewrite_root: str) -> DataFrame:
    """Enforce the two-year lifetime on the catalog table ``name``.

    Months whose rows have all expired are dropped from the catalog. Months
    holding both kinds are rewritten with their kept rows into a new folder
    below ``rewrite_root``; each rewritten (month, load) partition is then
    re-pointed in one catalog statement, and loads left empty are dropped.
    Returns the plan that was applied.
    """
    table = spark.table(name)
    plan = retention_plan(table, as_of).cache()
    actions = {r.yyyymm: r.action for r in plan.select("yyyymm", "action").collect()}
    partitions = table_partitions(spark, name)
    rewrite = sorted(m for m, a in actions.items() if a == "rewrite")
    written: set[tuple[int, str]] = set()
    target = f"{rewrite_root.rstrip('/')}/retention={uuid.uuid4().hex}"
    if rewrite:
        kept = (table.where(F.col(PARTITION_KEY).isin(rewrite))
                .where(is_kept(F.col("timestamp"), as_of)))
        sorted_slices(kept).write.partitionBy(PARTITION_KEY, LOAD_KEY).parquet(target)
        written = {(r[PARTITION_KEY], r[LOAD_KEY]) for r in
                   spark.read.parquet(target).select(PARTITION_KEY, LOAD_KEY).distinct().collect()}
    for month, action in sorted(actions.items()):
        if action == "keep":
            continue
        for load in partitions.get(month, []):
            spec = f"{PARTITION_KEY}={month}, {LOAD_KEY}='{load}'"
            if action == "rewrite" and (month, load) in written:
                location = f"{target}/{PARTITION_KEY}={month}/{LOAD_KEY}={load}"
                spark.sql(f"ALTER TABLE {_quote(name)} PARTITION ({spec}) SET LOCATION '{location}'")
            else:
                spark.sql(f"ALTER TABLE {_quote(name)} DROP IF EXISTS PARTITION ({spec})")
    spark.catalog.refreshTable(name)
    return plan
