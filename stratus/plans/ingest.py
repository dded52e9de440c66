"""Hourly ingest of landed API responses into the raw table.

A poll run is the UTC hour of ``fetched_at``. Each run is judged on its own:
its good responses are flattened and the run passes only if none of them
fails an ingest rule. Passing runs are written as one load of the raw table
per call (a single run, a whole backfill, or a stream's micro-batch), and a
load replaces its own folders when written again.

The ledger says which load holds a run: the one of its newest ``done`` entry.
:func:`read_ingested` shows only those rows, so a run that is ingested again, by
whichever call, replaces its earlier rows, and leaves none if it now fails
the gate. Landed responses are only ever added to. A restarted backfill skips
runs whose responses were all judged; it redoes runs that got more
responses since, and all runs of an interrupted load together.

Loads are small, so :func:`stratus.plans.maintenance.maintain` merges those of a month. The ledger
also names the loads that were merged and the one that took their place, so all readers change over at once.
With a ledger every load gets an id of its own, so that a merged one never comes back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratus.functions.time import as_utc, ts_lit, utc_date, utc_hour
from stratus.operators.current import current_snapshot
from stratus.operators.filters import between_instants
from stratus.operators.joins import broadcast_if_small
from stratus.operators.quality import ingest_rules
from stratus.operators.responses import (
    classify_responses, observation_columns, with_run_hour,
)
from stratus.plans.storage import LOAD_KEY, append_load, with_defaults
from stratus.schemas import OBSERVATION_NAMES, RAW_NAMES, RAW_SCHEMA
from stratus.sources.tables import PARTITION_KEY

RUN_REPORT_NAMES = ["run_hour", "responses", "good", "rejected", "failed_rules", "passed", "rows_written"]
REJECT_NAMES = ["response_id", "city", "status", "fetched_at", "reject_reason"]


def classified_runs(responses: DataFrame) -> DataFrame:
    """One row per response: ``run_hour``, ``response_id``, ``status``,
    ``fetched_at``, ``reject_reason`` and the 18 observation columns (null for rejected responses)."""
    classified = with_run_hour(classify_responses(responses))
    obs = observation_columns(classified)
    good = F.col("reject_reason").isNull()
    values = [c if name in ("city", "country") else F.when(good, c).alias(name)
              for c, name in zip(obs, OBSERVATION_NAMES)]
    return classified.select("run_hour", "response_id", "status", "fetched_at", "reject_reason", *values)


def _rule_counts(good: F.Column) -> list:
    return [F.count_if(good & r.failing).alias(f"_f{i}") for i, r in enumerate(ingest_rules())]


def run_reports(runs: DataFrame) -> DataFrame:
    """Per run hour: responses, good, rejected, failing rules, gate, rows written."""
    good = F.col("reject_reason").isNull()
    rules = ingest_rules()
    agg = runs.groupBy("run_hour").agg(
        F.count("*").alias("responses"),
        F.count_if(good).alias("good"),
        F.count_if(~good).alias("rejected"),
        *_rule_counts(good),
    )
    labels = F.array(*[F.when(F.col(f"_f{i}") > 0, F.lit(f"{r.rule}:{r.column_name}"))
                       for i, r in enumerate(rules)])
    failed = F.array_sort(F.filter(labels, lambda x: x.isNotNull()))
    return (agg.withColumn("failed_rules", failed)
            .withColumn("passed", F.size("failed_rules") == 0)
            .withColumn("rows_written", F.when(F.col("passed"), F.col("good")).otherwise(F.lit(0)).cast("long"))
            .select(*RUN_REPORT_NAMES))


def run_quality_report(runs: DataFrame) -> DataFrame:
    """Per run with at least one good row, one row per ingest rule."""
    good = F.col("reject_reason").isNull()
    rules = ingest_rules()
    agg = (runs.where(good).groupBy("run_hour").agg(*_rule_counts(F.lit(True))))
    entries = F.array(*[
        F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column_name).alias("column_name"),
                 F.col(f"_f{i}").cast("long").alias("failures"))
        for i, r in enumerate(rules)
    ])
    return (agg.select("run_hour", F.inline(entries))
            .withColumn("passed", F.col("failures") == 0))


def run_key_of(run_hour: F.Column) -> F.Column:
    """Name of a poll run: ``run-YYYYMMDDHH`` of its UTC hour; names sort by hour."""
    day = utc_date(run_hour)
    return F.format_string("run-%04d%02d%02d%02d", F.year(day), F.month(day), F.dayofmonth(day),
                           utc_hour(run_hour))


def day_key_of(run_hour: F.Column) -> F.Column:
    """Name of a poll run's UTC day: ``day-YYYYMMDD``."""
    day = utc_date(run_hour)
    return F.format_string("day-%04d%02d%02d", F.year(day), F.month(day), F.dayofmonth(day))


def run_key(run_hour) -> str:
    """Python twin of :func:`run_key_of` for one run hour."""
    return as_utc(run_hour).strftime("run-%Y%m%d%H")


def passing_rows(runs: DataFrame, reports: DataFrame, written_at) -> DataFrame:
    """Good rows of passing runs with ``ingested_at`` set, and ``run_hour`` kept."""
    failing = broadcast_if_small(reports.where(~F.col("passed")).select("run_hour"))
    good = runs.where(F.col("reject_reason").isNull()).drop("ingested_at")
    return with_defaults(good.join(failing, "run_hour", "left_anti"), written_at).select("run_hour", *RAW_NAMES)


LEDGER_SCHEMA = ("run_hour timestamp, load_id string, state string, responses long, good long, "
                 "rejected long, failed_rules array<string>, passed boolean, rows_written long, "
                 "written_at timestamp, recorded_at timestamp, month int, merged_loads array<string>")
STARTED, DONE, MERGED = "started", "done", "merged"
#: Begins the ids of loads that hold merged ones; rows there name their own load in ``written_by``.
MERGE_PREFIX, WRITTEN_BY = "merged-", "written_by"
SNAPSHOT_LOG_SCHEMA = ("city string, current_temp double, current_humidity int, current_pressure int, current_wind_speed double, "
                       "last_updated timestamp, written_at timestamp, written_by string, load_id string")


@dataclass
class IngestResult:
    reports: DataFrame      # one row per run judged
    rows_written: int


def ledger_rows(df: DataFrame, state: str, written_at) -> DataFrame:
    """Rows in the ledger's shape; columns ``df`` lacks are typed nulls."""
    out = df.withColumns({"state": F.lit(state), "written_at": ts_lit(written_at),
                          "recorded_at": F.current_timestamp()})
    fields = [f.strip().split(" ", 1) for f in LEDGER_SCHEMA.split(",")]
    return out.select(*[(F.col(n) if n in out.columns else F.lit(None)).cast(t).alias(n) for n, t in fields])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def append_ledger(rows: DataFrame, path: str) -> None:
    """Add entries in one file, so that readers see all of them or none."""
    rows.coalesce(1).write.mode("append").parquet(path)


def current_loads(ledger: DataFrame) -> DataFrame:
    """Per run, its newest ``done`` entry: ``current_load``, ``passed`` and ``responses``."""
    newest = F.max_by(F.struct(F.col("load_id").alias("current_load"), "passed", "responses"), "recorded_at")
    return (ledger.where(F.col("state") == DONE).groupBy("run_hour").agg(newest.alias("newest"))
            .select("run_hour", "newest.*"))


def stored_rows(spark: SparkSession, raw_path: str, ledger: DataFrame) -> DataFrame:
    """Rows of all loads that stand, with run, month and load, and whether the ledger shows them (``is_current``).

    Loads that were merged are not read again, nor are merges that never reached the ledger. Their
    names come to the driver: one for each load and month.
    """
    merges = ledger.where(F.col("state") == MERGED).select("month", "load_id", "merged_loads").collect()
    place = F.concat_ws("/", PARTITION_KEY, LOAD_KEY)
    stands = ((~F.col(LOAD_KEY).startswith(MERGE_PREFIX) | place.isin([f"{m.month}/{m.load_id}" for m in merges]))
              & ~place.isin([f"{m.month}/{load}" for m in merges for load in m.merged_loads]))
    schema = (StructType(list(RAW_SCHEMA.fields)).add("run_hour", "timestamp").add(WRITTEN_BY, "string")
              .add(PARTITION_KEY, "integer").add(LOAD_KEY, "string"))
    loads = broadcast_if_small(current_loads(ledger).where("passed").select("run_hour", "current_load"))
    shown = F.col("run_hour").isNull() | (F.coalesce(WRITTEN_BY, LOAD_KEY) == F.col("current_load"))
    return (spark.read.schema(schema).parquet(raw_path).where(stands).join(loads, "run_hour", "left")
            .withColumn("is_current", F.coalesce(shown, F.lit(False))).drop("current_load"))


def read_ingested(spark: SparkSession, raw_path: str, ledger_path: str) -> DataFrame:
    """Rows of the raw table as the ledger has them: each run once, from its current load.

    Rows that were stored without a run (an initial load) are always shown.
    """
    return stored_rows(spark, raw_path, read_ledger(spark, ledger_path)).where("is_current").select(*RAW_NAMES, PARTITION_KEY)


def read_snapshots(spark: SparkSession, snapshot_path: str, ledger_path: str) -> DataFrame:
    """The current-weather log without snapshots of loads that no longer hold a passing run."""
    loads = broadcast_if_small(current_loads(read_ledger(spark, ledger_path)).where("passed")
                               .select(F.col("current_load").alias(WRITTEN_BY)).distinct())
    return spark.read.schema(SNAPSHOT_LOG_SCHEMA).parquet(snapshot_path).join(loads, WRITTEN_BY, "left_semi").drop(WRITTEN_BY, LOAD_KEY)


def daily_health(ledger: DataFrame) -> DataFrame:
    """Per UTC date, its poll runs by their last outcome: passed, failed, the rules that failed and the rows written."""
    last = F.max_by(F.struct("passed", "failed_rules", "rows_written"), "recorded_at")
    runs = ledger.where(F.col("state") == DONE).groupBy("run_hour").agg(last.alias("last")).select("run_hour", "last.*")
    return runs.groupBy(utc_date(F.col("run_hour")).alias("date")).agg(
        F.count("*").alias("runs"), F.count_if("passed").alias("passed"), F.count_if(~F.col("passed")).alias("failed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("failed_rules")))).alias("failed_rules"),
        F.sum("rows_written").alias("rows_written"))


def read_rejects(spark: SparkSession, rejects_path: str, ledger_path: str) -> DataFrame:
    """Rejected responses of every run's current load, with their first reason."""
    loads = broadcast_if_small(current_loads(read_ledger(spark, ledger_path)))
    return (spark.read.parquet(rejects_path).join(loads, "run_hour")
            .where(F.col(LOAD_KEY) == F.col("current_load")).select(*REJECT_NAMES))


def write_by_load(df: DataFrame, path: str) -> None:
    """Write rows below their ``load_id``, replacing what that load wrote before."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD_KEY).parquet(path))


def _unfinished(responses: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that need no work, and the load under which each run of an interrupted load is redone.

    An interrupted load has a run that was started but not done under it. Both
    results have one row per run.
    """
    runs = ledger.where(F.col("state") != MERGED).groupBy("run_hour", "load_id").agg(F.bool_or(F.col("state") == DONE).alias("is_done"))
    broken = runs.where(~F.col("is_done")).select("load_id").distinct()
    redone = (runs.join(broken, "load_id", "left_semi")
              .groupBy("run_hour").agg(F.max("load_id").alias("carried_load")))
    landed = with_run_hour(responses).groupBy("run_hour").agg(F.count("*").alias("responses"))
    finished = (current_loads(ledger).join(landed, ["run_hour", "responses"], "left_semi")
                .join(redone, "run_hour", "left_anti").select("run_hour"))
    return finished, redone


def write_runs(runs: DataFrame, loads: DataFrame, raw_path: str, written_at, by_load: bool = False) -> DataFrame:
    """Judge the classified ``runs`` and write the passing ones to the raw table.

    ``loads`` maps each ``run_hour`` to the ``load_id`` its rows are written
    under (one row per run, so its size follows the calendar, not the data).
    Every (month, load) folder written is replaced as a whole, so writing the
    same runs under the same load again never duplicates rows. With ``by_load`` each load is gathered
    first, so that many small loads are one file each.
    Returns the run reports with their ``load_id``.
    """
    loads = broadcast_if_small(loads)
    reports = run_reports(runs).join(loads, "run_hour").checkpoint(eager=True)
    rows = passing_rows(runs, reports, written_at).join(loads, "run_hour")
    if by_load:
        rows = rows.repartition("load_id")
    append_load(rows, raw_path, F.col("load_id"), keep=["run_hour"])
    return reports


def ingest_runs(spark: SparkSession, responses: DataFrame, raw_path: str, written_at,
                ledger_path: str | None = None, snapshot_path: str | None = None,
                skip_done: bool = True, load_id: str | None = None,
                rejects_path: str | None = None, load_of: Callable[[F.Column], F.Column] | None = None,
                snapshot_key: str | None = None) -> IngestResult:
    """Judge every run in ``responses`` and write the passing ones, as one load or as ``load_of`` parts them.

    The classified rows are checkpointed to the shared folder once, so the
    gate and the write see the same rows and JSON is parsed a single time.
    With a ledger, the call is restartable: before writing, each run is
    recorded as ``started`` under the load id it is written with, and as ``done``
    afterwards. Finished runs are skipped; all runs of an interrupted
    load are redone under its id, which replaces whatever that call managed to write.
    Rejected responses go to ``rejects_path`` with their status and reason.
    """
    load_id = load_id or f"load-{uuid.uuid4().hex}"
    runs = classified_runs(responses)
    ledger = ledger_if_exists(spark, ledger_path) if ledger_path else None
    carried = None
    if ledger is not None and skip_done:
        finished, carried = (broadcast_if_small(part.checkpoint(eager=True)) for part in _unfinished(responses, ledger))
        runs = runs.join(finished, "run_hour", "left_anti")
    runs = runs.checkpoint(eager=True)
    loads = runs.select("run_hour").distinct()
    new_load = F.concat(load_of(F.col("run_hour")), F.lit(f"-{load_id}")) if load_of else F.lit(load_id)
    if carried is not None:
        loads = (loads.join(carried, "run_hour", "left")
                 .select("run_hour", F.coalesce("carried_load", new_load).alias("load_id")))
    else:
        loads = loads.withColumn("load_id", new_load)
    loads = loads.checkpoint(eager=True)
    if ledger_path:
        append_ledger(ledger_rows(loads, STARTED, written_at), ledger_path)
    if rejects_path:
        rejects = runs.where(F.col("reject_reason").isNotNull()).join(broadcast_if_small(loads), "run_hour")
        write_by_load(rejects.select(*REJECT_NAMES, "run_hour", LOAD_KEY), rejects_path)
    reports = write_runs(runs, loads, raw_path, written_at, by_load=load_of is not None)
    if snapshot_path:
        written_rows = passing_rows(runs, reports, written_at).drop("run_hour")
        snapshot = current_snapshot(written_rows, written_at)
        write_by_load(snapshot.withColumns({"written_at": ts_lit(written_at), WRITTEN_BY: F.lit(load_id),
                                             LOAD_KEY: F.lit(snapshot_key or load_id)}), snapshot_path)
    if ledger_path:
        append_ledger(ledger_rows(reports, DONE, written_at), ledger_path)
    written = reports.agg(F.sum("rows_written")).first()[0] or 0
    return IngestResult(reports=reports.select(*RUN_REPORT_NAMES), rows_written=int(written))


def batch_ingest(spark: SparkSession, responses: DataFrame, run_hour, as_of, raw_path: str,
                 snapshot_path: str | None = None, ledger_path: str | None = None,
                 rejects_path: str | None = None) -> IngestResult:
    """Ingest the one poll run whose responses landed in [run_hour, run_hour + 1h)."""
    start = as_utc(run_hour)
    run = between_instants(responses, start, start + dt.timedelta(hours=1), "fetched_at")
    key = run_key(start)
    return ingest_runs(spark, run, raw_path, as_of, ledger_path=ledger_path, snapshot_path=snapshot_path, skip_done=False,
                       load_id=f"{key}-{uuid.uuid4().hex}" if ledger_path else key, rejects_path=rejects_path, snapshot_key=key)


def backfill(spark: SparkSession, responses: DataFrame, raw_path: str, ledger_path: str,
             written_at=None, rejects_path: str | None = None,
             load_of: Callable[[F.Column], F.Column] | None = None) -> IngestResult:
    """Ingest every landed response as the run it belongs to, each gated alone.

    All runs are written as one load, or as the loads that ``load_of`` names by their run hour. A backfill that runs again skips runs
    whose responses were all judged and redoes interrupted loads under their own id.
    """
    written_at = written_at or dt.datetime.now(dt.timezone.utc)
    return ingest_runs(spark, responses, raw_path, written_at, ledger_path=ledger_path, rejects_path=rejects_path,
                       load_of=load_of)


def ledger_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return read_ledger(spark, path)
    except AnalysisException:
        return None
