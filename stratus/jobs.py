"""Ready-to-run jobs over a folder of tables: ``job(spark, tables_dir)``.

Each job reads the tables it needs from ``tables_dir`` (``<name>.parquet``),
runs one query over the whole of them and returns the result DataFrame.
Jobs that store tables or run streams work below the shared folder named by
``spark.checkpoint.dir``, in a fresh sub-folder per call.

Parameters a query needs are derived from the data, so that a job run is
reproducible:

* ``as_of`` is the newest event time in ``raw_weather`` (the table is
  looked at as of its latest reading);
* a one-city query takes the city with the most readings (ties: smallest name);
* the retention jobs look one year past the newest reading, when the first
  year of readings has expired;
* a one-run ingest takes the newest poll run, written at its hour's end;
* a one-insert snapshot takes the newest insert hour of ``ingested_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.time import shift_years, ts_lit
from stratus.operators import audits, current, daily, duplicates, enrich, neighbours, precipitation, quality, responses, rollups, series
from stratus.operators import retention as lifetime
from stratus.operators.filters import between_dates, between_instants
from stratus.plans import ingest as ingest_plan
from stratus.plans import cleaning, maintenance, models, recovery, refresh, storage
from stratus.schemas import RAW_NAMES, RAW_SCHEMA
from stratus.session import new_job_dir, prepare_session
from stratus.sources import tables
from stratus.streaming import alerts as alert_stream
from stratus.streaming import hourly_rollup as rollup_stream
from stratus.streaming import ingest as ingest_stream
from stratus.streaming import publish
from stratus.streaming import readings as reading_stream
from stratus.streaming import running_averages as averages_stream
from stratus.streaming import snapshots as snapshot_stream
from stratus.streaming.messages import message_replays as replay_summary
from stratus.streaming.messages import parse_messages as decode_messages
from stratus.streaming.messages import stale_messages as late_records
from stratus.streaming.sinks import FileChangeLog, JdbcChangeLog, latest_per_key_in_log

STATS_DAYS = 30


# ---------------------------------------------------------------- inputs

def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return tables.read_observations(spark, _path(tables_dir, "raw_weather"))


def landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return tables.read_responses(spark, _path(tables_dir, "weather_responses"))


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return tables.read_messages(spark, _path(tables_dir, "weather_messages"))


def newest_reading(obs: DataFrame) -> dt.datetime:
    """The newest event time of the table, as an aware UTC datetime."""
    value = obs.select(F.unix_micros("timestamp").alias("t")).agg(F.max("t")).first()[0]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=value)


def busiest_city(obs: DataFrame) -> str:
    row = (obs.groupBy("city").count()
           .orderBy(F.desc("count"), F.asc("city")).select("city").first())
    return row[0]


def newest_and_busiest(obs: DataFrame) -> tuple[dt.datetime, str]:
    """``newest_reading`` and ``busiest_city`` from one per-city aggregation."""
    per_city = obs.groupBy("city").agg(F.count("*").alias("n"), F.max(F.unix_micros("timestamp")).alias("t"))
    # Busiest: most readings, then the smallest name.
    row = per_city.agg(F.max("t").alias("t"), F.min_by("city", F.struct(F.negative("n"), "city")).alias("city")).first()
    newest = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=row.t)
    return newest, row.city


def _newest_hour(df: DataFrame, column: str) -> dt.datetime:
    seconds = df.select(F.unix_seconds(column).alias("s")).agg(F.max("s")).first()[0]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds - seconds % 3600)


def retention_as_of(obs: DataFrame) -> dt.datetime:
    return shift_years(newest_reading(obs), 1)


# ---------------------------------------------------------------- read queries

def current_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading of every city that reported in the last hour."""
    obs = observations(spark, tables_dir)
    return current.current_all_cities(obs, newest_reading(obs))


def current_one_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading ever stored of the busiest city."""
    obs = observations(spark, tables_dir)
    as_of, city = newest_and_busiest(obs)
    return current.current_weather(obs, as_of, city)


def latest_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored reading of every city, however old."""
    return current.latest_per_city(observations(spark, tables_dir))


def daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily history of the busiest city over the 30 days up to as_of, by date."""
    obs = observations(spark, tables_dir)
    as_of, city = newest_and_busiest(obs)
    return daily.city_history(obs, city, as_of=as_of, days=STATS_DAYS)


def daily_history_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily history of every city over the 30 days up to as_of."""
    obs = observations(spark, tables_dir)
    end = newest_reading(obs).date()
    return daily.daily_history(between_dates(obs, end - dt.timedelta(days=STATS_DAYS), end))


def list_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct city name, sorted by code point."""
    return daily.list_cities(observations(spark, tables_dir))


def city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-day statistics of the busiest city."""
    obs = observations(spark, tables_dir)
    as_of, city = newest_and_busiest(obs)
    return daily.recent_city_stats(obs, as_of, city, days=STATS_DAYS)


def city_stats_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-day statistics of every city, in one pass."""
    obs = observations(spark, tables_dir)
    return daily.recent_city_stats(obs, newest_reading(obs), days=STATS_DAYS)


def enrich_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading with Fahrenheit, daytime flag and temperature class."""
    return enrich.enrich(observations(spark, tables_dir))


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest rules audited over the whole stored table."""
    return quality.quality_report(observations(spark, tables_dir), quality.ingest_rules())


def duplicate_observation_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, event time) keys stored more than once."""
    return duplicates.duplicate_keys(observations(spark, tables_dir))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored city spellings that fold to the same name."""
    return audits.city_name_variants(observations(spark, tables_dir))


def ingest_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, how late (or early) readings were written."""
    return audits.ingest_lag_report(observations(spark, tables_dir))


def stale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested cities with their latest reading, flagged when none is from the last day."""
    obs = observations(spark, tables_dir)
    locations = tables.read_locations(spark, _path(tables_dir, "locations"))
    return audits.stale_locations(locations, obs, newest_reading(obs))


def response_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested city: responses landed, good, and rejected by reason."""
    locations = tables.read_locations(spark, _path(tables_dir, "locations"))
    classified = responses.classify_responses(landed_responses(spark, tables_dir))
    return audits.response_outcomes(locations, classified)


# ---------------------------------------------------------------- models and rollups

def staging_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging model: each city's latest reading since yesterday."""
    obs = observations(spark, tables_dir)
    return storage.publish_view(models.staging_current(obs, newest_reading(obs)), "stg_weather_current")


def staging_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six column tests of the staging model."""
    obs = observations(spark, tables_dir)
    return models.staging_quality_report(models.staging_current(obs, newest_reading(obs)))


def build_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view, its tests, and the mart built from it; returns the mart."""
    obs = observations(spark, tables_dir)
    return models.build_models(obs, newest_reading(obs), new_job_dir(spark, "mart")).mart


def daily_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mart over all stored readings, published in full."""
    mart = daily.daily_fact(observations(spark, tables_dir))
    return storage.publish_table(mart, "fact_weather_daily", new_job_dir(spark, "daily_fact"),
                                 sort_by=("city", "date"))


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rollup of all stored readings, written sorted by city, date, hour."""
    obs = observations(spark, tables_dir)
    rolled = rollups.hourly_rollup(obs, newest_reading(obs))
    return storage.publish_table(rolled, "weather_hourly", new_job_dir(spark, "hourly_rollup"),
                                 sort_by=("city", "date", "hour"))


def hourly_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollups of every hourly insert, merged per (city, date, hour)."""
    return rollups.merge_hourly(rollups.rollups_per_insert(observations(spark, tables_dir)))


def history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily history table, written partitioned by year and sorted by city, date."""
    obs = observations(spark, tables_dir)
    table = daily.history_table(obs, newest_reading(obs)).withColumn("year", F.year("date"))
    published = storage.publish_table(table, "weather_history", new_job_dir(spark, "history_table"),
                                      partition_by=("year",), sort_by=("city", "date"))
    return published.drop("year")


def current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of the newest hourly insert, appended to the current-weather log."""
    obs = observations(spark, tables_dir)
    start = _newest_hour(obs, "ingested_at")
    end = start + dt.timedelta(hours=1)
    snapshot = current.current_snapshot(between_instants(obs, start, end, "ingested_at"), end)
    log = new_job_dir(spark, "current_snapshot")
    snapshot.withColumn("insert_hour", ts_lit(start)).write.mode("append").parquet(log)
    return spark.read.parquet(log).drop("insert_hour")


def current_from_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current weather as readers of the snapshot log see it."""
    obs = observations(spark, tables_dir)
    return current.current_from_snapshots(current.snapshots_per_insert(obs))


def update_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the daily history and hourly rollup tables after the newest hourly insert; return the refreshed days."""
    obs = observations(spark, tables_dir)
    start = _newest_hour(obs, "ingested_at")
    root = new_job_dir(spark, "aggregates")
    return refresh.refresh_aggregates(obs, start, start + dt.timedelta(hours=1), f"{root}/weather_history", f"{root}/weather_hourly")


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean observation table, and beside it the rows set aside with their reason; return the clean one."""
    locations = tables.read_locations(spark, _path(tables_dir, "locations"))
    cleaned = cleaning.clean_observations(observations(spark, tables_dir), locations)
    root = new_job_dir(spark, "clean")
    cleaned.set_aside.write.parquet(f"{root}/set_aside")
    storage.write_observations(cleaned.clean, f"{root}/observations", load_id="clean")
    return storage.read_raw_table(spark, f"{root}/observations").drop(tables.PARTITION_KEY)


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An even hourly series per requested place from its clean readings, for charts and models; gaps over six hours stay open."""
    locations = tables.read_locations(spark, _path(tables_dir, "locations"))
    return series.hourly_series(cleaning.clean_observations(observations(spark, tables_dir), locations).clean)


def neighbour_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperatures beside those of the places around, to find mistaken places and faulty sensors."""
    locations = tables.read_locations(spark, _path(tables_dir, "locations"))
    return neighbours.neighbour_check(cleaning.clean_observations(observations(spark, tables_dir), locations).clean, locations)


# ---------------------------------------------------------------- storage and retention

def write_raw_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the observations in the raw table layout and read them back."""
    path = f"{new_job_dir(spark, 'raw_weather')}/raw_weather"
    storage.write_observations(observations(spark, tables_dir), path)
    return storage.read_raw_table(spark, path)


def retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the two-year lifetime to a stored copy of the table; return what remains."""
    obs = observations(spark, tables_dir)
    as_of = retention_as_of(obs)
    root = new_job_dir(spark, "retention")
    storage.write_observations(obs, f"{root}/raw_weather")
    name = f"raw_weather_{root.rsplit('-', 1)[-1]}"
    storage.register_raw_table(spark, name, f"{root}/raw_weather")
    storage.apply_retention(spark, name, as_of, f"{root}/rewrites")
    return spark.table(name).select(*RAW_NAMES)


def retention_partition_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: rows held, rows expired and whether to keep, rewrite or drop."""
    obs = observations(spark, tables_dir)
    return lifetime.retention_plan(obs, retention_as_of(obs))


# ---------------------------------------------------------------- responses and ingest

def flatten_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good landed responses as observation rows with landing id and time."""
    return responses.flatten_responses(landed_responses(spark, tables_dir))


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses that cannot become observations, with their reason."""
    return responses.rejected_responses(landed_responses(spark, tables_dir))


def daily_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rain and snow per requested place."""
    return precipitation.daily_precipitation(landed_responses(spark, tables_dir))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll run with good rows, failures of each ingest rule."""
    return ingest_plan.run_quality_report(ingest_plan.classified_runs(landed_responses(spark, tables_dir)))


def ingest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every poll run."""
    return ingest_plan.run_reports(ingest_plan.classified_runs(landed_responses(spark, tables_dir)))


def batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the newest poll run into a fresh raw table; return its rows."""
    landed = landed_responses(spark, tables_dir)
    run_hour = _newest_hour(landed, "fetched_at")
    root = new_job_dir(spark, "batch_ingest")
    ingest_plan.batch_ingest(spark, landed, run_hour, run_hour + dt.timedelta(hours=1), f"{root}/raw_weather",
                             snapshot_path=f"{root}/weather_current", ledger_path=f"{root}/run_ledger",
                             rejects_path=f"{root}/rejected")
    return _ingested_or_empty(spark, root)


def backfill_ingest_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed response as its own poll run; return the raw table."""
    root = new_job_dir(spark, "backfill")
    ingest_plan.backfill(spark, landed_responses(spark, tables_dir), f"{root}/raw_weather", f"{root}/run_ledger",
                         rejects_path=f"{root}/rejected")
    return _ingested_or_empty(spark, root)


def recover_failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed response, then save the sound rows of the runs that failed the gate; return the raw table."""
    landed = landed_responses(spark, tables_dir)
    root = new_job_dir(spark, "recovered")
    paths = f"{root}/raw_weather", f"{root}/run_ledger"
    ingest_plan.backfill(spark, landed, *paths, rejects_path=f"{root}/rejected")
    recovery.recover_failed_runs(spark, landed, *paths, f"{root}/rejected")
    return _ingested_or_empty(spark, root)


def _ingested_or_empty(spark: SparkSession, root: str) -> DataFrame:
    try:
        return ingest_plan.read_ingested(spark, f"{root}/raw_weather", f"{root}/run_ledger").drop(tables.PARTITION_KEY)
    except AnalysisException:  # nothing passed the gate, so no table was written
        return spark.createDataFrame([], RAW_SCHEMA)


def maintain_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed runs, one load a day, then expire old readings and merge the loads; return the table.

    The table is maintained as of one year after the newest response.
    """
    landed = landed_responses(spark, tables_dir)
    as_of = shift_years(_newest_hour(landed, "fetched_at"), 1)
    root = new_job_dir(spark, "maintained")
    ingest_plan.backfill(spark, landed, f"{root}/raw_weather", f"{root}/run_ledger", rejects_path=f"{root}/rejected",
                         load_of=ingest_plan.day_key_of)
    try:
        maintenance.maintain(spark, f"{root}/raw_weather", f"{root}/run_ledger", as_of)
    except AnalysisException:  # nothing passed the gate, so no table was written
        return spark.createDataFrame([], RAW_SCHEMA)
    return _ingested_or_empty(spark, root)


def daily_ingest_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed response; per UTC date, the outcomes that the run ledger holds."""
    root = new_job_dir(spark, "ingest_health")
    ingest_plan.backfill(spark, landed_responses(spark, tables_dir), f"{root}/raw_weather", f"{root}/run_ledger",
                         rejects_path=f"{root}/rejected")
    return ingest_plan.daily_health(ingest_plan.read_ledger(spark, f"{root}/run_ledger"))


# ---------------------------------------------------------------- streams

def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded into the six observation fields."""
    return decode_messages(topic_records(spark, tables_dir))


def stale_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, topic records that landed over ten minutes after their event time."""
    return late_records(topic_records(spark, tables_dir))


def message_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, decodable records and resends."""
    return replay_summary(decode_messages(topic_records(spark, tables_dir)))


def stream_running_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic to the end; per city, the final running averages."""
    prepare_session(spark)
    root = new_job_dir(spark, "running_averages")
    sink = FileChangeLog(f"{root}/weather_realtime_agg")
    source = tables.stream_messages(spark, _path(tables_dir, "weather_messages"))
    averages_stream.start_running_averages(source, sink, f"{root}/checkpoint", available_now=True).awaitTermination()
    return latest_per_key_in_log(sink.read(spark), ["city"])


def stream_sink_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a database table through JDBC; return the change log."""
    prepare_session(spark)
    root = new_job_dir(spark, "jdbc_sink")
    sink = JdbcChangeLog(f"jdbc:derby:{root}/db;create=true", "weather_realtime_agg",
                         driver="org.apache.derby.jdbc.EmbeddedDriver")
    source = tables.stream_messages(spark, _path(tables_dir, "weather_messages"))
    averages_stream.start_running_averages(source, sink, f"{root}/checkpoint", available_now=True).awaitTermination()
    return sink.read(spark)


def stream_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw table; return the hourly rollup table folded from its parts."""
    prepare_session(spark)
    root = new_job_dir(spark, "hourly_stream")
    source = tables.stream_observations(spark, _path(tables_dir, "raw_weather"))
    rollup_stream.start_hourly_rollup(source, f"{root}/weather_hourly", f"{root}/checkpoint",
                                      available_now=True).awaitTermination()
    return rollup_stream.read_rollup(spark, f"{root}/weather_hourly")


def stream_publish_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored observation as a message, to files that stand in for the topic; return the messages."""
    prepare_session(spark)
    root = new_job_dir(spark, "published")
    source = tables.stream_observations(spark, _path(tables_dir, "raw_weather"))
    publish.start_publishing(source, f"{root}/checkpoint", "parquet", {"path": f"{root}/topic"}, available_now=True).awaitTermination()
    return spark.read.schema("topic string, key binary, value binary").parquet(f"{root}/topic")


def stream_store_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a table that holds each reading once; return the table."""
    prepare_session(spark)
    root = new_job_dir(spark, "readings")
    table = reading_stream.ReadingTable(root)
    source = tables.stream_messages(spark, _path(tables_dir, "weather_messages"))
    reading_stream.start_storing(source, table, f"{root}/checkpoint", available_now=True).awaitTermination()
    return table.read(spark)


def stream_temperature_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic to the end; return the frost and heat alerts per city."""
    prepare_session(spark)
    root = new_job_dir(spark, "alerts")
    log = alert_stream.AlertLog(root)
    source = tables.stream_messages(spark, _path(tables_dir, "weather_messages"))
    alert_stream.start_alerts(source, log, f"{root}/checkpoint", available_now=True).awaitTermination()
    return log.read(spark)


def stream_current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw table as hourly inserts; return the current-weather table."""
    prepare_session(spark)
    root = new_job_dir(spark, "snapshot_stream")
    source = tables.stream_observations(spark, _path(tables_dir, "raw_weather"))
    snapshot_stream.start_snapshots(source, f"{root}/weather_current", f"{root}/checkpoint",
                                    available_now=True).awaitTermination()
    return snapshot_stream.current_from_log(spark, f"{root}/weather_current")


def stream_ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed responses through the gated ingest; return the raw table."""
    prepare_session(spark)
    root = new_job_dir(spark, "ingest_stream")
    paths = ingest_stream.IngestPaths.under(root)
    source = tables.stream_responses(spark, _path(tables_dir, "weather_responses"))
    ingest_stream.start_ingest(source, paths, f"{root}/checkpoint", available_now=True).awaitTermination()
    ingest_stream.flush(spark, paths)
    return _ingested_or_empty(spark, root)
