"""Raw table layout, retention on the catalog, publishing and ingest writes."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from conftest import physical_plan, raw_frame, raw_row
from stratus.operators.filters import between_dates
from stratus.operators.retention import retained, retention_plan
from stratus.plans import ingest, storage
from stratus.schemas import RAW_NAMES, RESPONSE_SCHEMA
from stratus.sources.tables import read_observations


@pytest.fixture(scope="module")
def sample(spark):
    rows = [
        raw_row("A", "2024-01-31 23:59:59", -5, 20),
        raw_row("A", "2024-02-01 00:00:00", 0, 30),
        raw_row("B", "2024-02-29 10:00:00", 1, 40),
        raw_row("B", "2024-02-29 10:00:00", 1, 40),
        raw_row("C", "2024-03-15 08:00:00", 2, 50),
        raw_row("D", "2026-01-15 08:00:00", 3, 60),
    ]
    return raw_frame(spark, rows)


def test_raw_layout_round_trip(spark, scratch, sample):
    path = f"{scratch}/raw"
    storage.write_observations(sample, path)
    back = storage.read_raw_table(spark, path)
    months = sorted(os.path.basename(p) for p in glob.glob(f"{path}/yyyymm=*"))
    assert months == ["yyyymm=202401", "yyyymm=202402", "yyyymm=202403", "yyyymm=202601"]
    assert back.where(F.col("yyyymm") != F.year("timestamp") * 100 + F.month("timestamp")).count() == 0
    assert diff_rows([tuple(r) for r in back.drop("yyyymm").collect()], [tuple(r) for r in sample.collect()]) == []


def test_time_filters_reach_the_scan_and_prune_months(spark, scratch, sample):
    path = f"{scratch}/raw"
    storage.write_observations(sample, path)
    plan = physical_plan(between_dates(read_observations(spark, path), "2024-02-01", "2024-02-29"))
    assert "PartitionFilters: [isnotnull(yyyymm" in plan
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    assert between_dates(read_observations(spark, path), "2024-02-01", "2024-02-29").count() == 3


def test_retention_expires_29_february_on_28_february(spark, sample):
    kept = retained(sample, "2026-02-28 12:00:00")
    assert sorted(r.city for r in kept.collect()) == ["C", "D"]
    plan = {r.yyyymm: (r.rows, r.expired, r.action) for r in retention_plan(sample, "2026-02-28 12:00:00").collect()}
    assert plan == {202401: (1, 1, "drop"), 202402: (3, 3, "drop"), 202403: (1, 0, "keep"), 202601: (1, 0, "keep")}
    partial = {r.yyyymm: r.action for r in retention_plan(sample, "2026-02-01 00:00:00").collect()}
    assert partial[202402] == "rewrite" and partial[202401] == "drop"


def test_apply_retention_on_the_catalog_table(spark, scratch, sample):
    path = f"{scratch}/raw"
    storage.write_observations(sample, path, load_id="first")
    storage.write_observations(sample.where(F.col("city") == "B"), path, load_id="second")
    storage.register_raw_table(spark, "raw_retention_test", path)
    as_of = "2026-02-01 00:00:00"
    storage.apply_retention(spark, "raw_retention_test", as_of, f"{scratch}/rewrites")
    after = spark.table("raw_retention_test").select(*RAW_NAMES)
    expected = retained(sample.unionByName(sample.where(F.col("city") == "B")), as_of)
    assert diff_rows([tuple(r) for r in after.collect()], [tuple(r) for r in expected.collect()]) == []
    assert os.path.isdir(f"{path}/yyyymm=202401")  # superseded files are left in place


def test_publish_table_replaces_in_full(spark, scratch):
    first = storage.publish_table(spark.range(5).toDF("n"), "published_test", f"{scratch}/pub")
    assert first.count() == 5
    second = storage.publish_table(spark.range(2).toDF("n"), "published_test", f"{scratch}/pub")
    assert second.count() == 2 and spark.table("published_test").count() == 2


def _responses(spark, temps):
    # Made-up API answers for the test, one per (hour, temperature).
    body = ('{{"coord":{{"lat":1.0,"lon":2.0}},"main":{{"temp":{t},"feels_like":1.0,"humidity":50,"pressure":1000}},'
            '"wind":{{"speed":1.0}},"clouds":{{"all":5}},"weather":[{{"description":"clear sky","icon":"01d"}}],'
            '"dt":1704110400,"sys":{{"sunrise":1704088800,"sunset":1704114000}},"timezone":0}}')
    rows = []
    for i, (hour, t) in enumerate(temps):
        fetched = dt.datetime(2024, 1, 1, hour, 0, 5, tzinfo=dt.timezone.utc)
        rows.append((i, f"City{i}", "RU", "en", 200, body.format(t=t), fetched))
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_failed_gate_writes_nothing_and_reruns_do_not_duplicate(spark, scratch):
    responses = _responses(spark, [(10, 5.0), (10, 6.0), (11, 50.25), (11, 7.0)])
    raw = f"{scratch}/raw"
    as_of = dt.datetime(2024, 1, 1, 11, 0, tzinfo=dt.timezone.utc)
    result = ingest.batch_ingest(spark, responses, dt.datetime(2024, 1, 1, 11, tzinfo=dt.timezone.utc), as_of, raw)
    assert result.rows_written == 0
    result = ingest.batch_ingest(spark, responses, dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc), as_of, raw)
    result = ingest.batch_ingest(spark, responses, dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc), as_of, raw)
    assert result.rows_written == 2
    assert spark.read.parquet(raw).count() == 2


def test_backfill_restart_skips_finished_runs(spark, scratch):
    responses = _responses(spark, [(10, 5.0), (11, 50.25), (12, 7.0)])
    raw, ledger = f"{scratch}/raw", f"{scratch}/ledger"
    first = ingest.backfill(spark, responses.where(F.hour("fetched_at") < 12), raw, ledger)
    assert first.rows_written == 1
    second = ingest.backfill(spark, responses, raw, ledger)
    assert second.rows_written == 1 and second.reports.count() == 1
    assert sorted(r.city for r in spark.read.parquet(raw).collect()) == ["City0", "City2"]


def test_interrupted_backfill_is_redone_under_its_own_load(spark, scratch):
    responses = _responses(spark, [(10, 5.0), (11, 6.0)])
    raw, ledger = f"{scratch}/raw", f"{scratch}/ledger"
    # An interrupted call: its intents are recorded and its rows written, but no run is done.
    started = ingest.backfill(spark, responses, raw, ledger)
    ledger_df = spark.read.parquet(ledger)
    load = ledger_df.where("state = 'started'").select("load_id").first()[0]
    ledger_df.where("state = 'started'").write.mode("overwrite").parquet(f"{scratch}/ledger2")
    assert started.rows_written == 2
    again = ingest.backfill(spark, responses, raw, f"{scratch}/ledger2")
    assert again.rows_written == 2
    loads = {r.load_id for r in spark.read.parquet(raw).select("load_id").distinct().collect()}
    assert loads == {load} and spark.read.parquet(raw).count() == 2


def _cities(spark, raw, ledger):
    return sorted(r.city for r in ingest.read_ingested(spark, raw, ledger).collect())


def test_backfill_then_batch_shows_each_run_once(spark, scratch):
    responses = _responses(spark, [(10, 5.0), (11, 6.0)])
    raw, ledger, snapshots = f"{scratch}/raw", f"{scratch}/ledger", f"{scratch}/snapshots"
    hour = dt.datetime(2024, 1, 1, 11, tzinfo=dt.timezone.utc)
    ingest.backfill(spark, responses, raw, ledger)
    for _ in range(2):
        ingest.batch_ingest(spark, responses, hour, hour + dt.timedelta(hours=1), raw, snapshots, ledger)
        assert _cities(spark, raw, ledger) == ["City0", "City1"]
        assert spark.read.parquet(snapshots).count() == 1


def test_late_responses_are_ingested_and_can_fail_their_run(spark, scratch):
    responses = _responses(spark, [(10, 5.0), (11, 6.0), (10, 7.0), (11, 50.25)])
    raw, ledger = f"{scratch}/raw", f"{scratch}/ledger"
    ingest.backfill(spark, responses.where("response_id < 2"), raw, ledger)
    ingest.backfill(spark, responses.where("response_id < 3"), raw, ledger)
    assert _cities(spark, raw, ledger) == ["City0", "City1", "City2"]
    ingest.backfill(spark, responses, raw, ledger)  # the last reading is too hot, so its run fails
    assert _cities(spark, raw, ledger) == ["City0", "City2"]


def test_half_written_ledger_loses_no_rows(spark, scratch):
    responses = _responses(spark, [(10, 5.0), (11, 6.0)])
    raw, ledger = f"{scratch}/raw", f"{scratch}/ledger"
    ingest.backfill(spark, responses, raw, ledger)
    half = spark.read.parquet(ledger).where("state = 'started' OR hour(run_hour) = 10")
    half.write.parquet(f"{scratch}/half")
    assert ingest.backfill(spark, responses, raw, f"{scratch}/half").rows_written == 2
    assert _cities(spark, raw, f"{scratch}/half") == ["City0", "City1"]
    assert spark.read.parquet(raw).count() == 2


def test_good_rows_and_stored_rejects_cover_every_response(spark, scratch):
    good = _responses(spark, [(10, 5.0), (10, 6.0), (11, 7.0)])
    refused = F.when(F.col("response_id") == 1, 404).otherwise(F.col("status")).cast("int")
    responses = good.withColumn("status", refused)
    raw, ledger, rejects = f"{scratch}/raw", f"{scratch}/ledger", f"{scratch}/rejects"
    hour = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)
    ingest.backfill(spark, responses, raw, ledger, rejects_path=rejects)
    ingest.batch_ingest(spark, responses, hour, hour, raw, ledger_path=ledger, rejects_path=rejects)
    aside = ingest.read_rejects(spark, rejects, ledger).collect()
    assert [(r.response_id, r.status) for r in aside] == [(1, 404)] and aside[0].reject_reason
    assert _cities(spark, raw, ledger) == ["City0", "City2"]


def test_defaults_fill_only_missing_columns(spark, sample):
    written = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    filled = storage.with_defaults(sample.drop("data_source", "ingested_at"), written).first()
    assert (filled.data_source, filled.ingested_at) == ("openweathermap", dt.datetime(2024, 3, 1))
    kept = storage.with_defaults(sample, written).first()
    assert kept.ingested_at != dt.datetime(2024, 3, 1)
