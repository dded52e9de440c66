"""Streams over landed files: micro-batches, late rows, restarts, replays."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import diff_rows
from streamdata import land_in_chunks
from stratus.operators.rollups import hourly_rollup
from stratus.plans.ingest import backfill, read_ingested
from stratus.schemas import HOURLY_ROLLUP_NAMES, RAW_NAMES
from stratus.sources.tables import read_observations, read_responses, stream_messages, stream_observations, stream_responses
from stratus.streaming import hourly_rollup as rollup_stream
from stratus.streaming import ingest as ingest_stream

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _land_messages(folder, batch_no, messages, first_offset):
    """Land made-up topic records for the test as one file (one micro-batch)."""
    os.makedirs(folder, exist_ok=True)
    broker = dt.datetime(2024, 1, 1, 14, 0, tzinfo=dt.timezone.utc)
    rows = {
        "key": [m[0].encode() for m in messages],
        "value": [json.dumps({"city": c, "temperature": t, "humidity": 50, "pressure": 1000,
                              "wind_speed": 1.0, "timestamp": when}).encode() for c, t, when in messages],
        "topic": ["weather-data"] * len(messages),
        "partition": pa.array([0] * len(messages), pa.int32()),
        "offset": [first_offset + i for i in range(len(messages))],
        "timestamp": [broker] * len(messages),
        "timestampType": pa.array([0] * len(messages), pa.int32()),
    }
    path = os.path.join(folder, f"batch-{batch_no:03d}.parquet")
    pq.write_table(pa.table(rows), path)
    os.utime(path, (1_700_000_000 + batch_no, 1_700_000_000 + batch_no))


def test_stream_hourly_rollup_equals_batch_rollup(spark, scratch, data_root):
    source = f"{data_root}/sf0.001/raw_weather.parquet"
    landing = f"{scratch}/raw"
    land_in_chunks(source, landing, "ingested_at", 4)
    table, checkpoint = f"{scratch}/hourly", f"{scratch}/checkpoint"
    rollup_stream.start_hourly_rollup(stream_observations(spark, landing, max_files_per_trigger=1), table,
                                      checkpoint, available_now=True).awaitTermination()
    got = rollup_stream.read_rollup(spark, table).drop("created_at")
    want = hourly_rollup(read_observations(spark, source), "2024-01-01").drop("created_at")
    assert got.columns == HOURLY_ROLLUP_NAMES[:-1]
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []


def test_stream_ingest_equals_backfill_and_resumes(spark, scratch, data_root):
    source = f"{data_root}/sf0.001/weather_responses.parquet"
    landing = f"{scratch}/landing"
    paths = ingest_stream.IngestPaths.under(f"{scratch}/stream")
    checkpoint = f"{scratch}/checkpoint"
    land_in_chunks(source, landing, "fetched_at", 5, stop=2)
    query = ingest_stream.start_ingest(stream_responses(spark, landing, max_files_per_trigger=1), paths,
                                       checkpoint, available_now=True)
    query.awaitTermination()
    land_in_chunks(source, landing, "fetched_at", 5, start=2)
    query = ingest_stream.start_ingest(stream_responses(spark, landing, max_files_per_trigger=1), paths,
                                       checkpoint, available_now=True)
    query.awaitTermination()
    ingest_stream.flush(spark, paths)
    streamed = spark.read.parquet(paths.raw).select(*RAW_NAMES[:-1])

    backfilled_path = f"{scratch}/backfill/raw"
    backfill(spark, read_responses(spark, source), backfilled_path, f"{scratch}/backfill/ledger")
    backfilled = spark.read.parquet(backfilled_path).select(*RAW_NAMES[:-1])
    assert streamed.count() > 0
    assert diff_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in backfilled.collect()]) == []


def test_stream_snapshots_equal_the_batch_snapshot_log(spark, scratch, data_root):
    from stratus.operators.current import current_from_snapshots, snapshots_per_insert
    from stratus.streaming import snapshots as snapshot_stream

    source = f"{data_root}/sf0.001/raw_weather.parquet"
    landing = f"{scratch}/raw"
    land_in_chunks(source, landing, "ingested_at", 3)
    log, checkpoint = f"{scratch}/current", f"{scratch}/checkpoint"
    snapshot_stream.start_snapshots(stream_observations(spark, landing, max_files_per_trigger=1), log, checkpoint,
                                    available_now=True).awaitTermination()
    got = snapshot_stream.current_from_log(spark, log)
    want = current_from_snapshots(snapshots_per_insert(read_observations(spark, source)))
    assert got.count() > 0
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []


def _land_responses(folder, batch_no, rows):
    """Land made-up API answers for the test as one file: (id, city, hour, temperature)."""
    os.makedirs(folder, exist_ok=True)
    body = ('{{"coord":{{"lat":1.0,"lon":2.0}},"main":{{"temp":{t},"feels_like":1.0,"humidity":50,'
            '"pressure":1000}},"wind":{{"speed":1.0}},"clouds":{{"all":5}},'
            '"weather":[{{"description":"clear sky","icon":"01d"}}],"dt":1704110400,'
            '"sys":{{"sunrise":1704088800,"sunset":1704114000}},"timezone":0}}')
    table = pa.table({
        "response_id": pa.array([r[0] for r in rows], pa.int64()),
        "city": [r[1] for r in rows], "country": ["RU"] * len(rows), "lang": ["en"] * len(rows),
        "status": pa.array([200] * len(rows), pa.int32()),
        "body": [body.format(t=r[3]) for r in rows],
        "fetched_at": pa.array([dt.datetime(2024, 1, 1, r[2], 0, 10, tzinfo=dt.timezone.utc) for r in rows],
                               pa.timestamp("us", tz="UTC")),
    })
    path = os.path.join(folder, f"batch-{batch_no:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + batch_no, 1_700_000_000 + batch_no))


def test_late_responses_take_back_their_run(spark, scratch):
    landing = f"{scratch}/landing"
    paths = ingest_stream.IngestPaths.under(f"{scratch}/stream")
    _land_responses(landing, 0, [(1, "A", 10, 5.0), (2, "B", 11, 6.0)])
    _land_responses(landing, 1, [(3, "C", 10, 7.0), (4, "D", 12, 8.0)])
    _land_responses(landing, 2, [(5, "E", 11, 99.0), (6, "F", 13, 1.0)])  # too hot, so run 11 fails after all

    def stream():
        ingest_stream.start_ingest(stream_responses(spark, landing, max_files_per_trigger=1), paths,
                                   f"{scratch}/checkpoint", available_now=True).awaitTermination()
        ingest_stream.flush(spark, paths)
        return sorted(r.city for r in read_ingested(spark, paths.raw, paths.ledger).collect())

    assert stream() == ["A", "C", "D", "F"]
    assert stream() == ["A", "C", "D", "F"]
    _land_responses(landing, 3, [(7, "G", 13, 2.0), (8, "H", 9, 3.0)])
    assert stream() == ["A", "C", "D", "F", "G", "H"]


def test_files_in_any_order_give_the_backfilled_table(spark, scratch, data_root):
    source = f"{data_root}/sf0.001/weather_responses.parquet"
    landing, paths = f"{scratch}/landing", ingest_stream.IngestPaths.under(f"{scratch}/stream")
    land_in_chunks(source, landing, "response_id", 4)
    names = sorted(os.listdir(landing))
    for when, name in enumerate([names[2], names[0], names[3], names[1]]):
        os.utime(f"{landing}/{name}", (1_700_000_000 + when, 1_700_000_000 + when))
    ingest_stream.start_ingest(stream_responses(spark, landing, max_files_per_trigger=1), paths, f"{scratch}/checkpoint",
                               available_now=True).awaitTermination()
    ingest_stream.flush(spark, paths)
    backfill(spark, read_responses(spark, source), f"{scratch}/raw", f"{scratch}/ledger")
    streamed, filled = (read_ingested(spark, *at).select(*RAW_NAMES[:-1]).collect()
                        for at in ((paths.raw, paths.ledger), (f"{scratch}/raw", f"{scratch}/ledger")))
    assert streamed and diff_rows([tuple(r) for r in streamed], [tuple(r) for r in filled]) == []


def test_stream_hourly_rollup_over_odd_rows_in_many_batches(spark, scratch, data_root):
    source = f"{data_root}/odd/raw_weather.parquet"
    landing = f"{scratch}/raw"
    land_in_chunks(source, landing, "ingested_at", 3)
    table = f"{scratch}/hourly"
    rollup_stream.start_hourly_rollup(stream_observations(spark, landing, max_files_per_trigger=1), table,
                                      f"{scratch}/checkpoint", available_now=True).awaitTermination()
    got = rollup_stream.read_rollup(spark, table).drop("created_at")
    want = hourly_rollup(read_observations(spark, source), "2024-01-01").drop("created_at")
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []
