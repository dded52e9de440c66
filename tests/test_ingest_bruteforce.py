"""Ingest checked against a plain-Python reading of every response body."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from compare import diff_rows
from stratus.operators.responses import rejected_responses
from stratus.plans.ingest import backfill
from stratus.sources.tables import read_responses

INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _number(value):
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _integer(value, bounds):
    return isinstance(value, int) and not isinstance(value, bool) and bounds[0] <= value <= bounds[1]


def _path(body, path):
    node = body
    for key in path.split("."):
        if not isinstance(node, dict) or key not in node:
            return None
        node = node[key]
    return node


def _no_constants(name):
    raise ValueError(f"{name} is not a JSON number")


def classify(status, text):
    """(reason, observation values) for one response, by the written rules."""
    if status is None or status != 200:
        return "http_error", None
    try:
        body = json.loads(text, parse_constant=_no_constants) if text is not None else None
    except (ValueError, TypeError):
        body = None
    if not isinstance(body, dict):
        return "invalid_json", None
    weather = body.get("weather")
    if isinstance(weather, list) and not weather:
        return "empty_weather", None
    doubles = ["coord.lat", "coord.lon", "main.temp", "main.feels_like", "wind.speed"]
    ints = ["main.humidity", "main.pressure", "clouds.all", "timezone"]
    longs = ["dt", "sys.sunrise", "sys.sunset"]
    first = weather[0] if isinstance(weather, list) else None
    ok = (all(_number(_path(body, p)) for p in doubles) and all(_integer(_path(body, p), INT32) for p in ints)
          and all(_integer(_path(body, p), INT64) for p in longs) and isinstance(first, dict)
          and isinstance(first.get("description"), str) and isinstance(first.get("icon"), str))
    if not ok:
        return "missing_field", None
    deg = _path(body, "wind.deg")
    epoch = dt.datetime(1970, 1, 1)
    return None, (
        float(_path(body, "coord.lat")), float(_path(body, "coord.lon")), float(_path(body, "main.temp")),
        float(_path(body, "main.feels_like")), _path(body, "main.humidity"), _path(body, "main.pressure"),
        float(_path(body, "wind.speed")), deg if _integer(deg, INT32) else 0, _path(body, "clouds.all"),
        first["description"], first["icon"], epoch + dt.timedelta(seconds=body["dt"]),
        epoch + dt.timedelta(seconds=_path(body, "sys.sunrise")),
        epoch + dt.timedelta(seconds=_path(body, "sys.sunset")), _path(body, "timezone"), "openweathermap")


def expected(path):
    table = pq.read_table(path).to_pylist()
    reasons, runs = {}, {}
    for row in table:
        reason, values = classify(row["status"], row["body"])
        reasons[row["response_id"]] = reason
        fetched = row["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        hour = fetched.replace(minute=0, second=0, microsecond=0)
        runs.setdefault(hour, [])
        if values is not None:
            runs[hour].append((row["city"], row["country"], *values))
    written = []
    for rows in runs.values():
        if all(r[4] is None or -50 <= r[4] <= 50 for r in rows) and all(
                r[6] is None or 0 <= r[6] <= 100 for r in rows) and all(r[0] is not None for r in rows):
            written.extend(rows)
    return reasons, written


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_rejects_and_backfill_match_a_plain_reading(spark, data_root, scratch, tables):
    path = f"{data_root}/{tables}/weather_responses.parquet"
    reasons, written = expected(path)
    responses = read_responses(spark, path)
    got = {r.response_id: r.reject_reason for r in rejected_responses(responses).collect()}
    assert got == {k: v for k, v in reasons.items() if v is not None}
    backfill(spark, responses, f"{scratch}/raw", f"{scratch}/ledger")
    stored = spark.read.parquet(f"{scratch}/raw").drop("ingested_at", "yyyymm", "load_id", "run_hour")
    assert diff_rows([tuple(r) for r in stored.collect()], written) == []


def test_streamed_ingest_of_odd_responses_matches_a_plain_reading(spark, data_root, scratch):
    from streamdata import land_in_chunks
    from stratus.sources.tables import stream_responses
    from stratus.streaming import ingest as ingest_stream

    path = f"{data_root}/odd/weather_responses.parquet"
    _, written = expected(path)
    landing = f"{scratch}/landing"
    land_in_chunks(path, landing, "fetched_at", 3)
    paths = ingest_stream.IngestPaths.under(f"{scratch}/stream")
    query = ingest_stream.start_ingest(stream_responses(spark, landing, max_files_per_trigger=1), paths,
                                       f"{scratch}/checkpoint", available_now=True)
    query.awaitTermination()
    ingest_stream.flush(spark, paths)
    stored = spark.read.parquet(paths.raw).drop("ingested_at", "yyyymm", "load_id", "run_hour")
    assert diff_rows([tuple(r) for r in stored.collect()], written) == []
