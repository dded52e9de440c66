"""Upkeep of the ingested table: expiry, merged loads, reruns and interruptions."""

import datetime as dt

import pytest
from test_storage import _responses

from compare import diff_rows
from stratus.operators.retention import retained
from stratus.plans import ingest
from stratus.plans.maintenance import maintain
from stratus.schemas import RAW_NAMES
from stratus.sources.tables import read_responses

HOUR = dt.timedelta(hours=1)


@pytest.fixture()
def paths(scratch):
    return f"{scratch}/raw", f"{scratch}/ledger"


def _rows(df):
    return [tuple(r) for r in df.select(*RAW_NAMES[:-1]).collect()]


def test_table_equals_retention_of_the_backfill(spark, data_root, scratch, paths):
    landed = read_responses(spark, f"{data_root}/odd/weather_responses.parquet")
    as_of = "2026-08-15 12:00:00"
    ingest.backfill(spark, landed, *paths, load_of=ingest.run_key_of)
    ingest.backfill(spark, landed, f"{scratch}/plain", f"{scratch}/plain_ledger")
    want = _rows(retained(ingest.read_ingested(spark, f"{scratch}/plain", f"{scratch}/plain_ledger"), as_of))
    before = ingest.read_ingested(spark, *paths).count()
    changed = maintain(spark, *paths, as_of).collect()
    assert 0 < len(want) < before == sum(r.rows for r in changed)
    assert diff_rows(_rows(ingest.read_ingested(spark, *paths)), want) == []
    ingest.backfill(spark, landed, *paths, load_of=ingest.run_key_of)
    assert maintain(spark, *paths, as_of).count() == 0
    assert ingest.read_ingested(spark, *paths).count() == len(want)
    standing = ingest.stored_rows(spark, paths[0], ingest.read_ledger(spark, paths[1]))
    assert standing.groupBy("yyyymm").agg({"load_id": "max"}).count() == standing.select("yyyymm", "load_id").distinct().count()


def test_runs_ingested_after_a_merge_replace_their_rows(spark, paths):
    start = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)
    ingest.backfill(spark, _responses(spark, [(10, 5.0), (11, 6.0)]), *paths, load_of=ingest.run_key_of)
    maintain(spark, *paths, "2024-02-01")
    warmer = _responses(spark, [(10, 15.0)])
    ingest.batch_ingest(spark, warmer, start, start + HOUR, paths[0], ledger_path=paths[1])
    temperatures = lambda: sorted(r.temperature for r in ingest.read_ingested(spark, *paths).collect())
    assert temperatures() == [6.0, 15.0]
    maintain(spark, *paths, "2024-02-01")
    assert temperatures() == [6.0, 15.0]
    ingest.batch_ingest(spark, _responses(spark, [(10, 99.0)]), start, start + HOUR, paths[0], ledger_path=paths[1])
    assert temperatures() == [6.0]


def test_a_merge_that_never_reached_the_ledger_is_not_read(spark, scratch, paths):
    ingest.backfill(spark, _responses(spark, [(10, 5.0), (11, 6.0)]), *paths, load_of=ingest.run_key_of)
    ingest.read_ledger(spark, paths[1]).write.parquet(f"{scratch}/before")
    maintain(spark, *paths, "2024-02-01")
    interrupted = paths[0], f"{scratch}/before"
    assert ingest.read_ingested(spark, *interrupted).count() == 2
    maintain(spark, *interrupted, "2024-02-01")
    assert ingest.read_ingested(spark, *interrupted).count() == 2


def test_loads_in_progress_survive_a_merge(spark, scratch, paths):
    ingest.backfill(spark, _responses(spark, [(10, 5.0)]), *paths)
    ingest.backfill(spark, _responses(spark, [(10, 5.0), (11, 6.0), (12, 7.0)]), *paths)
    whole = ingest.read_ledger(spark, paths[1])
    latest = whole.orderBy("recorded_at", ascending=False).first().load_id
    # The second call has written its rows, but not yet said so, when the table is maintained.
    whole.where((whole.load_id != latest) | (whole.state == "started")).write.parquet(f"{scratch}/early")
    maintain(spark, paths[0], f"{scratch}/early", "2024-02-01")
    whole.where((whole.load_id == latest) & (whole.state == "done")).write.mode("append").parquet(f"{scratch}/early")
    assert ingest.read_ingested(spark, paths[0], f"{scratch}/early").count() == 3


def test_snapshots_of_a_run_that_fails_later_disappear(spark, scratch, paths):
    start = dt.datetime(2024, 1, 1, 11, tzinfo=dt.timezone.utc)
    snapshots = f"{scratch}/snapshots"
    seen = []
    for temperature in (5.0, 99.0, 6.0):
        ingest.batch_ingest(spark, _responses(spark, [(11, temperature)]), start, start + HOUR, paths[0], snapshots, paths[1])
        seen.append([r.current_temp for r in ingest.read_snapshots(spark, snapshots, paths[1]).collect()])
    assert seen == [[5.0], [], [6.0]]


def test_health_counts_each_run_by_its_last_outcome(spark, paths):
    start = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)
    ingest.backfill(spark, _responses(spark, [(10, 99.0), (11, 6.0), (12, -99.0), (12, 1.0)]), *paths)
    found = ingest.daily_health(ingest.read_ledger(spark, paths[1])).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 1, 1), 3, 1, 2, ["in_range:temperature"], 1)]
    ingest.batch_ingest(spark, _responses(spark, [(10, 9.0)]), start, start + HOUR, paths[0], ledger_path=paths[1])
    assert tuple(ingest.daily_health(ingest.read_ledger(spark, paths[1])).first())[1:] == (3, 2, 1, ["in_range:temperature"], 2)
