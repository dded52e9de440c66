"""Aggregates kept current by parts: inserts in turn, replays, crashes and compaction."""

import datetime as dt

import pytest

from compare import diff_rows
from conftest import raw_frame, raw_row
from stratus.operators.daily import history_table
from stratus.operators.rollups import hourly_rollup
from stratus.plans import refresh
from stratus.streaming import hourly_rollup as stream_rollup

INSERTS = ["2024-02-01 12:00:00", "2024-02-02 12:00:00", "2024-02-03 12:00:00"]


@pytest.fixture()
def obs(spark):
    # The second insert brings a late reading of the first day and repeats one; the third touches another city alone.
    return raw_frame(spark, [
        raw_row("A", "2024-02-01 10:00:00", 1, 40, "rain", INSERTS[0]), raw_row("B", "2024-02-01 10:00:00", 2, ingested_at=INSERTS[0]),
        raw_row("A", "2024-02-01 11:00:00", 5, 60, "snow", INSERTS[1]), raw_row("A", "2024-02-01 10:00:00", 1, 40, "rain", INSERTS[1]),
        raw_row("A", "2024-02-02 10:00:00", 7, ingested_at=INSERTS[1]), raw_row("B", "2024-02-03 10:00:00", 8, ingested_at=INSERTS[2])])


def _values(df, last):
    return [tuple(r) for r in df.drop(last).collect()]


def test_inserts_in_turn_give_the_tables_of_all_rows(spark, scratch, obs):
    tables = f"{scratch}/history", f"{scratch}/hourly"
    touched = []
    for start in [*INSERTS, INSERTS[1]]:  # the second refresh is repeated out of turn
        begin = dt.datetime.fromisoformat(start)
        found = refresh.refresh_aggregates(obs, begin, begin + dt.timedelta(hours=1), *tables)
        touched.append(sorted((r.city, str(r.date)[-2:]) for r in found.collect()))
    assert touched == [[("A", "01"), ("B", "01")], [("A", "01"), ("A", "02")], [("B", "03")], [("A", "01"), ("A", "02")]]
    for _ in range(2):
        assert diff_rows(_values(refresh.read_history(spark, tables[0]), "updated_at"),
                         _values(history_table(obs, "2024-03-01"), "updated_at")) == []
        assert diff_rows(_values(refresh.read_hourly(spark, tables[1]), "created_at"),
                         _values(hourly_rollup(obs, "2024-03-01"), "created_at")) == []
        refresh.compact_aggregates(spark, *tables)
    day = refresh.read_history(spark, tables[0]).where("city = 'A' AND date = '2024-02-01'").first()
    assert (day.avg_temp, day.min_temp, day.max_temp, day.weather_conditions) == (7 / 3, 1.0, 5.0, "rain")
    assert (day.days_with_rain, day.days_with_snow, day.days_with_storm) == (1, 1, 0)
    assert refresh.refresh_aggregates(obs, "2024-05-01", "2024-05-02", *tables).count() == 0


def test_a_replayed_batch_after_a_crash_gives_the_full_rollup(spark, scratch, obs):
    table, sink = f"{scratch}/rollup", stream_rollup.RollupParts(f"{scratch}/rollup")
    first, second = obs.where("city = 'A'"), obs.where("city = 'B'")
    sink(first, 0)
    sink(second.limit(1), 1)  # a crash: only some of the batch's rows were stored
    sink(second, 1)
    want = _values(hourly_rollup(obs, "2024-03-01"), "created_at")
    assert diff_rows(_values(stream_rollup.read_rollup(spark, table), "created_at"), want) == []
    stream_rollup.compact_rollup(spark, table)
    stream_rollup.compact_rollup(spark, table)
    assert diff_rows(_values(stream_rollup.read_rollup(spark, table), "created_at"), want) == []
    sink(obs, 2)
    counts = {r.record_count for r in stream_rollup.read_rollup(spark, table).collect()}
    assert counts == {2, 4}
