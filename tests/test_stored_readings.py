"""The table of streamed readings: resends, messages set aside, restarts and replays."""

from test_streaming import _land_messages
from stratus.sources.tables import read_messages, stream_messages
from stratus.streaming.readings import ReadingTable, start_storing

NOON = "2024-01-01T12:00:00Z"


def test_each_reading_is_stored_once(spark, scratch):
    landing, table = f"{scratch}/topic", ReadingTable(f"{scratch}/table")

    def stream():
        start_storing(stream_messages(spark, landing, max_files_per_trigger=1), table, f"{scratch}/checkpoint", available_now=True).awaitTermination()
        return sorted((r.city, r.temperature is not None, r.temperature or 0) for r in table.read(spark).collect())

    _land_messages(landing, 0, [("A", 1.0, NOON), ("A", 1.0, "2024-01-01T15:00:00+03:00"), ("A", 2.0, NOON), ("B", None, NOON)], 0)
    # Made-up faults: a message without a usable time, and one that only repeats a reading without a temperature.
    _land_messages(landing, 1, [("B", None, 1704110400), ("a", 1, NOON), ("A", 1, NOON), ("A", 1.0, "soon")], 4)
    want = [("A", True, 1.0), ("A", True, 2.0), ("B", False, 0), ("a", True, 1.0)]
    assert stream() == want
    assert [tuple(r) for r in table.read_set_aside(spark).collect()] == [(0, 7, "no_event_time")]
    # A replayed batch, merged parts and resends after a restart change nothing.
    table(spark.read.parquet(f"{landing}/batch-001.parquet"), 1)
    assert stream() == want
    table.compact(spark)
    _land_messages(landing, 2, [("A", 2.0, NOON), ("B", None, NOON), ("C", 5.0, NOON)], 8)
    assert stream() == [("A", True, 1.0), ("A", True, 2.0), ("B", False, 0), ("C", True, 5.0), ("a", True, 1.0)]
