"""Comparison with neighbours against rows written by hand."""

import pytest

from conftest import raw_frame, raw_row
from stratus.operators.neighbours import neighbour_check


def test_places_are_compared_with_those_around_them(spark):
    # Made-up places: four within a degree across the date line, one at the same spot as another, one far away.
    spots = [("A", 60.0, 179.9), ("B", 60.0, -179.9), ("C", 60.5, 179.5), ("D", 60.5, 179.5), ("Far", 10.0, 0.0), ("Quiet", 60.0, 180.0)]
    locations = spark.createDataFrame([(c, "RU", lat, lon) for c, lat, lon in spots * 2], "city string, country string, latitude double, longitude double")
    day, night, later = "2024-02-01 12:00:00", "2024-02-01 23:59:59", "2024-02-02 00:00:00"
    rows = [raw_row("A", day, 1), raw_row("A", night, 3), raw_row("B", day, 4), raw_row("C", day, 6), raw_row("D", day, 30),
            raw_row("Far", day, 5), raw_row("A", later, 1), raw_row("B", later, 2), raw_row("C", later, 3), raw_row("Unlisted", later, 3)]
    obs = raw_frame(spark, rows)
    found = {(r.city, r.date.day): tuple(r)[3:] for r in neighbour_check(obs, locations).collect()}
    assert found == {("A", 1): (2.0, 3, 6.0, -4.0), ("B", 1): (4.0, 3, 6.0, -2.0), ("C", 1): (6.0, 3, 4.0, 2.0), ("D", 1): (30.0, 3, 4.0, 26.0)}
    pairs = {(r.city, r.date.day): r.neighbour_temperature for r in neighbour_check(obs, locations, min_neighbours=2).collect()}
    assert pairs[("A", 2)] == pytest.approx(2.5) and len(pairs) == 7
    # At the same spot, but nowhere else.
    assert {r.city for r in neighbour_check(obs, locations, radius_km=0, min_neighbours=0).collect()} == {"C", "D"}
    assert neighbour_check(obs.limit(0), locations).count() == 0
