"""Flattening and rejecting landed responses, and decoding topic records."""

import datetime as dt
import json

import pytest

from stratus.operators.responses import flatten_responses, rejected_responses
from stratus.plans.ingest import classified_runs, run_quality_report, run_reports
from stratus.schemas import RESPONSE_SCHEMA

FETCHED = dt.datetime(2024, 1, 1, 12, 0, 30, tzinfo=dt.timezone.utc)
# A made-up API answer for the tests.
GOOD = {"coord": {"lat": 50.5, "lon": 30.25},
        "main": {"temp": -5.0, "feels_like": -9.5, "humidity": 80, "pressure": 1012},
        "wind": {"speed": 3.5}, "clouds": {"all": 75},
        "weather": [{"description": "light snow", "icon": "13d"}],
        "dt": 1704110400, "sys": {"sunrise": 1704088800, "sunset": 1704114000}, "timezone": 10800}


def variant(**changes):
    body = json.loads(json.dumps(GOOD))
    for path, value in changes.items():
        node = body
        keys = path.split("__")
        for key in keys[:-1]:
            node = node[key]
        if value is ...:
            node.pop(keys[-1])
        else:
            node[keys[-1]] = value
    return json.dumps(body)


@pytest.fixture(scope="module")
def landed(spark):
    # Made-up responses for the test, several deliberately broken.
    bodies = [
        (1, 200, json.dumps(GOOD)),
        (2, 200, variant(weather=[{"description": "ясно", "icon": "01d"}, {"description": "x" * 300, "icon": ""}])),
        (3, 200, variant(wind__deg=None)),
        (4, 404, '{"cod":"404","message":"city not found"}'),
        (5, None, None),
        (6, 200, json.dumps(GOOD)[:80]),
        (7, 200, variant(main=...)),
        (8, 200, variant(main__temp=None)),
        (9, 200, variant(weather=[])),
        (10, 200, variant(sys__sunrise=...)),
        (11, 200, variant(main__temp="-5.0")),
        (12, 200, variant(main__humidity=80.5)),
        (13, 200, "[1, 2]"),
        (14, 503, "<html>503</html>"),
        (15, 200, None),
        (16, 200, variant(main__temp=51.0)),
        (17, 200, variant(wind__deg=270)),
    ]
    rows = [(rid, "Kazan", "RU", "en", status, body, FETCHED) for rid, status, body in bodies]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_good_response_is_flattened(landed):
    rows = {r.response_id: r for r in flatten_responses(landed).collect()}
    first = rows[1]
    assert first.timestamp == dt.datetime(2024, 1, 1, 12, 0)
    assert (first.wind_direction, first.temperature, first.weather_description, first.data_source) == (
        0, -5.0, "light snow", "openweathermap")
    assert (first.city, first.country, first.latitude, first.longitude) == ("Kazan", "RU", 50.5, 30.25)
    assert rows[2].weather_description == "ясно"
    assert rows[3].wind_direction == 0 and rows[17].wind_direction == 270
    assert set(rows) == {1, 2, 3, 16, 17}


def test_rejects_carry_the_first_reason(landed):
    reasons = {r.response_id: r.reject_reason for r in rejected_responses(landed).collect()}
    assert reasons == {4: "http_error", 5: "http_error", 6: "invalid_json", 7: "missing_field",
                       8: "missing_field", 9: "empty_weather", 10: "missing_field", 11: "missing_field",
                       12: "missing_field", 13: "invalid_json", 14: "http_error", 15: "invalid_json"}


def test_good_and_rejected_split_the_input(landed):
    good = {r[0] for r in flatten_responses(landed).select("response_id").collect()}
    bad = {r[0] for r in rejected_responses(landed).select("response_id").collect()}
    assert not good & bad
    assert good | bad == {r[0] for r in landed.select("response_id").collect()}


def test_run_report_and_gate(landed):
    runs = classified_runs(landed)
    report = run_reports(runs).first()
    assert (report.responses, report.good, report.rejected) == (17, 5, 12)
    assert report.failed_rules == ["in_range:temperature"]
    assert (report.passed, report.rows_written) == (False, 0)
    quality = {(r.rule, r.column_name): r.failures for r in run_quality_report(runs).collect()}
    assert quality == {("not_null", "city"): 0, ("in_range", "temperature"): 1, ("in_range", "humidity"): 0}


MESSAGES = [
    # Made-up topic records covering every decoding rule.
    '{"city":"A","temperature":10.5,"humidity":55,"pressure":1000,"wind_speed":2,"timestamp":"2024-01-01T12:00:00Z"}',
    '{"city":"B","temperature":"1.5","humidity":55.5,"pressure":1000,"wind_speed":2.5,"timestamp":"2024-01-01 15:00:00+03:00","extra":[1]}',
    '{"city":null,"temperature":1,"timestamp":1704110400}',
    '{"city":"C","temperature":1',
    '[{"city":"D"}]',
    '',
    None,
    '{"city":"Абакан ","timestamp":"2024-01-01T12:00:00"}',
]


def test_split_rejects_covers_every_response(landed):
    from stratus.operators.responses import split_rejects
    good, rejects = split_rejects(landed)
    assert good.count() + rejects.count() == landed.count()
    assert good.columns[:2] == ["response_id", "fetched_at"]


def test_responses_land_as_json_lines(spark, landed, scratch):
    from stratus.sources.tables import read_responses
    landed.write.json(f"{scratch}/landing")
    back = read_responses(spark, f"{scratch}/landing", fmt="json")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in landed.collect())
    assert flatten_responses(back).count() == 5


def test_response_outcomes_count_every_request(spark, landed):
    from stratus.operators.audits import response_outcomes
    from stratus.operators.responses import classify_responses
    locations = spark.createDataFrame([("Kazan", "RU"), ("Perm", "RU")], "city string, country string")
    got = {(r.city, r.country): r for r in response_outcomes(locations, classify_responses(landed)).collect()}
    kazan = got[("Kazan", "RU")]
    assert (kazan.responses, kazan.good, kazan.http_error, kazan.invalid_json, kazan.empty_weather,
            kazan.missing_field) == (17, 5, 3, 3, 1, 5)
    assert got[("Perm", "RU")].responses == 0
