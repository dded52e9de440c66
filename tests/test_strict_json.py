"""Bodies and messages count only as exactly one JSON object with fields of the right type."""

import json

import pytest
from test_responses import FETCHED, GOOD, variant

from stratus.operators.responses import classify_responses, flatten_responses
from stratus.schemas import RESPONSE_SCHEMA

BODY = json.dumps(GOOD)
# Made-up bodies, most of them deliberately broken.
BODIES = [
    (BODY, None), (f" \n{BODY}\t ", None),
    (BODY + " x", "invalid_json"), (BODY + BODY, "invalid_json"), (f"{BODY}, {BODY}", "invalid_json"), (BODY + "}", "invalid_json"),
    (BODY + "]", "invalid_json"), (BODY + "]} x", "invalid_json"), (BODY + '], "stratus-end-of-text": true} x', "invalid_json"),
    (f"[{BODY}]", "invalid_json"), (BODY.replace('"', "'"), "invalid_json"), ("null", "invalid_json"), ("7", "invalid_json"),
    ("{}", "missing_field"), ('{"weather": 5}', "missing_field"),
    (variant(weather=[{"description": "ok", "icon": "01d"}, 7]), None),
    (variant(weather=[{"description": 5, "icon": "01d"}]), "missing_field"),
    (variant(weather=[{"description": {"a": 1}, "icon": "01d"}]), "missing_field"),
    (variant(weather=[{"description": "ok", "icon": True}]), "missing_field"),
    (variant(weather=[7, {"description": "ok", "icon": "01d"}]), "missing_field"),
    (variant(weather={"description": "ok", "icon": "01d"}), "missing_field"),
    (variant(main="text"), "missing_field"), (variant(coord=[1, 2]), "missing_field"), (variant(weather=[]), "empty_weather"),
]


def test_bodies(spark):
    rows = [(i, "Kazan", "RU", "en", 200, body, FETCHED) for i, (body, _) in enumerate(BODIES)]
    landed = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    found = {r.response_id: r.reject_reason for r in classify_responses(landed).select("response_id", "reject_reason").collect()}
    assert [(BODIES[i][0], found[i]) for i in range(len(BODIES))] == BODIES
    texts = {r.response_id: r.weather_description for r in flatten_responses(landed).collect()}
    assert texts == {0: "light snow", 1: "light snow", 15: "ok"}


VALUE = '{"city": "A", "temperature": 1.5, "humidity": 5, "pressure": 1000, "wind_speed": 2, "timestamp": 1704110400}'
