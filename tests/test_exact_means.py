"""Rounded means against exact decimal arithmetic."""

import math
import random
from decimal import Decimal, localcontext

from conftest import raw_frame, raw_row

from stratus.operators.daily import city_stats


def _expected(values):
    with localcontext(prec=400):
        hundredths = sum(map(Decimal, map(repr, values))) / len(values) * 100
        return float(Decimal(math.floor(hundredths + Decimal("0.5"))) / 100)


def test_means_round_exactly_whatever_the_values(spark):
    draw = random.Random(8)
    cases = {
        "tie": [12.34, 12.35], "negative tie": [-0.12, -0.13], "one": [12.345], "minus": [-0.125], "large": [1e11, 0.01],
        "fine": [0.004999999999999, 0.005000000000001], "just below": [0.00499999999999999], "cancel": [1e11, -1e11, 0.015],
        "far": [1e300, 3.0], "absolute zero": [-273.15, -273.15, 50.0], "tiny": [1e-9] * 3,
        **{f"drawn {k}": [round(draw.uniform(-60, 60), draw.randint(0, 12)) for _ in range(draw.randint(1, 40))] for k in range(60)},
    }
    rows = [raw_row(city, f"2024-02-0{1 + i % 9} 10:00:00", t) for city, values in cases.items() for i, t in enumerate(values)]
    random.Random(1).shuffle(rows)
    found = {r.city: r.avg_temperature for r in city_stats(raw_frame(spark, rows)).collect()}
    assert {c: v for c, v in found.items() if not math.isclose(v, _expected(cases[c]), rel_tol=1e-15)} == {}
