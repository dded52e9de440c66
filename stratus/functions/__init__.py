"""Column expressions shared by batch and streaming jobs."""

from stratus.functions.time import (
    as_date, as_utc, day_bounds, epoch_time, hour_start, parse_event_time, parse_iso_time, plus_years,
    shift_years, ts_lit, utc_date, utc_hour, year_month,
)
from stratus.functions.weather import (
    DATA_SOURCE, exact_sums, fahrenheit, humidity_category, is_daytime, mean_half_up,
    mentions, round_half_up, temp_category, temperature_category, total_sums,
)

__all__ = [
    "DATA_SOURCE", "as_date", "exact_sums", "mean_half_up", "as_utc", "day_bounds", "epoch_time", "fahrenheit",
    "hour_start", "humidity_category", "is_daytime", "mentions",
    "parse_event_time", "parse_iso_time", "plus_years", "round_half_up", "shift_years",
    "temp_category", "temperature_category", "total_sums", "ts_lit", "utc_date", "utc_hour",
    "year_month",
]
