"""Daily temperatures of places compared with those of the places around them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import utc_date
from stratus.operators.joins import broadcast_if_small

EARTH_KM = 6371.0
RESULT = ("city string, country string, date date, temperature double, neighbours long, neighbour_temperature double, "
          "difference double")


def neighbour_check(clean: DataFrame, locations: DataFrame, radius_km: float = 500.0, min_neighbours: int = 3) -> DataFrame:
    """Each place's mean temperature of a UTC date beside the median of its neighbours' means.

    Neighbours are all other places with a reading on that date within ``radius_km``. Places with fewer than
    ``min_neighbours``, or without coordinates, have no row. ``clean`` holds one row per place and time.

    Readings shrink to one row per place and date before dates are brought together, so a date has at most
    as many rows as there are places. Within it, a place is only compared with those at a near enough latitude.
    """
    spots = (locations.where("latitude IS NOT NULL AND longitude IS NOT NULL").groupBy("city", "country")
             .agg(F.min(F.struct("latitude", "longitude")).alias("spot")).select("city", "country", "spot.*"))
    daily = (clean.groupBy("city", "country", utc_date(F.col("timestamp")).alias("date"))
             .agg(F.avg("temperature").alias("temperature")).where("temperature IS NOT NULL"))

    # Workers may run where this package is not installed, so the function holds all it needs.
    def compare(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("latitude", ignore_index=True)
        north, east, value = np.radians(day["latitude"].to_numpy()), np.radians(day["longitude"].to_numpy()), day["temperature"].to_numpy()
        # A little wider than the radius, so that rounding leaves nobody out.
        reach = radius_km / EARTH_KM + 1e-9
        lows, highs = np.searchsorted(north, north - reach), np.searchsorted(north, north + reach, side="right")
        counts, medians = np.zeros(len(day), dtype=np.int64), np.full(len(day), np.nan)
        for i, (low, high) in enumerate(zip(lows, highs, strict=True)):
            half = (np.sin((north[low:high] - north[i]) / 2) ** 2
                    + np.cos(north[i]) * np.cos(north[low:high]) * np.sin((east[low:high] - east[i]) / 2) ** 2)
            near = 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1))) <= radius_km
            near[i - low] = False
            counts[i] = near.sum()
            if counts[i]:
                medians[i] = np.median(value[low:high][near])
        day = day.assign(neighbours=counts, neighbour_temperature=medians, difference=value - medians)
        return day.loc[counts >= max(min_neighbours, 1), ["city", "country", "date", "temperature", "neighbours",
                                                          "neighbour_temperature", "difference"]]

    return daily.join(broadcast_if_small(spots), ["city", "country"]).groupBy("date").applyInPandas(compare, RESULT)
