"""Derived reading columns: Fahrenheit, daytime flag and temperature class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.weather import fahrenheit, is_daytime, temp_category
from stratus.schemas import OBSERVATION_NAMES


def enrich(obs: DataFrame) -> DataFrame:
    """The 18 observation columns followed by the three derived ones."""
    return obs.select(
        *OBSERVATION_NAMES,
        fahrenheit(F.col("temperature")).alias("temperature_f"),
        is_daytime(F.col("timestamp"), F.col("sunrise"), F.col("sunset")).alias("is_daytime"),
        temp_category(F.col("temperature")).alias("temp_category"),
    )
